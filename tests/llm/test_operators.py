"""Each operator against a plain statement of what it computes, on small rows with odd ones among them."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    compression_language,
    lattice_lm,
    mixing,
    packing,
    quality_rules,
    sharding,
    shingle_join,
    subword_classifier,
    token_counts,
    top_products,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double, measured string, size long"
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_documents() -> list[tuple]:
    """Invented texts in two toy languages, with copies, near copies, junk, null, empty and long ones."""
    rng = random.Random(5)
    words = {"xx": ["lorem", "ipsum", "dolor", "sit", "amet", "the", "of"], "yy": ["kavu", "zemi", "ruto", "pel", "été", "und", "die"]}
    rows = []
    for k in range(120):
        lang = "xx" if k % 3 else "yy"
        text = " ".join(rng.choice(words[lang]) + rng.choice(["", "", "a", "eri", "on"]) for _ in range(rng.randint(60, 160)))
        rows.append((k, text, lang, f"s{k % 4}", 1.0, "m", k))
    copy = list(rows[7])
    rows += [(200 + k, *copy[1:]) for k in range(8)]
    rows += [(300 + k, copy[1].replace(" ", f" extra{k} ", 1), *copy[2:]) for k in range(8)]
    odd = [None, "", "  \n\t ", "one", "two words", "\x1c²  x y <|endoftext|> \U0001f600 १", "Long " * 30_000, "%%% *** " * 60, "w" * 5_000, "a\nb c d\nb c d\n\nA"]
    rows += [(400 + k, t, None if k % 2 else "xx", None, None, None, None) for k, t in enumerate(odd)]
    return rows + [(None, "no id here at all", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measurements_match_plain_counts(rows):
    texts = [r[1] for r in rows]
    for text, got in zip(texts, quality_rules.measurements(pa.array(texts)).to_pylist(), strict=True):
        words = WORD.findall(text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(runs)
        covered = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert list(got.values()) == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_rules_keep_plain_texts_and_drop_junk(docs, nothing):
    kept = quality_rules.keep_good(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(120))) >= 118
    assert not ids & set(range(400, 410))
    assert quality_rules.keep_good(nothing).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark, docs, nothing):
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 120, 2)] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in subword_classifier.keep_likely_good(docs, labels).collect()}
    assert [k for k in range(1, 120, 2) if (k in kept) != (k % 3 > 0)] == []
    model = subword_classifier.fit(docs, labels)
    assert all(0 <= s <= 1 for s in model.score(pa.array([None, "", "x", "w" * 9999])).to_pylist())
    assert subword_classifier.keep_likely_good(nothing, labels).count() == 0


def test_languages_are_told_apart(docs, rows, nothing):
    known = compression_language.Languages(compression_language.samples(docs.where("doc_id % 2 = 0 and doc_id < 120")))
    found = known.predict(pa.array([r[1] for r in rows], pa.string())).to_pylist()
    assert all(f["lang_pred"] == r[2] for f, r in zip(found, rows, strict=True) if r[0] is not None and r[0] < 120)
    assert [f["lang_pred"] for f in known.predict(pa.array([None, "", "12 % 3"])).to_pylist()] == ["und"] * 3
    assert compression_language.samples(nothing) == {}


def test_mix_meets_every_budget_to_the_word(docs, rows, nothing):
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_sources, target = sum(sizes.values()), set(order), {}
    while open_sources:  # share, cap, and share again what is above
        level = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if weight[s] * level > 3 * sizes[s]}
        for s in above or open_sources:
            target[s] = 3 * sizes[s] if above else weight[s] * level
        left -= sum(target[s] for s in above)
        open_sources -= above or open_sources
    got = mixing.mixed(docs)
    taken = {r["source"]: r["n"] for r in got.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert got.columns == docs.columns
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert mixing.mixed(nothing).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(packing.hilbert(grid, 2))]
    assert len(set(packing.hilbert(grid, 2))) == 64
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pieces_rebuild_every_document(docs, rows, nothing):
    library = Tokenizer.from_file(BPE)
    got = packing.pack(docs["doc_id"], docs["text"], docs, BPE, 256).collect()
    pieces, ends = collections.defaultdict(list), collections.defaultdict(list)
    for p in got:
        pieces[p.doc_id].append(p)
        ends[p.sequence_id].append((p.offset, p.length))
    for r in rows:
        if r[0] is None:
            continue
        ids = np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, packing.END], "<u4")
        own = sorted(pieces[r[0]], key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    for own in ends.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(nothing["doc_id"], nothing["text"], nothing, BPE).count() == 0


def test_stretches_hold_even_shares_of_the_bytes(spark, monkeypatch):
    monkeypatch.setattr(packing, "LEAST_BYTES", 1000)
    rows = [(k // 9, k % 5, None if k % 50 == 0 else k, 900 if k < 100 else 10) for k in range(3000)]
    placed = spark.createDataFrame(rows, "place long, spread long, doc_id long, size long")
    starts = packing.stretches(placed)
    assert starts == packing.stretches(placed.repartition(7))
    held = collections.Counter()
    for *key, size in rows:
        held[sum(packing._comparable(*s) <= packing._comparable(*key) for s in starts)] += size
    even = sum(r[3] for r in rows) / (len(starts) + 1)
    assert len(held) > 1 and max(held.values()) <= even + 1000
    assert packing.stretches(placed.limit(0)) == []


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(docs, rows, n, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = {}
    for r in rows:
        words = WORD.findall((r[1] or "").translate(lower))
        own[r[0]] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    del own[None]
    root = {d: d for d in own}
    for _ in range(4):
        for a in own:
            for b in own:
                both = len(own[a] & own[b])
                if both and 100 * both >= percent * len(own[a] | own[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = shingle_join.near_duplicates(docs.where("doc_id is not null"), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(own[d]), root[d]) for d in own}


def test_long_lists_keep_every_link(spark, monkeypatch):
    """Candidate lists of many blocks: a great group, chains whose ends are unlike, and sets that only look alike."""
    rng = random.Random(9)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(60):  # made-up edits, light ones and heavy ones
        words = list(base)
        for at in rng.sample(range(200), rng.choice([0, 1, 3, 6, 9])):
            words[at] = f"edit{k}"
        rows.append((k, " ".join(words)))
    rows += [(100 + k, " ".join(f"c{j}" for j in range(k * 8, k * 8 + 200))) for k in range(40)]
    own = {d: {tuple(t.split()[k : k + 3]) for k in range(198)} for d, t in rows}
    root = {d: d for d in own}
    for _ in range(len(own)):
        before = dict(root)
        for a in own:
            for b in own:
                if 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 6)
    for guides in (1, 3):
        monkeypatch.setattr(shingle_join, "GUIDES", guides)
        got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
        assert {r.doc_id: r.component_id for r in got} == root


def test_one_of_each_group_stays(docs, nothing):
    kept = [r.doc_id for r in shingle_join.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 3"))).collect()]
    assert sorted(k for k in kept if k is not None and k < 400) == list(range(120))
    assert shingle_join.drop_near_duplicates(nothing).count() == 0


def test_one_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(100)) for x in "abc")  # made-up texts
    rows = [(1, a), (1, f"{a} edited"), (2, f"{a} more"), (None, b), (None, f"{b} edited"), (1, c), (3, f"{c} more")]
    kept = shingle_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", None), ("c", 1)]


def test_shards_are_even_and_gapless(docs, rows, nothing):
    got = sharding.shard(docs.where("doc_id < 400"), 5).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 5
    assert size.max() - size.min() <= 2 * got["size"].max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shard(docs, 5).count() == len(rows)
    assert sharding.shard(nothing, 5).count() == 0


def test_shards_follow_sources_with_long_common_beginnings(spark):
    rows = [(k, f"text {k:04}", "xx", f"https://{'abcd'[k % 4]}.example") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.shard(docs, 4).join(docs, "doc_id").groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()
    assert [r.n for r in found] == [1] * 4


def test_token_counts_match_the_library(rows):
    library = Tokenizer.from_file(BPE)
    with open(BPE, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    safe = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000 and not token_counts.OTHER_CHARACTERS.search(chr(c))]
    texts = [r[1] for r in rows] + [f"a{c} b{c}{c}1 {c}2  {c}" for c in safe]
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counter.count(pa.array(texts)).to_pylist() == want


@pytest.mark.parametrize("query_size, size", [(1000, 1000), (2**25 // 8, 2**25 // 8), (2**28, 1000), (1000, 2**40), (2**29, 2**29)])
def test_products_are_exact_for_short_and_long_vectors(query_size, size):
    draw = random.Random(3)
    vectors = sorted(([draw.randint(-size, size) for _ in range(8)] for _ in range(300)), key=lambda v: -sum(x * x for x in v))
    queries = [[draw.randint(-query_size, query_size) for _ in range(6)] for _ in range(20)]

    def opened(rows, first):
        return top_products._open(np.arange(first, first + len(rows)).tobytes(), np.array(rows, np.int64).tobytes(), len(rows[0]))

    bucket, asked = opened(vectors, 0), opened(queries, 290)
    assert (bucket[1].dtype == float) == (size < 2**26) and (asked[1].dtype == float) == (query_size < 2**26)
    for i, (q, values) in enumerate(zip(asked[1], queries, strict=True), 290):
        want = sorted((-sum(x * y for x, y in zip(v, values)), k) for k, v in enumerate(vectors) if k != i)[:7]
        for least in (-np.inf, float(-want[-1][0])):
            found, scores = top_products.best(i, q, bucket, 7, least)
            assert [(-int(s), int(f)) for f, s in zip(found, scores, strict=True)] == want



@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_largest_products_match_all_products(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * np.exp(spread * rng.normal(size=(300, 1)))
    vectors[50:90] = vectors[50]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [9.0] * 6)]
    got = top_products.top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 10 == 0, 4).collect()
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:4]
        want |= {(q, r, int(k), int(scores[k])) for r, k in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def log_of_all_segmentations(words: list[bytes]) -> list[float]:
    """Each word's natural log probability with a space in front, over every piece of the vocabulary."""
    with open(BPE, encoding="utf-8") as f:
        ranks = packing.Tokens(f.read()).ranks
    usable = {p: 1 / (rank + 100) for p, rank in ranks.items() if re.fullmatch(rb" ?[^A-Z\x20\x09-\x0D]*", p)}
    whole, longest = sum(usable.values()), max(map(len, usable))
    out = []
    for word in words:
        word, sums = b" " + word, [0.0]
        for end in range(1, len(word) + 1):
            terms = [sums[k] + math.log(usable[word[k:end]] / whole) for k in range(max(0, end - longest), end) if word[k:end] in usable]
            sums.append(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)))
        out.append(sums[-1])
    return out


def lattice_words(text: bytes, **more: np.ndarray) -> np.ndarray:
    starts = np.array([m.start() for m in re.finditer(rb"\S+", text)])
    return lattice_lm.first_lattice(BPE).words(np.frombuffer(text, np.uint8), starts, np.array([len(w) for w in text.split()]), **more)


def test_likelihood_counts_long_pieces():
    text = b"the lorem x 9%% government international absolutely " + b"-" * 33
    assert lattice_words(text) == pytest.approx(log_of_all_segmentations(text.split()), rel=1e-4)


def test_likelihood_counts_pieces_anywhere_in_long_words():
    # made-up address, sentence without blanks, and words longer than the stretch looked at in one go
    address = "https://www.example.org/library/catalogue/items/search?query=mountain+rivers&language=english&page=12"
    sentence = "山间的河流在春天带着融化的雪水流向远方的平原村庄里的人们沿着河岸种植水稻和蔬菜"
    text = " ".join([address, sentence, "government" * 130, "-" * 1100, "short"]).encode()
    words, counts = text.split(), np.array([1, 2, 3, 1, 5])
    expected = np.zeros(len(lattice_lm.first_lattice(BPE).pieces))
    assert lattice_words(text, counts=counts, expected=expected) == pytest.approx(log_of_all_segmentations(words), rel=1e-5)
    # the pieces expected in a word have as many bytes as the word and its space
    sizes = [len(p) for p in lattice_lm.first_lattice(BPE).pieces]
    assert expected @ sizes == pytest.approx(counts @ [len(w) + 1 for w in words], rel=1e-4)


def test_likelihood_counts_words_of_the_training_texts(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r[0]: [*WORD.findall((r[1] or "").translate(lower)), None] for r in rows if r[0] is not None}
    count = collections.Counter(t for d, own in tokens.items() if d % 2 for t in own)
    size = math.log10(sum(count.values()) + len(count) + 1)
    for r in lattice_lm.score(docs.where("doc_id is not null"), docs.where("doc_id % 2 = 1"), BPE).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in count for t in own), sum(count.values()))
        assert r.base_score == pytest.approx(sum(math.log10(count[t] + 1) - size for t in own))
        assert math.isfinite(r.score) and r.score < 0

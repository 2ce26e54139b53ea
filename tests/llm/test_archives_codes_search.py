"""Archives, vector codes and ranked search against plain statements of what they return."""

import collections
import gzip
import hashlib
import io
import math
import random
import re
import types
import zlib

import numpy as np
import pytest

from tessera.llm import ranked_search, vector_codes, warc_archive
from tests.helpers import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(spark, scale, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir(scale)}/{table}.parquet").select(*columns).collect()]


def expected_archive(pages):
    """page id, bytes, digest, kind and the id it refers to, of every page."""
    groups = collections.defaultdict(list)
    for key, url, html in pages:
        groups[(html or "").encode()].append((key is not None, key, url or ""))
    out = []
    for body, own in groups.items():
        own.sort(reverse=True)
        for n, (_, key, _) in enumerate(own):
            again = n > 0 and len(body) >= 1000
            out.append((key, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", own[0][1] if again else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archived_pages_come_back(spark, scale):
    pages = rows_of(spark, scale, "pages", "page_id", "url", "html")
    assert sorted(map(tuple, warc_archive.archived_pages(spark, data_dir(scale)).collect()), key=repr) == expected_archive(pages)


def made_up_pages():
    """Invented pages: copies, repeated rows, missing values, addresses with line breaks."""
    rng = random.Random(3)
    page = lambda n: "".join(rng.choice("abc <p>é\r\n") for _ in range(n))
    body, large = page(3000), page(70_000)
    rows = [(k, f"http://a.example/{k % 7}", page(rng.randint(0, 4000))) for k in range(60)]
    rows += [(100 + k, f"http://b.example/{k}", body) for k in range(40)]
    rows += [(139, "http://b.example/39", body)] * 3 + [(7, None, None), (None, "bad\r\naddress x", "short"), (8, "", "short")]
    rows += [(None, "u", large), (None, "u", large), (None, None, large)]
    return rows


def test_archives_roll_and_do_not_change(spark, tmp_path):
    rows = made_up_pages()
    schema = "page_id long, url string, html string, place string, size long"
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], schema)
    for name, parts in (("one", 1), ("two", 5)):
        warc_archive.write_archives(pages.repartition(parts), str(tmp_path / name), file_bytes=20_000)
    files = {n: {f.name: f.read_bytes() for f in (tmp_path / n).glob("*.warc.gz")} for n in ("one", "two")}
    assert files["one"] == files["two"] and len(files["one"]) > 8
    first = gzip.decompress(files["one"]["pages-000000-0000.warc.gz"]).decode()
    assert first.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert {f.name for f in tmp_path.glob("one/*") if not f.name.endswith(".warc.gz")} == {"_manifest"}
    assert warc_archive.manifest(spark, str(tmp_path / "one")).selectExpr("sum(records)").first()[0] == len(rows)
    found = warc_archive.read_archives(spark, str(tmp_path / "one")).collect()
    assert sorted(((r.key and int(r.key), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and int(r.refers_to)) for r in found), key=repr) == expected_archive(rows)
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in found if r.record_type == "response")


def test_no_pages_make_no_archives(spark, tmp_path):
    nothing = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_archive.write_archives(nothing, str(tmp_path / "none")).count() == 0
    assert warc_archive.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archives_are_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"u{k}", f"text {k} " * 50) for k in range(20)], "page_id long, url string, html string")
    warc_archive.write_archives(pages, str(tmp_path / "a"))
    victim = next(f for f in (tmp_path / "a").glob("*.warc.gz"))
    victim.write_bytes(victim.read_bytes()[:-30])  # damaged on purpose
    with pytest.raises(Exception, match="within a record"):
        warc_archive.read_archives(spark, str(tmp_path / "a")).collect()


def test_small_records_are_unpacked_without_copying_the_archive(monkeypatch):
    """Blocks of random text, one of them larger than what is unpacked at a time, made up for the test."""
    draw = random.Random(5)
    blocks = [draw.randbytes(n).hex().encode() for n in [500] * 2000 + [0, 200_000, 500]]
    packed = b"".join(warc_archive.record("resource", "1970-01-01T00:00:00Z", {}, b) for b in blocks)
    given = []

    class Opener:
        def __init__(self, bits):
            self.own = zlib.decompressobj(bits)

        def decompress(self, data):
            given.append(len(data))
            return self.own.decompress(data)

        def __getattr__(self, name):
            return getattr(self.own, name)

    monkeypatch.setattr(warc_archive, "zlib", types.SimpleNamespace(decompressobj=Opener))
    assert [block for _, block in warc_archive.records(io.BytesIO(packed))] == blocks
    assert sum(given) < 100 * len(packed)



def expected_ranking(docs, items, k=10):
    counts = [(d, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    frequency = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        own = collections.Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for d, c in counts:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // n_terms
            score = sum(r * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, r in own.items() if t in c)
            if score > 0:
                scores.append((-score, d is None, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranking_matches_scores_of_all_documents(spark, scale):
    docs, items = rows_of(spark, scale, "documents", "doc_id", "text"), rows_of(spark, scale, "benchmark", "item_id", "text")
    assert sorted(map(tuple, ranked_search.ranked_documents(spark, data_dir(scale)).collect()), key=repr) == expected_ranking(docs, items)


@pytest.mark.parametrize("bucket", [5, 4096])
def test_ranking_of_odd_rows_in_small_buckets(spark, monkeypatch, bucket):
    rng = random.Random(1)
    words = ["the", "of", "Lorem", "ipsum", "été", "ÉTÉ", "山间", "x1", "don't", "a-b"]
    docs = [(k, " ".join(rng.choices(words, range(10, 0, -1), k=rng.randint(1, 60)))) for k in range(200)]
    docs += [(300 + k, docs[3][1]) for k in range(15)] + [(3, docs[3][1]), (None, docs[3][1]), (400, None), (401, ""), (402, "... !"), (403, "the " * 90_000)]
    items = [(1, "lorem ipsum the"), (2, "ÉTÉ été Été"), (3, "nothing here"), (4, None), (5, ""), (6, docs[3][1]), (6, docs[3][1]), (None, "x1 x1 t")]
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(ranked_search, "QUERIES", 5)
    found = ranked_search.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length long"),
                                         spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect()), key=repr) == expected_ranking(docs, items, 4)


def test_ranking_of_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(items.selectExpr("item_id as doc_id", "text"), items.limit(0)).count() == 0


def expected_codes(rows, entries=256, rounds=4):
    """Codes by comparing every part with every entry."""
    kept = [(i, x, label) for i, x, label in rows if x is not None and all(c is not None and math.isfinite(c) for c in x)]
    v = np.array([[math.floor(1024 * c) for c in x] for _, x, _ in kept]).reshape(len(kept), 4, -1)
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0], v[k].tolist()))[:entries]
    books = v[first].copy()
    for turn in range(rounds + 1):
        apart = np.stack([((v[:, None, p] - books[None, :, p]) ** 2).sum(axis=2) for p in range(4)], 1)
        own = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(4):
                for e in set(own[:, p]):
                    part = v[own[:, p] == e, p]
                    books[e, p] = part.sum(axis=0) // len(part)
    error = apart.min(axis=2).sum(axis=1)
    by_label = collections.Counter()
    for (_, _, label), e in zip(kept, error, strict=True):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return sorted(((i, bytes(o.tolist()).hex(), int(e), by_label[label], digest) for (i, _, label), o, e in zip(kept, own, error, strict=True)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_codes_match_a_search_of_all_entries(spark, scale):
    rows = rows_of(spark, scale, "embeddings", "vec_id", "embedding", "label")
    assert sorted(map(tuple, vector_codes.vector_codes(spark, data_dir(scale)).collect()), key=repr) == expected_codes(rows)


def test_codes_of_equal_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.integers(-2, 3, 8).astype(float).tolist(), ["a", "b", None][k % 3]) for k in range(600)]
    rows += [(k, rows[5][1], "a") for k in (5, 5, 700)] + [(None, rows[6][1], None), (800, None, "a"), (801, [None] * 8, "a"), (802, [float("nan")] * 8, "b"), (803, [float("inf")] * 8, "b")]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label string, code string").repartition(5)
    assert sorted(map(tuple, vector_codes.compressed(vectors).collect()), key=repr) == expected_codes(rows)
    few = vectors.where("vec_id < 9")
    assert sorted(map(tuple, vector_codes.compressed(few).collect()), key=repr) == expected_codes([r for r in rows if r[0] is not None and r[0] < 9])
    assert vector_codes.compressed(vectors.where("vec_id between 800 and 900")).count() == 0

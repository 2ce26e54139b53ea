"""Scoring texts with a unigram language model over subwords, all segmentations counted.

The pieces are those of an existing byte-level vocabulary.  Their scores start from the
vocabulary's own order and are then fitted to the training documents by one round of expectation
maximisation.  A word's probability is the sum over all ways to cut it into pieces, found by a
forward recursion in log space; a text's is the product over its words and an end.

Beside it stands a plain model that counts whole words.  The most frequent words' counts, a bounded
number of them, are sent to all tasks; the others are joined in.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import fold_of, read, stored
from tessera.llm.packing import Tokens
from tessera.llm.textbytes import Texts, mix, slices, totals
from tessera.session import ship_package

#: Words whose counts are sent to all tasks, at most.
FREQUENT = 400_000
#: In longer words, pieces are looked up for so many bytes at a time.
PART_BYTES = 512
#: Bytes of text whose words are looked at together, and words and places in them that a recursion takes at once.
_TOGETHER, _AT_ONCE, _PLACES = 12 << 20, 20_000, 1 << 18
#: Sums over words of more bytes need double precision.
_SHORT = 48
#: Stands for the end of a text among the word hashes.
END = 0x7E57E4D

_NONE = np.float32(-1e30)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Pieces with their natural log probabilities; ``end`` is that of the end of a text."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray, end: float):
        self.pieces, self.logs, self.end = pieces, np.append(logs, _NONE).astype(np.float32), end
        self.lengths = sorted({1, *map(len, pieces)})
        keys = np.zeros(len(pieces) + 1, np.uint64)
        for k, piece in enumerate(pieces):
            h = 0
            for byte in piece:
                h = (h * int(_FACTOR) + byte + 1) & 0xFFFFFFFFFFFFFFFF
            keys[k] = h
        self.keys = keys
        at = (mix(keys[:-1]) >> np.uint64(43)).astype(np.int64)
        self.slots = np.full(1 << 21, len(pieces), np.int32)
        self.slots[at] = np.arange(len(pieces))
        # pieces that share a slot with another one are also looked for by search
        lost = np.flatnonzero(self.slots[at] != np.arange(len(pieces)))
        self.shared = np.zeros(len(pieces) + 1, bool)
        self.shared[self.slots[at[lost]]] = True
        self.lost = lost[np.argsort(keys[lost])]

    def find(self, h: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or the number of pieces where there is none."""
        found = self.slots[(mix(h) >> np.uint64(43)).astype(np.int64)]
        miss = self.keys[found] != h
        if len(self.lost):
            again = np.nonzero(miss & self.shared[found])
            k = self.lost[np.minimum(np.searchsorted(self.keys[self.lost], h[again]), len(self.lost) - 1)]
            hit = self.keys[k] == h[again]
            found[miss] = len(self.pieces)
            found[tuple(a[hit] for a in again)] = k[hit]
        else:
            found[miss] = len(self.pieces)
        return found

    def words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray | None = None,
              expected: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word, a space in front of it.

        Given ``counts``, adds to ``expected`` how often each piece is expected in so many of these words.
        """
        size = lengths + 1
        out, order = np.zeros(len(starts)), np.argsort(size, kind="stable")
        while len(order):
            near = size[order[:_AT_ONCE]]
            # places whose pieces are held at once; a sixteenth of what the recursion's values may take
            places = np.arange(1, len(near) + 1) * np.maximum(np.minimum(near, PART_BYTES), near // 16)
            own, order = np.split(order, [max(1, int(np.searchsorted(places, _PLACES, "right")))])
            out[own] = self._block(data, starts[own] - 1, size[own], None if counts is None else counts[own], expected)
        return out

    def _found(self, data: np.ndarray, begin: np.ndarray, first: int, last: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Pieces between two places of each word: for each length that occurs, their numbers and scores by place."""
        letters = _LOWER[data[np.clip(begin + np.arange(first, last)[:, None], 0, len(data) - 1)]]
        if first == 0:
            letters[0] = 0x20
        value = letters.astype(np.uint64) + np.uint64(1)
        h, found = value, []
        for length in range(1, min(self.lengths[-1], last - first) + 1):
            if length > 1:
                h = h[:-1] * _FACTOR + value[length - 1 :]
            if length in self.lengths:
                own = self.find(h)
                if length == 1 or (own < len(self.pieces)).any():
                    found.append((length, own, self.logs[own]))
        return found

    def _block(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray, counts: np.ndarray | None, expected: np.ndarray | None) -> np.ndarray:
        """``words`` for some words of like size.

        Pieces are looked up part by part, each with as much before and behind it as the longest piece has bytes,
        so that those across a border count too.
        """
        long, n, most = int(size.max()), len(size), self.lengths[-1]
        kind = np.float32 if long <= _SHORT else np.float64
        forward = np.zeros((long + 1, n), kind)
        parts = [(k, min(k + PART_BYTES, long), max(k - most, 0), min(k + PART_BYTES + most, long)) for k in range(0, long, PART_BYTES)]
        for low, high, first, last in parts:
            found = self._found(data, begin, first, last)
            for j in range(low + 1, high + 1):
                forward[j] = _log_sum(np.stack([forward[j - m] + score[j - m - first] for m, _, score in found if m <= j - first]))
        total = forward[size, np.arange(n)]
        if counts is not None and expected is not None:
            back = np.full((long + 1, n), _NONE, kind)
            back[size, np.arange(n)] = 0
            for low, high, first, last in reversed(parts):
                if high < long:  # those of the last part are still there
                    found = self._found(data, begin, first, last)
                for i in range(high - 1, low - 1, -1):
                    after = _log_sum(np.stack([score[i - first] + back[i + m] for m, _, score in found if i + m <= last]))
                    back[i] = np.where(i < size, after, back[i])
                for m, own, score in found:
                    at, word = np.nonzero(own[low - first : high - first] < len(self.pieces))
                    here = at + low - first
                    share = np.exp(np.minimum(forward[at + low, word] + score[here, word] + back[at + low + m, word] - total[word], 0))
                    expected += np.bincount(own[here, word], share * counts[word], len(expected))
        return total


def _log_sum(terms: np.ndarray) -> np.ndarray:
    most = terms.max(axis=0)
    return most + np.log(np.exp(terms - most).sum(axis=0))


def first_lattice(tokenizer_file: str) -> Lattice:
    """The vocabulary's pieces that can be part of a lower-case word, weighted by their place in it.

    Vocabularies list frequent pieces first, so a piece's weight is 1 over its place.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        ranks = Tokens(f.read()).ranks
    blank = set(b" \t\n\v\f\r")
    fit = sorted((rank, p) for p, rank in ranks.items() if p == p.lower() and not blank & set(p[1:]) and (p[0] not in blank or p[0] == 0x20))
    weights = 1 / np.array([rank + 100 for rank, _ in fit])
    return Lattice([p for _, p in fit], np.log(weights / weights.sum()), 0.0)


class _Words:
    """The distinct words of some documents: hash, count, and where one of each stands."""

    def __init__(self, texts: Texts):
        hashes, starts, lengths, bounds = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for at, part in texts.parts():
            own = part.starts()
            h, b = part.words(lower=True)
            hashes.append(h)
            starts.append(own + at)
            lengths.append(part.lengths(own))
            bounds.append(b[1:] + bounds[-1][-1])
        self.bounds = np.concatenate(bounds)
        h, first, self.of_word, self.counts = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
        self.hashes = h.view(np.int64)
        self.starts, self.lengths = np.concatenate(starts)[first], np.concatenate(lengths)[first]


def corpus_counts(docs: DataFrame, lattice: Lattice) -> DataFrame:
    """Columns piece, word and n, over all of ``docs``: counts of each word, and expected ones of each piece.

    Word rows have piece null and the word's hash; piece rows have word null.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lattice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        expected, texts = np.zeros(len(model.pieces)), 0
        for batch in batches:
            texts += len(batch)
            for part in slices(batch["text"], _TOGETHER):
                words = _Words(part)
                model.words(part.data, words.starts, words.lengths, words.counts, expected)
                yield rows(words.hashes, words.counts, False)
        yield rows(np.array([END]), np.array([texts]), False)
        yield rows(np.flatnonzero(expected), expected[expected > 0], True)

    def rows(key: np.ndarray, n: np.ndarray, piece: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), piece)), pa.array(key.astype(np.int64)), pa.array(n.astype(np.float64))], ["piece", "key", "n"])

    found = docs.select("text").mapInArrow(count, "piece boolean, key long, n double")
    return stored(found.groupBy("piece", "key").agg(F.sum("n").alias("n")).where(F.col("n") > 0), "corpus-counts")


def fitted(lattice: Lattice, counts: DataFrame, prior: float = 1000.0) -> Lattice:
    """``lattice`` with scores from the expected counts; each piece also gets its share of ``prior`` counts."""
    got = counts.where(F.col("piece")).select("key", "n").toArrow()  # one row per piece of the vocabulary at most
    n = prior * np.exp(lattice.logs[:-1].astype(float))
    n[got["key"].to_numpy()] += got["n"].to_numpy()
    ends = 1 + (counts.where(~F.col("piece") & (F.col("key") == END)).agg(F.sum("n")).first()[0] or 0)
    total = n.sum() + ends
    return Lattice(lattice.pieces, np.log(n / total), float(np.log(ends / total)))


def frequent_words(words: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, float]:
    """Hashes and counts of the most frequent words, sorted by hash, and the least count among them.

    Counts are cut at a power of the eighth root of 2, so that at most ``most`` words are taken.
    """
    level = F.floor(8 * F.log2("n"))
    least = float("inf")
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred levels
        most -= row["count"]
        if most < 0:
            break
        least = row["level"]
    got = words.where(level >= F.lit(least)).select("key", "n").toArrow().sort_by("key")
    return got["key"].to_numpy(), got["n"].to_numpy(), least


def score(docs: DataFrame, training: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each of ``docs`` (doc_id, text): n_tokens, n_known, train_tokens, base_score and score.

    ``training`` has the texts to learn from.  Scores are base-10 logs of the text's probability, the plain word
    model's in base_score.  A null text counts as empty and has only its end.
    """
    ship_package(docs.sparkSession)
    start = first_lattice(tokenizer_file)
    counts = corpus_counts(training, start)
    words = counts.where(~F.col("piece"))
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.count(F.lit(1))).first()
    keys, known, least = frequent_words(words)
    sent = docs.sparkSession.sparkContext.broadcast((fitted(start, counts), keys, known))

    def scored(texts: pa.Array) -> pa.Array:
        model, keys, known = sent.value
        out: list[list] = [[], [], [], [], []]
        for part in slices(texts, _TOGETHER):
            own = _Words(part)
            logs = model.words(part.data, own.starts, own.lengths) / np.log(10)
            at = np.minimum(np.searchsorted(keys, own.hashes), max(len(keys) - 1, 0))
            found = keys[at] == own.hashes if len(keys) else np.zeros(len(at), bool)
            base = np.where(found, np.log10(known[at] + 1), 0) if len(keys) else np.zeros(len(at))
            rare = ~found[own.of_word]
            left = own.hashes[own.of_word[rare]]
            values = (np.diff(own.bounds) + 1, totals(~rare, own.bounds), totals(base[own.of_word], own.bounds),
                      totals(logs[own.of_word], own.bounds) + model.end / np.log(10),
                      np.split(left, np.cumsum(totals(rare, own.bounds))[:-1]))
            for column, value in zip(out, values, strict=True):
                column.extend(value)
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64())}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(out, kinds.values(), strict=True)], names=list(kinds))

    kind = "n_tokens long, n_known long, base double, score double, rare array<long>"
    rows = stored(docs.select("doc_id", F.arrow_udf(scored, kind)("text").alias("s")).select("doc_id", F.monotonically_increasing_id().alias("row"), "s.*"), "scored-texts")
    # words that weren't sent: their counts are joined in
    rare = rows.select("row", F.explode("rare").alias("key"))
    rest = words.where((F.floor(8 * F.log2("n")) < F.lit(least)) & (F.col("key") != END)).select("key", "n")
    joined = rare.join(rest, "key").groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"))
    size = float(np.log10(n + distinct + 1))
    ends = words.where(F.col("key") == END).agg(F.coalesce(F.sum("n"), F.lit(0.0))).first()[0]  # every text has one end
    return rows.join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("add", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * size).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them; ``held_out`` marks the rest."""
    docs = read(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    found = score(docs, docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

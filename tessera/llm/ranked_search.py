"""Exact ranked search for texts by their terms, with documents in buckets of like vector length.

A document is a vector with one impact for each term; a query's score is its inner product with
it.  Only terms of the queries matter, so vectors have these alone.  They are sorted by length, longest
first, and cut into buckets.  For a query whose k-th best score so far is known:

* a bucket is skipped when the query's length times the bucket's greatest can't reach that score
  (Cauchy-Schwarz);
* inside a bucket, the query's heaviest coordinates are added up first, until the others together can't
  reach the score any more; documents with none of them, or with too little, are left out;
* what survives is scored again, exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, stored
from tessera.llm.textbytes import Texts, owners, slices, totals
from tessera.session import ship_package

#: Queries answered in one pass over the documents.
QUERIES = 2000
#: Most documents, and most of their terms, in a bucket.
BUCKET_ROWS, BUCKET_TERMS = 4096, 1 << 20

#: Letters and digits of ASCII and all bytes of other characters make up terms; A-Z become a-z, the rest blanks.
_TERM = np.full(256, 0x20, np.uint8)
for _low, _high, _to in ((0x30, 0x3A, 0x30), (0x41, 0x5B, 0x61), (0x61, 0x7B, 0x61), (0x80, 0x100, 0x80)):
    _TERM[_low:_high] = np.arange(_to, _to + _high - _low)

_PROFILE = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the texts: the first text's number, hashes of all terms, and where each text's begin."""
    for part in slices(texts):
        yield part.first, *Texts(part.first, _TERM[part.data], part.bounds).words()


@dataclass
class Query:
    """A query's terms as places in the vocabulary, heaviest first, with their whole weights."""

    terms: np.ndarray
    weights: np.ndarray
    shares: np.ndarray  # the query's side of each coordinate
    rest: np.ndarray  # length of what is left from each coordinate on; 0 at the end


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int
    terms: int
    frequency: np.ndarray  # documents that hold each term of the vocabulary

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.frequency + 1))).astype(np.int64)

    def impacts(self, n_terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Impact of each term in its document; long documents' terms count less."""
        long = 100 - 75 + 75 * n_terms * self.documents // max(self.terms, 1)
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(long, np.diff(bounds)))


def profiles(docs: DataFrame, doc_id: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """For each document its number of terms, and how often it has each term of the (sorted) vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of one pass's queries

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, bounds in terms(batch["text"]):
                n = len(bounds) - 1
                place = np.searchsorted(known.value, found)
                hit = known.value[np.minimum(place, len(known.value) - 1)] == found
                pairs, counts = np.unique(owners(bounds)[hit] * len(known.value) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * len(known.value)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (pairs % len(known.value), counts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n), pa.array(np.diff(bounds)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(count, _PROFILE)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin."""
    bounds = np.concatenate([[0], np.cumsum(np.array(lists.value_lengths(), np.int64))])
    return lists.flatten().to_numpy(), bounds


def corpus_of(found: DataFrame, size: int) -> Corpus:
    """Totals over all profiles.  Each task adds up its own and sends one number for each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            sums[:size] += np.bincount(_flat(batch["terms"])[0], minlength=size)
            n = batch["n_terms"].to_numpy()
            sums[size:] += np.count_nonzero(n), n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(sums)], ["at", "n"])

    sums = np.zeros(size + 2, np.int64)
    for r in found.select("terms", "n_terms").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[r["at"]] = r["n"]
    return Corpus(int(sums[size]), int(sums[size + 1]), sums[:size])


def lengths(corpus: Corpus, n_terms: pa.Array, found: pa.Array, counts: pa.Array) -> pa.Array:
    """Length of each document's vector."""
    places, bounds = _flat(found)
    impacts = corpus.impacts(n_terms.to_numpy(), _flat(counts)[0], bounds).astype(float)
    return pa.array(np.sqrt(totals(impacts * impacts * corpus.weights()[places], bounds)))


class Bucket:
    """Documents of like length, by document and by term."""

    def __init__(self, rows: pa.RecordBatch, corpus: Corpus):
        self.ids, self.lengths = rows["doc_id"], rows["length"].to_numpy()
        self.terms, self.bounds = _flat(rows["terms"])
        self.impacts = corpus.impacts(rows["n_terms"].to_numpy(), _flat(rows["counts"])[0], self.bounds)
        order = np.argsort(self.terms, kind="stable")
        self.documents = owners(self.bounds)[order]
        self.shares = (np.sqrt(corpus.weights()[self.terms].astype(float)) * self.impacts)[order]
        self.of_term = np.searchsorted(self.terms[order], np.arange(len(corpus.frequency) + 1))

    def survivors(self, query: Query, least: float) -> np.ndarray:
        """Documents that can reach ``least``, by the query's heaviest coordinates and the length of the rest."""
        least *= 1 - 1e-9
        if not len(query.terms) or query.rest[0] * self.lengths.max(initial=0) < least:
            return np.empty(0, np.int64)
        enough = max(1, int(np.argmax(query.rest * self.lengths.max(initial=0) < least))) if least > 0 else len(query.terms)
        spans = [slice(self.of_term[t], self.of_term[t + 1]) for t in query.terms[:enough]]
        share = np.concatenate([self.shares[s] * q for s, q in zip(spans, query.shares)])
        sums = np.bincount(np.concatenate([self.documents[s] for s in spans]), share, len(self.ids))
        return np.flatnonzero(sums + query.rest[enough] * self.lengths >= least)

    def scores(self, query: Query, documents: np.ndarray) -> np.ndarray:
        """Exact scores of some of the documents."""
        weights = np.zeros(len(self.of_term), np.int64)
        weights[query.terms] = query.weights
        sizes = np.diff(self.bounds)[documents]
        own = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(own[-1]) + np.repeat(self.bounds[documents] - own[:-1], sizes)
        return totals(weights[self.terms[at]] * self.impacts[at], own)


#: Stands for a null id, which comes after all others among equal scores.
_NO_ID = np.iinfo(np.int64).max


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(np.array(batch["terms"].value_lengths(), np.int64))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            n = max(1, min(BUCKET_ROWS, int(np.searchsorted(ends, before + BUCKET_TERMS, "right")) - first))
            yield batch.slice(first, n)
            first += n


def search(rows: DataFrame, corpus: Corpus, queries: list[Query], least: list[float], k: int) -> DataFrame:
    """Each task's ``k`` best documents for each query among ``rows``, if they reach its least score: query, doc_id, score.

    ``rows`` are profiles with their length.  What a task finds raises the least score for its next buckets.
    """
    sent = rows.sparkSession.sparkContext.broadcast((corpus, queries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = sent.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        bar = list(least)
        for rows in _buckets(batches):
            bucket = Bucket(rows, corpus)
            ids = bucket.ids.fill_null(_NO_ID).to_numpy()
            for i, query in enumerate(queries):
                near = bucket.survivors(query, bar[i])
                if not len(near):
                    continue
                scores = bucket.scores(query, near)
                near = near[(scores > 0) & (scores >= bar[i])]
                scores = np.concatenate([best[i][1], scores[(scores > 0) & (scores >= bar[i])]])
                found = np.concatenate([best[i][0], ids[near]])
                order = np.lexsort((found, -scores))[:k]
                best[i] = found[order], scores[order]
                if len(order) == k:
                    bar[i] = max(bar[i], float(scores[order[-1]]))
        for first in range(0, len(queries), 500):
            some = best[first : first + 500]
            found, scores = (np.concatenate([b[c] for b in some]) for c in (0, 1))
            owner = np.repeat(np.arange(first, first + len(some)), [len(b[0]) for b in some])
            yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(found, mask=found == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    found = rows.select("doc_id", "n_terms", "terms", "counts", "length").mapInArrow(find, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _answer(docs: DataFrame, items: list[tuple[int | None, bytes]], k: int, doc_id: str, text: str) -> DataFrame | None:
    """The results for some queries, given as ids and the hashes of their terms; None if they have no term."""
    hashes = [np.frombuffer(h, np.uint64) for _, h in items]
    vocabulary = np.unique(np.concatenate(hashes))
    if not len(vocabulary):
        return None
    found = stored(profiles(docs, doc_id, text, vocabulary), "term-profiles")
    corpus = corpus_of(found, len(vocabulary))
    weights = corpus.weights()
    queries = []
    for h in hashes:
        own, repeats = np.unique(np.searchsorted(vocabulary, h), return_counts=True)
        shares = repeats * np.sqrt(weights[own].astype(float))
        order = np.argsort(-shares, kind="stable")
        rest = np.sqrt(np.append(np.cumsum((shares[order] ** 2)[::-1])[::-1], 0.0))
        queries.append(Query(own[order], (repeats * weights[own])[order], shares[order], rest))
    length = F.arrow_udf(lambda n, t, c: lengths(corpus, n, t, c), "double")("n_terms", "terms", "counts")
    order = [F.desc("length"), F.asc("doc_id")]
    ranged = stored(found.withColumn("length", length).where(F.col("length") > 0).repartitionByRange(*order).sortWithinPartitions(*order), "ranged-profiles")
    # the longest vectors give each query a first bar
    top = max(0.0, 1 - BUCKET_ROWS / max(corpus.documents, 1))
    longest = ranged.where(F.col("length") >= (ranged.agg(F.percentile_approx("length", top)).first()[0] or 0.0))
    least = [0.0] * len(queries)
    for r in search(longest, corpus, queries, least, k).where(F.col("rank") == k).collect():
        least[r["query"]] = float(r["score"])
    ids = docs.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], "query long, item_id long")
    return search(ranged, corpus, queries, least, k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item: item_id, rank, doc_id, score.

    Documents without a term in common with an item never appear, so null and empty texts have no part in
    the result; equal scores rank by id, a null id last.  Repeated rows count as documents, or items, of their own.
    Items are answered in blocks of 2,000, each with one pass over the documents.
    """
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [h[a:b].tobytes() for _, h, bounds in terms(batch["text"]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(own, pa.binary())], ["item_id", "hashes"])

    asked = items.select(items[item_id].cast("long").alias("item_id"), items[item_text].alias("text")).mapInArrow(hashed, "item_id long, hashes binary")
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in batched(asked.toLocalIterator(), QUERIES):
        found = _answer(docs, [(r["item_id"], bytes(r["hashes"])) for r in block], k, doc_id, text)
        out = out if found is None else out.unionByName(found)
    return out


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

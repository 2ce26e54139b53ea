"""Exact search for the largest inner products, by vector length.

Vectors are sorted by length and dealt to buckets of neighbours.  A query meets the longest bucket
first, which gives it a score that its k best must reach.  In every other bucket that score, divided by the
query's length and the bucket's greatest, is the least cosine that can still matter:

* above 1, the bucket is skipped;
* when it is high, only vectors whose share in the query's main coordinate allows it are taken up;
* otherwise only those that are long enough.

What remains is multiplied out, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, stored
from tessera.session import ship_package

BUCKET_ROWS, QUERY_ROWS = 4096, 512
#: Least cosine from which on the main coordinate is looked at instead of the length.
BY_COORDINATE = 0.6
#: Floats hold every sum in the product of two vectors exactly, if both are shorter than this.
EXACT_LENGTH = 2.0 ** 26

_BLOCK = "ids binary, vectors binary, width long, longest double"


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int = 1024) -> DataFrame:
    """Columns id, v and length, with each component x as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite component, are left out.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    v = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return rows.where(F.col(vec_id).isNotNull() & fine).select(F.col(vec_id).cast("long").alias("id"), v.alias("v")).withColumn("length", F.sqrt(square))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    sizes = np.array(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: int):
    """A function that packs sorted rows of id, v and length into blocks of at most ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), rows):
                part = batch.slice(k, rows)
                v = _matrix(part["v"])
                values = [part["id"].to_numpy().tobytes()], [v.tobytes()], [v.shape[1]], [part["length"].to_numpy().max()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(values, (pa.binary(), pa.binary(), pa.int64(), pa.float64()), strict=True)], ["ids", "vectors", "width", "longest"])

    return pack


def _open(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and lengths of a block.

    The vectors are floats if their products are exact as such, since these are multiplied much faster than whole numbers.
    """
    ids = np.frombuffer(ids, np.int64)
    whole = np.frombuffer(vectors, np.int64).reshape(len(ids), width)
    floats = whole.astype(float)
    lengths = np.sqrt((floats ** 2).sum(axis=1))
    return ids, floats if lengths.max(initial=0) < EXACT_LENGTH else whole, lengths


def best(query_id: int, query: np.ndarray, bucket: tuple[np.ndarray, np.ndarray, np.ndarray], k: int,
         least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best in one bucket among those that reach ``least``.

    The bucket's vectors are sorted by length, longest first.  Where a query and a vector differ in
    width, the missing components count as 0.
    """
    ids, vectors, lengths = bucket
    width = min(len(query), vectors.shape[1])
    query, own = query[:width], float(np.sqrt((query[:width].astype(float) ** 2).sum()))
    if own and least > 0 and len(ids):
        cosine = least / (own * max(lengths[0], 1.0)) * (1 - 1e-9)
        if cosine > 1:
            return ids[:0], ids[:0]
        reach = np.searchsorted(-lengths, -least / own * (1 - 1e-9), "right")
        ids, vectors, lengths = ids[:reach], vectors[:reach], lengths[:reach]
        if cosine >= BY_COORDINATE:
            # the angles that query and vector have to the main axis can't differ by more than the angle between them
            main = int(np.abs(query).argmax())
            angle, apart = np.arccos(np.clip(query[main] / own, -1, 1)), np.arccos(cosine)
            share = vectors[:, main] / np.maximum(lengths, 1.0)
            near = (share >= np.cos(min(np.pi, angle + apart)) - 1e-9) & (share <= np.cos(max(0.0, angle - apart)) + 1e-9)
            ids, vectors = ids[near], vectors[near]
    if vectors.dtype != query.dtype:  # one side is too long for floats
        vectors, query = vectors.astype(np.int64), query.astype(np.int64)
    scores = (vectors[:, :width] @ query).astype(np.int64)
    keep = (ids != query_id) & (scores >= least)
    scores, found = scores[keep], ids[keep]
    if len(scores) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        scores, found = scores[keep], found[keep]
    order = np.lexsort((found, -scores))[:k]
    return found[order], scores[order]


def top_products(rows: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row its ``k`` largest inner products with all other rows: query_id, rank, vec_id, score.

    Equal scores rank by id.  Rows with a query's own id are never its results.  Queries and buckets
    meet block by block, so neither has to fit into one task.
    """
    ship_package(rows.sparkSession)
    whole = stored(whole_vectors(rows, vec_id, vector), "whole-vectors")
    by_length = [F.desc("length"), F.asc("id")]
    buckets = stored(whole.repartitionByRange(*by_length).sortWithinPartitions(*by_length).mapInArrow(_blocks(BUCKET_ROWS), _BLOCK), "vector-buckets")
    first = buckets.orderBy(F.desc("longest"), "ids").limit(1).toArrow().to_pylist()  # one bucket
    start = _open(*[first[0][c] for c in ("ids", "vectors", "width")]) if first else _open(b"", b"", 0)

    def with_least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Query blocks with the score that each query's k best reach in the longest bucket, and the length any better vector has."""
        for batch in batches:
            for row in batch.to_pylist():
                least, needed = [], []
                for i, q, own in zip(*_open(row["ids"], row["vectors"], row["width"]), strict=True):
                    _, scores = best(i, q, start, k, -np.inf)
                    least.append(float(scores[-1]) if len(scores) == k else -np.inf)
                    needed.append(least[-1] / own * (1 - 1e-9) if own and least[-1] > 0 else 0.0)
                yield pa.RecordBatch.from_pylist([{"q_ids": row["ids"], "q_vectors": row["vectors"], "q_width": row["width"], "least": np.array(least).tobytes(), "needed": min(needed)}])

    queries = whole.where(is_query).mapInArrow(_blocks(QUERY_ROWS), _BLOCK).mapInArrow(with_least, "q_ids binary, q_vectors binary, q_width long, least binary, needed double")
    queries = stored(queries, "query-blocks")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket = _open(row["ids"], row["vectors"], row["width"])
                ids, vectors, _ = _open(row["q_ids"], row["q_vectors"], row["q_width"])
                out: list[tuple[np.ndarray, ...]] = []
                for i, q, least in zip(ids, vectors, np.frombuffer(row["least"]), strict=True):
                    found, scores = best(i, q, bucket, k, least)
                    out.append((np.full(len(found), i), found, scores))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    # a block of queries meets the buckets whose longest vector is long enough for at least one of them
    pairs = buckets.repartition("ids").join(queries, F.col("longest") >= F.col("needed"))
    found = pairs.select("ids", "vectors", "width", "q_ids", "q_vectors", "q_width", "least").mapInArrow(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest products of every hundredth vector with all others."""
    return top_products(read(spark, folder, "embeddings"), F.col("id") % 100 == 0)

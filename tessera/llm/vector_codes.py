"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted in rounds: assign every part to its nearest entry, then move each entry to the mean of
its parts.  The nearest entry is found by Orchard's method.  Every entry has a list of the others,
nearest first.  A search walks the list of the best entry so far; when it meets a better one, it goes on with that
one's list, passing over entries it has seen.  Once the list reaches entries more than twice as far away
from the best entry as the vector is, none of the rest can be nearer, and the search is over.

All distances are whole numbers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, stored
from tessera.operators.sizing import broadcast_if_small
from tessera.session import ship_package

SCALE = 1024
#: Parts searched at the same time.
ROWS = 8192


def whole_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Columns vec_id, v and label, with each component x as floor(1024 * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = rows[vector]
    fine = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    return rows.where(fine).select(rows[vec_id].cast("long").alias("vec_id"), whole.alias("v"), rows[label].alias("label"))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = a - b
    return np.einsum("...i,...i->...", d, d)


class Codebook:
    """Entries for one part of the vectors, with each entry's list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = _squares(entries[:, None], entries[None])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, parts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part and its squared distance; of equally near ones, the first.

        ``first`` names the entry from which each search starts.
        """
        best = first.copy()
        distance = _squares(parts, self.entries[best])
        seen = np.zeros((len(parts), len(self.entries)), bool)
        seen[np.arange(len(parts)), best] = True
        at = np.zeros(len(parts), np.int64)  # place in the list of the best entry
        open_ = np.arange(len(parts))
        while len(open_):
            own, place = best[open_], at[open_]
            # twice the distance is four times its square; equally near entries lie within it, too
            more = (place < len(self.entries)) & (self.apart[own, np.minimum(place, len(self.entries) - 1)] <= 4 * distance[open_])
            open_, own, place = open_[more], own[more], place[more]
            at[open_] += 1
            other = self.neighbours[own, place]
            new = ~seen[open_, other]
            rows, other = open_[new], other[new]
            seen[rows, other] = True
            d = _squares(parts[rows], self.entries[other])
            better = (d < distance[rows]) | ((d == distance[rows]) & (other < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], at[rows] = other[better], d[better], 0
        return best, distance


class Codebooks:
    """One codebook for each of the equal parts of the vectors."""

    def __init__(self, entries: np.ndarray):
        """``entries``: part, entry, component."""
        self.entries, self.books = entries, [Codebook(e) for e in entries]

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as vector, part, component; missing components count as 0."""
        parts, _, size = self.entries.shape
        sizes = np.array(vectors.value_lengths(), np.int64)
        out = np.zeros((len(sizes), parts * size), np.int64)
        out[np.arange(parts * size) < sizes[:, None]] = vectors.flatten().to_numpy()
        return out.reshape(len(sizes), parts, size)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part the nearest entry and the squared distance."""
        found = []
        for k, book in enumerate(self.books):
            # searches start at the entry with the nearest sum of components
            sums = book.entries.sum(axis=1)
            order = np.argsort(sums, kind="stable")
            place = np.searchsorted(sums[order], vectors[:, k].sum(axis=1))
            found.append(book.nearest(vectors[:, k], order[np.minimum(place, len(order) - 1)]))
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks | None:
    """The parts of the vectors with the smallest ids; None without a vector."""
    first = vectors.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    if not first:
        return None
    size = -(-(vectors.agg(F.max(F.size("v"))).first()[0]) // parts)
    out = np.zeros((len(first), parts * size), np.int64)
    for row, r in zip(out, first, strict=True):
        row[: len(r["v"])] = r["v"]
    return Codebooks(out.reshape(len(first), parts, size).transpose(1, 0, 2).copy())


def moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the rounded-down mean of the parts nearest to it; unused ones stay.

    Each task adds up its own vectors, so one row for every entry and component leaves it.
    """
    parts, entries, size = books.entries.shape
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), np.int64)  # the last one counts
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                v = sent.value.matrix(batch["v"].slice(k, ROWS))
                own, _ = sent.value.assign(v)
                for p in range(parts):
                    np.add.at(sums[p, :, :size], own[:, p], v[:, p])
                    sums[p, :, size] += np.bincount(own[:, p], minlength=entries)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["at", "total"])

    sums = np.zeros(parts * entries * (size + 1), np.int64)
    for r in vectors.select("v").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
        sums[r["at"]] = r["total"]
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[..., size:]
    return Codebooks(np.where(counts > 0, sums[..., :size] // np.maximum(counts, 1), books.entries))


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for the ``vectors``, which should be stored; None if there are none."""
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if books else 0):
        books = moved(vectors, books)
    return books


def compress(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error (squared distance) of every vector."""
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                rows = batch.slice(k, ROWS)
                own, distance = sent.value.assign(sent.value.matrix(rows["v"]))
                codes = [bytes(c).hex() for c in own.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], pa.array(codes), pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "v", "label").mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def compressed(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all usable vectors: vec_id, code, error, label_error (the errors of its label together), codebooks_sha256.

    Vectors that are null or hold a null or non-finite component are left out.  Ids may repeat or be null; each row gets
    its code.  Shorter vectors are filled up with zeros.  Components must be below 2 ** 17 in size, so that squared
    distances fit into 64 bits.  A table without usable vectors gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = stored(whole_vectors(rows, vec_id, vector, label), "code-vectors")
    books = fit(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    codes = stored(compress(vectors, books), "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(broadcast_if_small(sums), F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of four parts for every embedding."""
    return compressed(read(spark, folder, "embeddings"))

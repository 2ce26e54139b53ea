"""A text classifier on learned subword vectors, trained with numpy.

Every word and every run of 3 and of 5 bytes is hashed to one of ``BUCKETS`` vectors; words equal to the
word before them share one vector.  A text is the mean of its vectors; a softmax layer turns it into class probabilities.  Vectors and
layer are learned by stochastic gradient descent on the driver, from a bounded sample of
labelled rows.

With two classes the difference of their scores is linear in the mean vector, so
scoring needs one number per bucket instead of a vector, and the executors receive only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import fold_of, free_name, read
from tessera.llm.textbytes import Texts, slices, totals
from tessera.session import ship_package

BUCKETS = 1 << 17
#: Labelled documents that a model learns from at most; the ids with the smallest hashes are taken.
SAMPLE_ROWS = 6000


def features(part: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers of words and of byte runs, each with the documents' bounds."""
    words, bounds = part.words()
    own = (words >> np.uint64(64 - 17)).astype(np.int32)
    own[1:][words[1:] == words[:-1]] = 0
    yield own, bounds
    data = part.data.astype(np.uint32)
    for n, factor in ((3, 0x9E3779B1), (5, 0x85EBCA6B)):
        if len(data) < n:
            continue
        h = data[: len(data) - n + 1].copy()
        for k in range(1, n):
            h = h * np.uint32(0x01000193) + data[k : len(data) - n + 1 + k]
        h *= np.uint32(factor)
        # a run that begins in one document and ends in the next belongs to neither
        last = np.maximum(part.bounds[1:] - n + 1, part.bounds[:-1])
        keep = np.zeros(len(h) + 1, np.int32)
        np.add.at(keep, np.minimum(part.bounds[:-1], len(h)), 1)
        np.add.at(keep, np.minimum(last, len(h)), -1)
        keep = np.cumsum(keep[:-1]) > 0
        yield (h[keep] >> np.uint32(32 - 17)).astype(np.int32), np.concatenate([[0], np.cumsum(last - part.bounds[:-1])])


def counted_features(texts: pa.Array) -> pa.Array:
    """For each text its bucket numbers and how often each occurs, packed by ``_pack``."""
    out = []
    for part in slices(texts):
        kinds = list(features(part))
        for k in range(part.n):
            own, n = np.unique(np.concatenate([f[b[k] : b[k + 1]] for f, b in kinds]), return_counts=True)
            out.append(_pack(own, n))
    return pa.array(out, pa.binary())


def _pack(own: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted bucket numbers as differences, then the counts, compressed: a tenth of the size."""
    return zstandard.ZstdCompressor(level=1).compress(np.concatenate([np.diff(own, prepend=0), n]).astype(np.int32).tobytes())


def _unpack(row: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and the share of each in the text."""
    steps, n = np.frombuffer(zstandard.ZstdDecompressor().decompress(row), np.int32).reshape(2, -1)
    return np.cumsum(steps), (n / max(n.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """``weights``: what each bucket adds to the log odds of class 1, as a mean; ``bias`` adds once."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Probability of class 1 for each text; of an empty one, what the bias gives."""
        out = [np.empty(0)]
        for part in slices(texts):
            total, n = np.zeros(part.n), np.zeros(part.n)
            for own, bounds in features(part):
                total += totals(self.weights[own], bounds)
                n += np.diff(bounds)
            out.append(1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias))))
        return pa.array(np.concatenate(out))

    def column(self, text: Column) -> Column:
        sent = text_session().sparkContext.broadcast(self)  # half a megabyte, whatever the data
        return F.arrow_udf(lambda texts: sent.value.score(texts), "double")(text)


def text_session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def train(rows: list[bytes], labels: np.ndarray, dim: int = 12, epochs: int = 8, rate: float = 1.0, seed: int = 7) -> Model:
    """Learn vectors and softmax layer from counted features and 0/1 labels.

    Without rows the model gives 0.5; with rows of one class only it leans towards that class.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            own, share = _unpack(rows[k])
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[own]
            z = layer @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[k]] -= 1
            back = p @ layer
            layer -= now * np.outer(p, mean)
            bias -= 0.1 * now * p
            # shares are small: the vectors' steps are scaled up so that they keep pace with the layer's
            vectors[own] -= (20 * now) * np.outer(share, back)
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of ``label`` (0 or 1) from at most ``sample_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label; rows without a label or id
    don't count.
    """
    ship_package(docs.sparkSession)
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("mark"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "mark").limit(sample_rows)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    counted = F.arrow_udf(counted_features, "binary")
    # of documents that share an id one counts, always the same
    once = joined.select("doc_id", "mark", counted("text").alias("features")).groupBy("doc_id", "mark").agg(F.min("features").alias("features"))
    got = once.toArrow().sort_by([("doc_id", "ascending"), ("mark", "ascending")])
    return train(got["features"].to_pylist(), got["mark"].to_numpy())


def keep_likely_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is of quality 1 with a probability of ``least`` or more."""
    score = free_name(docs, "score")
    columns = [f"`{c}`" for c in docs.columns]
    return docs.withColumn(score, fit(docs, labels).column(docs["text"])).where(F.col(score) >= least).select(*columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth whose labels the model never saw.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), model.column(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

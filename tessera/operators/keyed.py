"""Keyed collections of words: keying, per-key folds, counts and estimates.

Words are maximal runs of non-white-space characters; a word's key is its first
character lower-cased by simple mapping.  Order-sensitive folds sort on explicit
position columns, never on arrival order, so results do not depend on partitioning.
"""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from statistics import NormalDist, fmean, stdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import chars, initial_key, words

#: Files counted before an estimate has an upper bound; also the size of the first batch of files.
FIRST_FILES = 32


def word_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per word occurrence: ``id_col, word_pos, word, key``."""
    return (df.select(id_col, F.posexplode(words(text_col)).alias("word_pos", "word"))
            .withColumn("key", initial_key("word")))


def char_rows(wrows: DataFrame, id_col: str) -> DataFrame:
    """One row per code point of each word: ``id_col, word_pos, char_pos, ch``."""
    return wrows.select(id_col, "word_pos", F.posexplode(chars("word")).alias("char_pos", "ch"))


def count_by(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def sampled_counts(df: DataFrame, col: str, fraction: float, confidence: float, seed: int) -> DataFrame:
    """Frequencies estimated from a Bernoulli sample of rows, with simultaneous bounds.

    With ``n`` sampled occurrences of a value, its interval holds every mean
    ``mu = N * fraction`` for which ``n`` lies within ``z`` standard deviations of ``mu``
    (variance ``mu * (1 - fraction)``), solved in closed form and scaled back by
    ``1 / fraction``.  ``z`` splits ``1 - confidence`` over all sampled values, so the
    whole table of intervals holds at once with the stated confidence, not just each
    interval on its own.
    """
    # the sampled counts are needed twice (their number sets z): materialise them once
    counts = (df.sample(withReplacement=False, fraction=fraction, seed=seed)
              .groupBy(col).agg(F.count(F.lit(1)).alias("n"))).checkpoint(eager=True)
    values = max(counts.count(), 1)
    z = NormalDist().inv_cdf(1 - (1 - confidence) / (2 * values))
    k = z * z * (1 - fraction)
    n = F.col("n").cast("double")
    b = 2 * n + F.lit(k)
    root = F.sqrt(b * b - 4 * n * n)
    return counts.select(col,
                         (n / fraction).alias("estimate"),
                         ((b - root) / 2 / fraction).alias("low"),
                         ((b + root) / 2 / fraction).alias("high"))


def count_within(df: DataFrame, timeout_ms: int, confidence: float) -> tuple[float, float, float, bool]:
    """Row count as (estimate, low, high, complete), returned after ``timeout_ms`` at the latest.

    Partitions counted by then give the estimate and its bounds, and the rest of the job is
    cancelled.  With none counted yet, the bounds are zero and infinity.  ``complete`` is true
    when every partition was counted; all three numbers are the exact count then.
    """
    context = df.sparkSession.sparkContext
    tag = f"count-{uuid.uuid4().hex}"
    context.addJobTag(tag)
    try:
        result = df.select()._jdf.javaRDD().countApprox(timeout_ms, confidence)
        complete = result.isInitialValueFinal()
        seen = result.initialValue()
        if not complete:
            context.cancelJobsWithTag(tag)
    finally:
        context.removeJobTag(tag)
    return seen.mean(), seen.low(), seen.high(), complete


def rows_from_files(counted: Sequence[tuple[int, int]], total_bytes: int, confidence: float) -> tuple[float, float, float]:
    """Row count of a table as (estimate, low, high) from some of its files.

    ``counted`` has the rows and bytes of files in the order drawn, where a file's chance to be drawn
    next grows with its bytes.  Each draw gives an estimate of its own: the rows of all files before
    it, and its rows per byte for all bytes that were left.  These estimates are unbiased and
    uncorrelated however uneven the files are, so their spread gives the bounds (Student's t, on a log
    scale).  Files with unusually many rows per byte are easily missed, which makes such bounds too narrow;
    they are therefore set for a fifth of the error that ``confidence`` allows.
    """
    draws, rows, left = [], 0, total_bytes
    for n, size in counted:
        draws.append(rows + n * left / size)
        rows, left = rows + n, left - size
    if len(draws) < FIRST_FILES:
        return max(fmean(draws), rows) if draws else 0.0, float(rows), math.inf
    z, free = NormalDist().inv_cdf(1 - (1 - confidence) / 10), len(draws) - 1
    # the t quantile as a series around the normal one
    t = z + (z**3 + z) / (4 * free) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * free**2)
    estimate = fmean(draws)
    if not estimate:
        return 0.0, 0.0, math.inf
    around = math.exp(t * stdev(draws) / math.sqrt(len(draws)) / estimate)
    return max(estimate, rows), max(estimate / around, rows), max(estimate * around, rows)


def count_files_within(spark: SparkSession, path: str, timeout_ms: int, confidence: float,
                       seed: int | None = None) -> tuple[float, float, float, bool]:
    """Row count of the Parquet table at ``path`` as (estimate, low, high, complete), after ``timeout_ms``.

    A table of up to ``FIRST_FILES`` files is counted in one job.  Else files are counted in batches that double in size; what is finished by then gives the estimate
    (see `rows_from_files`), and the rest is cancelled.  With no batch finished, the bounds
    are zero and infinity.  ``complete`` is true when every file was counted; all three numbers are the exact count then.
    """
    tag = f"count-{uuid.uuid4().hex}"
    counted: list[tuple[int, int]] = []
    total_bytes: list[int] = []

    def count_batches() -> bool:
        spark.sparkContext.addJobTag(tag)
        reader = spark.read.schema(StructType())  # only rows count, no column is read
        table = reader.parquet(path)
        if len(table.inputFiles()) <= FIRST_FILES:
            counted.append((table.count(), 1))
            return True
        name = F.col("_metadata.file_path").alias("name")
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
        files = [f for f in listed.select("path", "length", name).collect() if f.length]  # names only, as Spark itself lists them
        total_bytes.append(sum(f.length for f in files))
        draw = random.Random(seed)
        files.sort(key=lambda f: draw.expovariate(f.length))
        while len(counted) < len(files):
            batch = files[len(counted) : max(FIRST_FILES, 2 * len(counted))]
            rows = dict(reader.parquet(*[f.path for f in batch]).groupBy(name).count().collect())
            counted.extend((rows.get(f.name, 0), f.length) for f in batch)
        return True

    with ThreadPoolExecutor(1) as pool:
        counting = pool.submit(count_batches)
        complete = bool(wait([counting], timeout_ms / 1000).done)
        seen = counted.copy()
        while not counting.done():
            spark.sparkContext.cancelJobsWithTag(tag)
            wait([counting], 0.05)
    if complete:
        counting.result()  # raises what went wrong, if anything
        return *[float(sum(n for n, _ in counted))] * 3, True
    return *rows_from_files(seen, total_bytes[0] if total_bytes else 0, confidence), False

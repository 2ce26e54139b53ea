"""Dealing rows to files of similar size, each key's rows together.

Only counts decide where a key goes.  Frequent keys are looked at one by one, all others in bins by their hash; keys and
bins go to the emptiest file, largest first.  A key too frequent for one file fills up what room the files have left.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.search import place_among
from tessera.operators.windows import running_sum_mean
from tessera.session import checkpoint_dir

#: Bins for each file.
BINS = 200


def packed(sizes: Sequence[int], files: int) -> tuple[list[int], list[int]]:
    """The file, from 0, of each item, and how full the files are: the largest first, always into the emptiest."""
    room, homes = [(0, f) for f in range(files)], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        held, f = room[0]
        homes[k] = f
        heapq.heapreplace(room, (held + sizes[k], f))
    return homes, [held for held, _ in sorted(room, key=lambda r: r[1])]


def _at(numbers: Sequence[int], place: Column) -> Column:
    return F.get(F.array(*[F.lit(n).cast("long") for n in numbers]), place.cast("int"))


def lay_out(rows: DataFrame, key: str, files: int, name: str = "file") -> DataFrame:
    """``rows`` in as many partitions as ``files``, with the file's number from 1 as column ``name``.

    No file gets more than 1.2 times an even share.  All rows of a key share a file, unless they are more than a fifth of
    that share.  Nulls are a key of their own.  Equal rows are counted and travel as one.
    """
    columns = [f"`{c}`" for c in rows.columns]
    checkpoint_dir(rows.sparkSession)
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    sizes = counted.groupBy(F.col(key).alias("_key")).agg(F.sum("_copies").alias("_size")).checkpoint()
    even = (sizes.agg(F.sum("_size")).first()[0] or 0) / files
    single = sizes.where(F.col("_size") > even / 10).orderBy(F.desc("_size"), "_key").collect()  # at most ten for each file
    spread, whole = ([r for r in single if (r["_size"] > even / 5) == wide] for wide in (True, False))
    bin_of = F.pmod(F.xxhash64(key), F.lit(BINS * files))
    bins = [0] * (BINS * files)
    for r in sizes.where(F.col("_size") <= even / 10).groupBy(F.pmod(F.xxhash64("_key"), F.lit(len(bins))).alias("bin")).agg(F.sum("_size").alias("n")).collect():
        bins[r["bin"]] = r["n"]
    homes, held = packed([r["_size"] for r in whole] + bins, files)
    known = [(r["_key"], home) for r, home in zip(whole, homes)] + [(r["_key"], -1) for r in spread]
    kind = rows.schema[key].dataType.simpleString()
    placed = counted.join(F.broadcast(rows.sparkSession.createDataFrame(known, f"_key {kind}, _home int")), F.col(key).eqNullSafe(F.col("_key")), "left")
    together = placed.where("_home IS NULL OR _home >= 0").select(*columns, "_copies", F.coalesce("_home", _at(homes[len(whole):], bin_of)).cast("int").alias("_file"))

    # copies of the frequent keys' rows lie one after the other; each file takes as many as it has room for
    ends = list(accumulate(max(0, round(even + 0.5) - h) for h in held))
    order = [F.col(key), *[F.col(c) for c in columns]]
    run = running_sum_mean(placed.where("_home = -1").select(*columns, "_copies"), [], order, "_copies", "_end", "_mean")
    borders = [F.lit(e).cast("long") for e in ends[:-1]]
    first, last = place_among(F.col("_end") - F.col("_copies"), borders), place_among(F.col("_end") - 1, borders)
    cut = run.withColumn("_file", F.explode(F.sequence(first, last)))
    low = F.greatest(F.col("_end") - F.col("_copies"), _at([0, *ends[:-1]], F.col("_file")))
    high = F.when(F.col("_file") == files - 1, F.col("_end")).otherwise(F.least("_end", _at(ends, F.col("_file"))))
    apart = cut.select(*columns, (high - low).alias("_copies"), "_file").where("_copies > 0")

    dealt = together.unionByName(apart).repartitionById(files, "_file")
    return dealt.select(*columns, (F.col("_file") + 1).alias(name), F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")).drop("_copy")


def write_laid_out(rows: DataFrame, path: str, key: str, files: int, name: str = "file") -> None:
    """Write ``rows`` as :func:`lay_out` deals them, one file in a folder for each value of ``name``."""
    lay_out(rows, key, files, name).write.partitionBy(name).parquet(path)

"""Running (cumulative) aggregates that stay balanced when one group dominates.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to one task, so a group
holding a third of the rows becomes a third of the job on one core.  Here the rows are
range-partitioned on the full order ``(group, order...)``, which splits a large group
into contiguous chunks of similar size; each chunk computes its local running values,
and the totals of earlier chunks of the same group (a table of one row per chunk) are
added on top.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def range_chunks(df: DataFrame, order: Sequence[Column | str], chunks: int | None = None) -> DataFrame:
    """Add ``_chunk``: the rows range-partitioned on ``order`` into contiguous, similar-sized
    chunks, numbered in order.  Rows equal on the whole order share a chunk.

    The chunks are checkpointed: a second evaluation could draw other borders, and totals of
    one set of chunks don't fit the rows of another."""
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()


def running_sum_mean(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                     value: str, sum_name: str = "running_sum", mean_name: str = "running_avg",
                     chunks: int | None = None, ties_apart: bool = False) -> DataFrame:
    """Add the running sum and mean of ``value`` per group, rows up to and including the
    current one in ``order`` (ascending, nulls first).  Nulls are skipped; the sum is null
    until the first non-null value.

    ``order`` must make tied rows interchangeable (equal in every column that matters).  With ``ties_apart``
    a great number of tied rows is split over several chunks, too, by each row's place in its partition; ``df`` must then be
    a table or checkpointed, whose rows come in the same order when a lost task runs again.
    """
    if ties_apart:
        ranged = range_chunks(df.withColumn("_tie", F.monotonically_increasing_id()), [*groups, *order, "_tie"], chunks)
    else:
        ranged = range_chunks(df, [*groups, *order], chunks)

    per_chunk = ranged.groupBy(*groups, "_chunk").agg(
        F.sum(value).alias("_cs"), F.count(value).alias("_cc"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *groups, "_chunk",
        F.sum("_cs").over(before).alias("_carry_s"),
        F.coalesce(F.sum("_cc").over(before), F.lit(0)).alias("_carry_c"),
    )

    upto = Window.partitionBy(*groups, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_ls", F.sum(value).over(upto)).withColumn("_lc", F.count(value).over(upto))

    c = carry.alias("c")
    joined = local.alias("l").join(c, _null_safe_on(local.alias("l"), c, [*groups, "_chunk"]), "left")
    total_n = F.col("l._lc") + F.coalesce(F.col("c._carry_c"), F.lit(0))
    total_s = F.coalesce(F.col("l._ls"), F.lit(0)) + F.coalesce(F.col("c._carry_s"), F.lit(0))
    out_cols = [F.col(f"l.{name}") for name in df.columns]
    return joined.select(
        *out_cols,
        F.when(total_n > 0, total_s).alias(sum_name),
        F.when(total_n > 0, total_s / total_n).alias(mean_name),
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "pos",
                      chunks: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order) without moving
    them to a single partition.

    Rows are range-partitioned on ``order``; each chunk numbers its rows locally and adds
    the row count of all earlier chunks, taken from a table of one count per chunk.
    """
    ranged = range_chunks(df, order, chunks)
    counts = ranged.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_chunk").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_chunk")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_chunk", "_offset", "_local"))


def gathered(df: DataFrame, key: str, order: Sequence[str], item: Column, join: Callable[[Column], Column],
             sums: dict[str, Column] | None = None, chunks: int | None = None, frequent: Column | None = None) -> DataFrame:
    """One row per ``key``: ``joined``, its items in ``order`` put together by ``join``, and the totals ``sums``.

    ``join`` turns an array of items into one item.  It is applied within each chunk of the sorted rows and then to
    the chunks' results, so the rows of a very frequent key are sorted and joined by many tasks.

    ``frequent``, a condition on the key, tells which keys need that.  The rows of all other keys are then grouped
    directly, which moves them once instead of three times.
    """
    sums = sums or {}
    totals = [F.sum(k).alias(k) for k in sums]
    items = F.array_sort(F.collect_list(F.struct(*order, "_item")))
    joined = join(F.transform(items, lambda s: s["_item"]))

    def rows(of: DataFrame) -> DataFrame:
        return of.select(key, *order, item.alias("_item"), *[v.alias(k) for k, v in sums.items()])

    spread = df if frequent is None else df.where(frequent)
    pieces = range_chunks(rows(spread), [key, *order], chunks).groupBy(key, "_chunk").agg(joined.alias("_item"), *totals)
    in_order = F.array_sort(F.collect_list(F.struct("_chunk", "_item")))
    whole = pieces.groupBy(key).agg(join(F.transform(in_order, lambda s: s["_item"])).alias("joined"), *totals)
    if frequent is None:
        return whole
    others = rows(df.where(~F.coalesce(frequent, F.lit(False))))
    return whole.unionByName(others.repartition(key).groupBy(key).agg(joined.alias("joined"), *totals))

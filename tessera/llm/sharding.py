"""Sharding by a k-d tree over the documents' metadata.

The table is cut in two at a weighted median of its widest dimension (language, source or size of
the text), each part again, and so on until every part has the bytes of one shard.  Shards then hold
documents that are alike, and have nearly equal sizes.

Medians come from histograms: each job counts the bytes in 1,024 ranges of every open part
and the next one looks into the range that holds the cut.  The driver gets these counts only, and the tree
is applied as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read, stored
from tessera.operators.sizing import broadcast_if_small
from tessera.operators.windows import global_row_number

DIMENSIONS = ("of_lang", "of_source", "of_size")
_RANGES = 1024
_UNITS = 1 << 62
#: Groups of equal texts above this share of a shard's bytes are placed before all others.
LARGE_GROUP = 0.05
#: A cut is near enough when it is off by this share of a shard's bytes.
_NEAR = 0.001


@dataclass
class Part:
    """A part of the table for ``shards`` shards from ``first`` on; once cut, it has two halves."""

    first: int
    shards: int
    dimension: str = ""
    value: int = 0  # rows below it go left, as do those equal to it whose unit is below `unit`
    unit: int = 0
    halves: tuple[Part, Part] | None = None

    def leaf(self) -> Column:
        """The first shard of the uncut part that a row lies in."""
        if self.halves is None:
            return F.lit(self.first)
        at = F.col(self.dimension)
        left = (at < self.value) | ((at == self.value) & (F.col("unit") < self.unit))
        return F.when(left, self.halves[0].leaf()).otherwise(self.halves[1].leaf())


class _Search:
    """Where a part is to be cut: a range of values, then of units with one value, ever narrower."""

    def __init__(self, part: Part, low: int, high: int, goal: float):
        self.part, self.low, self.high, self.goal = part, low, high, goal
        self.by_unit = self.done = False

    def width(self) -> int:
        return (self.high - self.low) // _RANGES + 1

    def range_of(self) -> Column:
        at = F.col("unit") if self.by_unit else F.col(self.part.dimension)
        inside = at.between(self.low, self.high)
        if self.by_unit:
            inside &= F.col(self.part.dimension) == self.part.value
        return F.when(inside, F.call_function("div", at - F.lit(self.low), F.lit(self.width())))

    def narrow(self, counts: list[tuple[int, int, int]], near: float) -> None:
        """Go on with the range that holds the cut; ``counts`` has each range's bytes and units."""
        width = self.width()
        counts = sorted(counts)
        for k, size, units in counts:
            if self.goal <= size or k == counts[-1][0]:
                break
            self.goal -= size
        low, high = self.low + k * width, min(self.high, self.low + (k + 1) * width - 1)
        if size <= near or units == 1:
            end = high + 1 if self.goal > size / 2 else low
            if self.by_unit:
                self.part.unit = end
            else:
                self.part.value = end
            self.done = True
        elif width == 1 and not self.by_unit:
            self.part.value, self.by_unit, self.low, self.high = low, True, 0, _UNITS - 1
        elif width == 1:  # rows of one unit only
            self.part.unit, self.done = (low + 1 if self.goal > size / 2 else low), True
        else:
            self.low, self.high = low, high


def place_groups(sizes: list[int], shards: int) -> list[int]:
    """A shard for each group, largest first, always the emptiest one."""
    filled, homes = [0] * shards, [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        homes[k] = filled.index(min(filled))
        filled[homes[k]] += sizes[k]
    return homes


def grow_tree(rows: DataFrame, shards: int, room: list[float] | None = None) -> Part:
    """The tree for ``rows``, which has size, unit and the dimensions and must be stored.

    ``room`` tells how many bytes each shard is to get; without it all get the same.
    """
    root, room = Part(0, shards), room or [1.0] * shards

    def wanted(part: Part, n: int) -> float:
        """Share of the part's rows that its first ``n`` shards are to get."""
        own = room[part.first : part.first + part.shards]
        return sum(own[:n]) / sum(own) if sum(own) else n / part.shards

    open_parts, whole = ([root] if shards > 1 else []), None
    while open_parts:
        ends = [f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))]
        found = {r["part"]: r for r in rows.groupBy(root.leaf().alias("part")).agg(F.sum("size").alias("size"), *ends).collect()}
        if not found:
            break
        whole = whole or found[0]
        near = _NEAR * whole["size"] / shards
        searches = []
        for part in open_parts:
            if (r := found.get(part.first)) is None:
                continue
            width = lambda x, d: x[f"max_{d}"] - x[f"min_{d}"]
            part.dimension = max(DIMENSIONS, key=lambda d: width(r, d) / max(width(whole, d), 1))
            searches.append(_Search(part, r[f"min_{part.dimension}"], r[f"max_{part.dimension}"], r["size"] * wanted(part, part.shards // 2)))
        while left := [s for s in searches if not s.done]:
            part = root.leaf()
            at = F.coalesce(*[F.when(part == s.part.first, s.range_of()) for s in left])
            counts = rows.groupBy(part.alias("part"), at.alias("at")).agg(
                F.sum("size").alias("size"), F.min("unit").alias("low"), F.max("unit").alias("high")).where(F.col("at").isNotNull()).collect()
            for s in left:
                s.narrow([(r["at"], r["size"], 1 + (r["low"] < r["high"])) for r in counts if r["part"] == s.part.first], near)
        for s in searches:
            n = s.part.shards // 2
            s.part.halves = (Part(s.part.first, n), Part(s.part.first + n, s.part.shards - n))
        open_parts = [h for s in searches for h in s.part.halves if h.shards > 1]
    return root


def with_ranks(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``rows`` with each name in ``column`` replaced by its place among the distinct ones of ``names``; null: -1."""
    distinct = names.select(F.col(column).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    ranks = stored(global_row_number(distinct, [F.col("_name")], "_rank"), f"shard-{column}-ranks")
    joined = rows.join(broadcast_if_small(ranks), F.col(column) == F.col("_name"), "left")
    return joined.withColumn(column, F.coalesce("_rank", F.lit(-1).cast("long"))).drop("_name", "_rank")


def numbered(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``rows``, which must be stored, with a gapless number from 0 within each ``group`` in the order of ``key``.

    ``key`` is a hash.  Its first 12 bits deal each group over 4,096 ranges, which are numbered
    separately and shifted by the counts of those before them.
    """
    ranged = rows.withColumn("_range", F.shiftright(key, 52))
    counts = ranged.groupBy(F.col(group).alias("_g"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_g", "_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(key)) - 1
    joined = ranged.withColumn("_within", within).join(broadcast_if_small(shifts), (F.col(group) == F.col("_g")) & (F.col("_range") == F.col("_r")))
    return joined.withColumn(name, (F.col("_shift") + F.col("_within")).cast("long")).drop("_range", "_g", "_r", "_shift", "_within")


def shard(docs: DataFrame, shards: int) -> DataFrame:
    """For each of ``docs`` (doc_id, text, lang, source): size, text_crc32, shard and slot.

    A document's size is its text's bytes plus 8.  Equal texts lie in one shard, unless they have more bytes than a
    shard; null and empty texts count as equal.  Large groups of equal texts are dealt out first, and the tree
    fills up the shards with all others.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"), "lang", "source", F.xxhash64("doc_id", body).alias("key"))
    rows = stored(with_ranks(with_ranks(rows, docs, "lang"), docs, "source"), "shard-rows")
    # a group of copies has the place of its first language and source, so that it isn't torn apart
    groups = rows.groupBy(F.col("text_hash").alias("of_text"), F.col("size").alias("of_size")).agg(
        F.sum("size").alias("bytes"), F.min("lang").alias("of_lang"), F.min("source").alias("of_source"))
    groups = stored(groups, "shard-groups")
    even = (groups.agg(F.sum("bytes")).first()[0] or 0) / shards
    # at most 20 groups for each shard
    large = groups.where((F.col("bytes") > LARGE_GROUP * even) & (F.col("bytes") <= even)).select("of_text", "of_size", "bytes").orderBy("of_text", "of_size").collect()
    homes, room = place_groups([g["bytes"] for g in large], shards), [even] * shards
    for g, home in zip(large, homes, strict=True):
        room[home] = max(0.0, room[home] - g["bytes"])
    placed = docs.sparkSession.createDataFrame([(g["of_text"], g["of_size"], h) for g, h in zip(large, homes, strict=True)], "of_text long, of_size long, home int")
    groups = groups.join(F.broadcast(placed), ["of_text", "of_size"], "left")
    unit = F.when(F.col("bytes") > even, F.col("key")).otherwise(F.col("text_hash"))
    units = stored(
        rows.join(broadcast_if_small(groups), (F.col("text_hash") == F.col("of_text")) & (F.col("size") == F.col("of_size")))
        .select("doc_id", "size", "text_crc32", "key", "home", F.shiftrightunsigned(unit, 2).alias("unit"), *DIMENSIONS), "shard-units")
    tree = grow_tree(units.where(F.col("home").isNull()), shards, room)
    shard_of = F.coalesce("home", tree.leaf()).alias("shard")
    return numbered(units.select("doc_id", "size", "text_crc32", "key", shard_of), "shard", "key", "slot").drop("key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    found = shard(read(spark, folder, "documents"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

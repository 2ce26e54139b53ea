"""Mixing the sources of a corpus to target weights.

Every document gets a random but repeatable key, a hash of itself.  Ordered by that key, the sum of a
source's word counts says where its budget is used up: documents before that point are taken
once more than those after it, and the one at that point is cut.  A budget above the
source's size repeats the whole source first.

The sums are taken per source and range of keys, of which there are 4,096, and carried on from
range to range.  Only the range that holds the cut is looked at document by document, so no task
ever gets all rows of a large source, and texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import packed_rows, read, stored
from tessera.operators.sizing import broadcast_if_small

#: Weights of the sources in order of their names, repeated; a source without a name comes last.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source with source and source_size.

    All sizes together are shared by weight.  No target is above ``most_epochs`` times its source's
    size; what is above goes to the others by weight.  One task handles these few rows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (1 + (F.row_number().over(by_name) - 1) % len(weights)).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", most_epochs * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight.  Once those before a source have, the
    # rest is shared at `level` a unit of weight; the first source whose cap that doesn't exceed fixes the level.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("place", F.row_number().over(by_cap)).withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("place", "level"))
    final = F.coalesce(F.min(fits).over(everything)["level"], F.lit(0.0))
    return levels.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * final).alias("target"))


def budgets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """For each source its size, target, full epochs, and the key and words at which the last epoch ends.

    ``sized`` has a row per document with source, size and key, and must be stored.  Columns:
    source, source_size, target, epochs, cut_key (null: no further epoch) and cut_words, what
    is taken of the document with that key.  Rows with equal keys are copies and share those words.
    """
    ranges = sized.groupBy("source", F.shiftright("key", 52).alias("range")).agg(F.sum("size").alias("range_size"))
    ranges = stored(ranges, "mixing-ranges")
    goal = targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_epochs)
    words = F.round("target").cast("long")
    size = F.greatest(F.col("source_size"), F.lit(1))
    goal = stored(goal.withColumn("epochs", F.floor(words / size).cast("long")).withColumn("rest", words % size), "mixing-goals")

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.withColumn("carried", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    g = broadcast_if_small(goal.select(F.col("source").alias("of"), "rest"))
    at_cut = (
        carried.join(g, carried["source"].eqNullSafe(g["of"]))
        .where((F.col("carried") < F.col("rest")) & (F.col("rest") <= F.col("carried") + F.col("range_size")))
        .select("of", F.col("range").alias("cut_range"), "carried", "rest")
    )
    c = broadcast_if_small(at_cut)  # one row per source
    alike = (
        sized.join(c, sized["source"].eqNullSafe(c["of"]) & (F.shiftright("key", 52) == c["cut_range"]))
        .groupBy("of", "key", "carried", "rest").agg(F.sum("size").alias("sum"), F.count(F.lit(1)).alias("copies"))
    )
    by_key = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    alike = alike.withColumn("start", F.col("carried") + F.coalesce(F.sum("sum").over(by_key), F.lit(0)))
    cut = alike.where((F.col("start") < F.col("rest")) & (F.col("rest") <= F.col("start") + F.col("sum"))).select(
        "of", F.col("key").alias("cut_key"), F.floor((F.col("rest") - F.col("start")) / F.col("copies")).cast("long").alias("cut_words"))
    return goal.join(cut, goal["source"].eqNullSafe(cut["of"]), "left").drop("of", "rest")


def with_taken(sized: DataFrame, goal: DataFrame) -> DataFrame:
    """``sized`` with its source's budget and ``last_words``, what the last, partial epoch takes."""
    g = broadcast_if_small(goal.withColumnRenamed("source", "of"))
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return sized.join(g, sized["source"].eqNullSafe(g["of"])).drop("of").withColumn("last_words", last)


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    lead = F.length(text) - F.length(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""))
    parts = F.split(F.substring(text, lead + 1, F.length(text)), r"[\x20\x09-\x0D]+", (n + 1).cast("int"))
    rest = F.coalesce(F.length(F.get(parts, n.cast("int"))), F.lit(0))
    return F.regexp_replace(F.substring(text, F.lit(1), F.length(text) - rest), r"[\x20\x09-\x0D]+$", "")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The mix itself: rows of ``docs`` (with doc_id, text, source) as often as they are taken.

    One document of each source may be cut short, so that the source's budget is met to the word.
    Documents without words have nothing to add to the mix and are left out.
    """
    rows = packed_rows(docs, source=docs["source"], size=word_count(docs["text"]), key=mixing_key(docs["doc_id"], docs["text"]))
    goal = budgets(stored(rows.select("source", "size", "key"), "mixing-sizes"), weights, most_epochs)
    taken = with_taken(rows, stored(goal, "mixing-budgets"))
    copies = (F.col("epochs") + (F.col("last_words") > 0).cast("long")).cast("int")
    taken = taken.where((F.col("size") > 0) & (copies > 0)).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    cut = (F.col("copy") > F.col("epochs")) & (F.col("last_words") < F.col("size"))
    return taken.select(*[
        F.when(cut, first_words(F.col("row.text"), F.col("last_words"))).otherwise(F.col("row.text")).alias(c) if c == "text" else F.col(f"row.`{c}`")
        for c in docs.columns
    ])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its own and its source's size."""
    docs = read(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), mixing_key(docs["doc_id"], docs["text"]).alias("key")), "mixing-sizes")
    taken = with_taken(sized, stored(budgets(sized), "mixing-budgets"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("last_words")).alias("taken"))

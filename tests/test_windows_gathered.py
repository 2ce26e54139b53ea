"""Gathering per key and running sums: order, totals, and how frequent keys and equal rows are spread."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import windows
from tessera.operators.windows import gathered, range_chunks, running_sum_mean
from tessera.sources.tables import CELLS


def test_frequent_key_is_joined_in_chunks(spark):
    rows = spark.range(0, 20_000, 1, 4).select(
        F.when(F.col("id") % 10 == 0, F.lit("rare")).otherwise(F.lit("hot")).alias("key"), F.col("id").alias("pos"))
    got = {r.key: r for r in gathered(rows, "key", ["pos"], F.col("pos").cast("string"),
                                      lambda a: F.array_join(a, ","), {"n": F.lit(1)}, chunks=6).collect()}
    want = {"rare": range(0, 20_000, 10), "hot": [i for i in range(20_000) if i % 10]}
    for key, ids in want.items():
        assert got[key].joined == ",".join(map(str, ids)) and got[key].n == len(ids)
    chunks = range_chunks(rows, ["key", "pos"], 6).where("key = 'hot'").select("_chunk").distinct().count()
    assert chunks >= 5


def test_equal_rows_are_summed_by_several_tasks(spark):
    """20,000 equal rows in the middle of a group, made up for the test."""
    rows = [("a", 1, 5), ("a", 3, 7), ("b", 1, None), ("b", 2, 4)]
    frame = spark.createDataFrame(rows, "g string, o long, v long").union(spark.range(20_000).selectExpr("'a'", "2", "3")).repartition(4).checkpoint()
    got = running_sum_mean(frame, ["g"], ["o"], "v", chunks=6, ties_apart=True)
    chunks = range_chunks(frame.withColumn("tie", F.monotonically_increasing_id()), ["g", "o", "tie"], 6)
    assert chunks.groupBy("_chunk").count().agg(F.max("count")).first()[0] < 8000
    upto = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = frame.withColumn("running_sum", F.sum("v").over(upto)).withColumn("running_avg", F.avg("v").over(upto))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_only_wide_rows_are_sorted_in_chunks(spark, monkeypatch):
    """Row keys and values that are no text, a row without a key and repeated cells, made up for the test."""
    wide = [(b"\xff\xfe", "f", b"%05d" % i, 1, b"\xc3%d" % i) for i in range(3000)]
    small = [(b"\xff%d" % (i % 500), "f", b"q%d" % i, 1, b"v%d" % i) for i in range(2000)]
    odd = [(None, "f", b"q", 1, b"no key"), (None, "f", b"r", 1, b""), (b"empty", "f", b"q", 1, None), (b"twice", "f", b"q", 1, b"a"), (b"twice", "f", b"q", 1, b"a"),
           (b"gaps", None, b"q", 1, b"x"), (b"gaps", "f", None, 1, b"y"), (b"gaps", "f", b"q", 1, None), (b"gaps", "f", b"r", 1, b"")]
    cells = spark.createDataFrame(wide + small + odd, CELLS)
    chunked = []
    monkeypatch.setattr(windows, "range_chunks", lambda df, *a: chunked.append(df) or range_chunks(df, *a))

    got = C.join_values(cells, wide=C.wide_rows(cells)).collect()
    assert {r.row_key and bytes(r.row_key) for r in chunked[0].select("row_key").distinct().collect()} == {b"\xff\xfe", None}
    joined = {r.row_key and bytes(r.row_key): bytes(r.joined) for r in got}
    assert len(got) == len(joined) == 505
    assert joined[b"\xff\xfe"] == b"|".join(r[4] for r in wide)
    assert joined[None] == b"no key|" and joined[b"empty"] == b"" and joined[b"twice"] == b"a|a" and joined[b"gaps"] == b"x|y|"
    assert set(map(repr, got)) == set(map(repr, C.join_values(cells).collect()))


def test_rows_of_an_empty_table_are_joined(spark):
    cells = spark.createDataFrame([], CELLS)
    assert C.join_values(cells, wide=C.wide_rows(cells)).collect() == []

"""Gets read few row groups; row filters drop rows early; sums per key range add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from tessera.operators import cells as C
from tessera.plans import cells as plans
from tessera.sources.tables import read_table
from test_plans import plan_of


def rows_scanned(df) -> int:
    """Rows that the table scans of a finished query gave."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if "AdaptiveSparkPlan" in node.nodeName():
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_large_batches_give_the_same_answers(spark, monkeypatch):
    base = data_dir("odd")
    small = [spark_rows(job(spark, base)) for job in (plans.multi_get_requests, plans.cell_exists_requests, plans.masked_gets)]
    monkeypatch.setattr(C, "PUSHED_KEYS", 3)
    for job, rows in zip((plans.multi_get_requests, plans.cell_exists_requests, plans.masked_gets), small, strict=True):
        assert_same_rows(spark_rows(job(spark, base)), rows, job.__name__)


GETS = (plans.multi_get_requests, plans.cell_exists_requests, plans.masked_gets)
REQUESTS = "request_id long, row_key binary, family string, qualifier binary, min_ts long, max_ts long, max_versions int"


def most_rows(df, metric: str) -> int:
    """The largest value that ``metric`` has in any step of a finished query."""
    df.collect()
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if "AdaptiveSparkPlan" in node.nodeName():
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        elif node.metrics().contains(metric):
            most = max(most, node.metrics().apply(metric).value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return most


@pytest.fixture(scope="module")
def wide_row(spark, tmp_path_factory):
    """One row of 400 columns with 2 versions each, and 300 requests for the whole row or a range of its versions."""
    path = str(tmp_path_factory.mktemp("wide") / "cells")
    spark.range(800).selectExpr("cast('wide' as binary) row_key", "'stats' family", "cast(cast(id div 2 as string) as binary) qualifier",
                                "id ts", "cast(cast(id as string) as binary) value").write.parquet(path)
    requests = [(i, b"wide", None, None, *((i, i + 700) if i % 3 == 0 else (None, None)), 1 + i % 2) for i in range(300)]
    return spark.read.parquet(path), spark.createDataFrame(requests, REQUESTS)


def masked(cells, requests):
    policy = [(b"other", "details", b"masked", b"")]
    return C.masked_gets(cells, requests, cells.sparkSession.createDataFrame(
        policy, "row_key binary, placeholder_family string, placeholder_qualifier binary, placeholder_value binary"))


@pytest.mark.parametrize("few", [100_000, 5])
@pytest.mark.parametrize("read", [masked, C.multi_get])
def test_answers_from_a_wide_row_are_never_shuffled(wide_row, monkeypatch, few, read):
    monkeypatch.setattr(C, "BROADCAST_MAX_ROWS", few)
    monkeypatch.setattr(C, "ROW_PART", 50)
    cells, requests = wide_row
    answers = read(cells, requests)
    assert answers.count() > 100_000
    assert most_rows(answers, "shuffleRecordsWritten") < 10_000


def test_large_batches_shuffle_no_rows_that_nobody_asked_for(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "PUSHED_KEYS", 3)
    monkeypatch.setattr(C, "BROADCAST_MAX_ROWS", 5)
    path = str(tmp_path / "cells")
    spark.range(20_000).selectExpr("cast(cast(id as string) as binary) row_key", "'info' family", "cast('n' as binary) qualifier",
                                   "1L ts", "cast('' as binary) value").write.parquet(path)
    answers = C.multi_get(spark.read.parquet(path), spark.createDataFrame([(i, str(i).encode(), None, None, None, None, None) for i in range(50)], REQUESTS))
    assert answers.where("value is not null").count() == 50
    assert most_rows(answers, "shuffleRecordsWritten") < 1_000


def test_a_request_gets_its_answers_from_a_wide_row_in_one_go(wide_row):
    cells, requests = wide_row
    ids = [r.request_id for r in C.multi_get(cells, requests.where("min_ts is not null")).select("request_id").collect()]
    assert len(ids) > 30_000
    assert sum(a != b for a, b in zip(ids, ids[1:])) < 100


def test_large_batches_of_gets_are_dealt_over_parts_of_wide_rows(spark, monkeypatch):
    base = data_dir("odd")
    small = [spark_rows(job(spark, base)) for job in GETS]
    monkeypatch.setattr(C, "BROADCAST_MAX_ROWS", 5)
    monkeypatch.setattr(C, "ROW_PART", 50)
    monkeypatch.setattr(C, "NAMED_HASHES", 5)
    for job, rows in zip(GETS, small, strict=True):
        assert_same_rows(spark_rows(job(spark, base)), rows, job.__name__)


def test_existence_pairs_no_requests_with_cells(wide_row):
    cells, requests = wide_row
    found = C.cell_exists(cells, requests)
    assert found.where("found").count() == 300
    assert most_rows(found, "numOutputRows") < 10_000


def test_existence_within_version_ranges(spark):
    cells = spark.createDataFrame([(b"r", f, q, ts, b"") for f, q, ts in [("a", b"x", 5), ("a", b"x", 9), ("a", b"y", 7), ("b", b"x", 20)]],
                                  "row_key binary, family string, qualifier binary, ts long, value binary")
    scopes = [("a", b"x"), ("a", b"y"), ("a", None), ("b", None), (None, b"x"), (None, None)]
    asked = [(b"r", f, q, lo, hi) for f, q in scopes for lo in (4, 5, 6, 9, 10, 20) for hi in (5, 7, 8, 9, 10, 20, 21)]
    got = C.cell_exists(cells, spark.createDataFrame([(i, *a, None) for i, a in enumerate(asked)], REQUESTS)).collect()
    stored = [(r.family, bytes(r.qualifier), r.ts) for r in cells.collect()]
    assert {r.request_id: r.found for r in got} == {
        i: any(f in (None, g) and q in (None, p) and lo <= ts < hi for g, p, ts in stored) for i, (_, f, q, lo, hi) in enumerate(asked)}


@pytest.mark.parametrize("job", [plans.filter_single_column_value, plans.skip_rows_failing])
def test_dropped_rows_never_reach_the_version_window(spark, job):
    lines = plan_of(job(spark, data_dir("sf0.01"))).splitlines()
    tree = lines[: lines.index("")]
    anti = next(i for i, x in enumerate(tree) if "LeftAnti" in x or "BroadcastHashJoin" in x)
    # the plan is printed from the result down: the last window stands above the join that drops rows
    assert any("Window (" in x for x in tree[:anti])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sums_of_key_ranges_add_up(spark, scale):
    base = data_dir(scale)
    got = sorted(plans.sum_per_key_range(spark, base).collect(), key=lambda r: r["range"])
    ranges = sorted(plans.plan_key_ranges(spark, base).collect(), key=lambda r: r["range"])
    assert [r[:3] for r in got] == [r[:3] for r in ranges]
    for r in got:
        column = C.key_range(read_table(spark, base, "cells"), r.start_key and bytes(r.start_key), r.stop_key and bytes(r.stop_key))
        column = column.where((F.col("family") == "stats") & (F.col("qualifier") == F.lit(b"gross")))
        assert tuple(C.sum_longs(C.newest(column)).first()) == (r.total, r.summed, r.skipped)


def test_keys_on_borders_begin_a_range(spark):
    borders = [b"b", b"d", b"d\x00", b"x"]
    keys = [b"", b"a", b"b", b"c\xff", b"d", b"d\x00", b"d\x00\x00", b"w", b"x", b"\xff"]
    got = spark.createDataFrame([(k,) for k in keys], "k binary").select("k", C.range_of(F.col("k"), borders).alias("n")).collect()
    assert all(r.n == 1 + sum(b <= bytes(r.k) for b in borders) for r in got)
    assert spark.range(1).select(C.range_of(F.lit(b"k"), [])).first()[0] == 1

"""User-written aggregates, records dealt to files, and tables published with a quarantine."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from tessera.operators import aggregates, layout
from tessera.operators import weather as W
from tessera.plans import staff, texts, weather
from tessera.sources.tables import read_table

# the two smallest values of a group, which needs a state of its own
SMALLEST = aggregates.Aggregate(
    start=list, update=lambda own, v: own if v is None else sorted([*own, v])[:2], merge=lambda a, b: sorted(a + b)[:2],
    finish=lambda own: own, returns="array<bigint>")


@pytest.mark.parametrize("held", [2, 1000])
def test_partial_states_merge_however_rows_are_split(spark, monkeypatch, held):
    monkeypatch.setattr(aggregates, "HELD_KEYS", held)
    # made-up rows: one key has most of them, one is null, one has no value
    rows = [("hot", (k * 7919) % 5000 + 3) for k in range(5000)] + [(None, 4), (None, 2), (None, 9), ("empty", None)]
    rows += [(f"k{k % 40}", k) for k in range(400)]
    want = {"hot": [3, 4], None: [2, 4], "empty": [], **{f"k{k}": [k, k + 40] for k in range(40)}}
    frame = spark.createDataFrame(rows, "k string, v long")
    for parts in (1, 13):
        found = aggregates.aggregate_by(frame.repartition(parts), ["k"], "v", SMALLEST, "least")
        assert {r.k: r.least for r in found.collect()} == want
    assert aggregates.aggregate_by(frame.limit(0), ["k"], "v", SMALLEST, "least").count() == 0


def test_aggregate_by_name_in_sql_gives_the_same(spark):
    base = data_dir("sf0.01")
    found = spark_rows(weather.longest_station_series(spark, base))
    readings = weather._network_readings(spark, base)
    readings[0].unionByName(readings[1]).createOrReplaceTempView("counted_readings")
    named = spark.sql("""SELECT station, longest.* FROM (
        SELECT station, longest_series(year) AS longest FROM (SELECT DISTINCT station, year FROM counted_readings) GROUP BY station)""")
    assert_same_rows(spark_rows(named), found, "longest_series")


@pytest.mark.parametrize(("years", "run"), [([], (None, None, 0, 0)), ([5], (5, 5, 1, 1)), ([0, 1, 9, 10, 4], (0, 1, 2, 3)), ([3, 8, 9, 10, 1990, 2], (8, 10, 3, 3))])
def test_longest_run_of_years(years, run):
    assert tuple(W._longest_run(sum(1 << y for y in years)).values()) == run


def check_layout(records, found, files):
    assert sorted(((r[:-1]) for r in found), key=repr) == sorted(records, key=repr)
    even = len(records) / files
    size = collections.Counter(r[-1] for r in found)
    assert set(size) <= set(range(1, files + 1))
    assert max(size.values(), default=0) <= math.ceil(1.2 * even)
    homes, often = collections.defaultdict(set), collections.Counter(r[0] for r in records)
    for r in found:
        homes[r[0]].add(r[-1])
    assert [n for n, own in homes.items() if len(own) > 1 and often[n] <= even / 5] == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_staff_records_lie_in_even_files(spark, scale):
    records = [tuple(r) for r in read_table(spark, data_dir(scale), "employees").collect()]
    laid_out = staff.lay_out_employees(spark, data_dir(scale))
    check_layout(records, [tuple(r) for r in laid_out.collect()], 5)
    assert laid_out.select(F.col("_metadata.file_name"), "file").distinct().count() == laid_out.select("file").distinct().count()


@pytest.mark.parametrize("rows", [
    [("same", 1)] * 900 + [(f"n{k}", k) for k in range(100)],  # a huge number of equal rows
    [(None, 1)] * 40 + [("a", 1)] * 30 + [("b", k) for k in range(30)], [("x", 1)] * 2, []])
def test_frequent_and_equal_rows_are_dealt_evenly(spark, rows):
    found = layout.lay_out(spark.createDataFrame(rows, "name string, n long"), "name", 4).collect()
    check_layout(rows, [tuple(r) for r in found], 4)


def test_curated_texts_and_quarantine_share_all_rows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(texts, "new_output_dir", lambda *_: str(tmp_path))
    base = data_dir("odd")
    clean = texts.curate_texts(spark, base)
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(r.text_id for r in clean.select("text_id").union(bad.select("text_id")).collect()) == sorted(r.text_id for r in read_table(spark, base, "texts").collect())
    assert {r.reason for r in bad.collect()} == {"blank", "bad_amount"}

"""Streaming jobs: several micro-batches, a stop and a restart give the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tessera.operators import weather as W
from tessera.sources.tables import CHANGES, WEATHER_LINES, read_table
from tessera.streaming import jobs as S


def test_max_by_year_survives_restart(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "weather_lines")
    landing = str(tmp_path / "landing")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=5)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # first run sees two files, then the query stops; the restart sees the third
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{landing}/f{i}")
    S.run_until_caught_up(S.start_max_by_year(spark.readStream.schema(WEATHER_LINES)
                                              .option("recursiveFileLookup", "true").parquet(landing), out, ckpt))
    parts[2].coalesce(1).write.parquet(f"{landing}/f2")
    S.run_until_caught_up(S.start_max_by_year(spark.readStream.schema(WEATHER_LINES)
                                              .option("recursiveFileLookup", "true").parquet(landing), out, ckpt))
    S.run_until_caught_up(S.start_max_by_year(spark.readStream.schema(WEATHER_LINES)
                                              .option("recursiveFileLookup", "true").parquet(landing), out, ckpt))
    got = {r.year: r.max_temperature for r in S.read_max_by_year(spark, out).collect()}
    want = {r.year: r.max_temperature for r in W.max_by_year(W.valid_readings(W.parse_lines(lines))).collect()}
    assert got == want


def test_ingest_exactly_once_across_restart(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "weather_lines")
    landing = str(tmp_path / "landing")
    parts = lines.randomSplit([1.0, 1.0], seed=9)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def source():
        return spark.readStream.schema(WEATHER_LINES).option("recursiveFileLookup", "true").parquet(landing)

    parts[0].coalesce(1).write.parquet(f"{landing}/a")
    S.run_until_caught_up(S.start_weather_ingest(source(), out, ckpt))
    parts[1].coalesce(1).write.parquet(f"{landing}/b")
    S.run_until_caught_up(S.start_weather_ingest(source(), out, ckpt))
    S.run_until_caught_up(S.start_weather_ingest(source(), out, ckpt))
    readings = S.read_stream_readings(spark, out)
    rejects = S.read_stream_rejects(spark, out)
    assert readings.count() == readings.select("line_id").distinct().count()
    assert readings.count() + rejects.count() == lines.count()
    assert readings.select("line_id").intersect(rejects.select("line_id")).count() == 0


def test_counters_ignore_replayed_copies(spark, tmp_path):
    base = data_dir("sf0.01")
    changes = read_table(spark, base, "changes")
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def source():
        return spark.readStream.schema(CHANGES).option("recursiveFileLookup", "true").parquet(landing)

    cells = read_table(spark, base, "cells")
    changes.coalesce(1).write.parquet(f"{landing}/a")
    S.run_until_caught_up(S.start_counter_updates(source(), cells, out, ckpt))
    first = {(bytes(r.row_key), r.family, bytes(r.qualifier)): r.value for r in S.read_counters(spark, out).collect()}
    # the whole log replayed later: every record is an exact copy and must count once
    changes.coalesce(1).write.parquet(f"{landing}/b")
    S.run_until_caught_up(S.start_counter_updates(source(), cells, out, ckpt))
    again = {(bytes(r.row_key), r.family, bytes(r.qualifier)): r.value for r in S.read_counters(spark, out).collect()}
    assert first == again and len(first) > 0
    assert changes.where(F.col("op") == "increment").count() > 0


def test_streams_without_input_give_empty_results(spark, tmp_path):
    from tessera.plans import streams
    from tessera.sources.tables import CELLS

    base = str(tmp_path)
    for name, schema in (("weather_lines", WEATHER_LINES), ("changes", CHANGES), ("cells", CELLS)):
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    for job in (streams.stream_weather_ingest, streams.stream_max_temperature_by_year,
                streams.stream_counter_updates, streams.stream_apply_changes):
        assert job(spark, base).isEmpty()

"""Streaming jobs bound to a folder of tables: the table file is the stream's input.

Each job runs its query until it has caught up with the input (``availableNow``), then
returns the output table.  Progress and output live under the session's shared folder;
running again with the same checkpoint resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import weather as _weather
from tessera.session import new_output_dir
from tessera.sources.tables import CHANGES, WEATHER_LINES, read_table, table_path
from tessera.streaming import jobs as S


def _run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = new_output_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def stream_weather_ingest(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "stream_weather_ingest")
    lines = S.file_stream(spark, base, WEATHER_LINES, "weather_lines.parquet")
    S.run_until_caught_up(S.start_weather_ingest(lines, out, ckpt))
    return S.read_stream_readings(spark, out)


def stream_max_temperature_by_year(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "stream_max_temperature_by_year")
    lines = S.file_stream(spark, base, WEATHER_LINES, "weather_lines.parquet")
    S.run_until_caught_up(S.start_max_by_year(lines, out, ckpt))
    return S.read_max_by_year(spark, out)


def stream_counter_updates(spark: SparkSession, base: str) -> DataFrame:
    out, ckpt = _run_dirs(spark, "stream_counter_updates")
    changes = S.file_stream(spark, base, CHANGES, "changes.parquet")
    S.run_until_caught_up(S.start_counter_updates(changes, read_table(spark, base, "cells"), out, ckpt))
    return S.read_counters(spark, out)


def stream_apply_changes(spark: SparkSession, base: str) -> DataFrame:
    root, ckpt = _run_dirs(spark, "stream_apply_changes")
    changes = S.file_stream(spark, base, CHANGES, "changes.parquet")
    cells = table_path(base, "cells")
    S.run_until_caught_up(S.start_apply_changes(changes, root, cells, ckpt))
    return S.read_latest_snapshot(spark, root, cells)


# ------------------------------------------------------------------ expected results in SQL


STREAM_MAX_TEMPERATURE_BY_YEAR_SQL = _weather.MAX_TEMPERATURE_BY_YEAR_SQL

STREAM_WEATHER_INGEST_SQL = "WITH " + _weather._PARSED_SQL + """
SELECT line_id, year, temperature, quality, station, ingested_at, temperature = 9999 AS missing
FROM typed WHERE reason IS NULL
"""

STREAM_COUNTER_UPDATES_SQL = """
WITH i AS (SELECT DISTINCT * FROM changes WHERE op = 'increment' AND row_key IS NOT NULL
           AND qualifier IS NOT NULL AND delta IS NOT NULL AND family IN ('info', 'stats', 'details')),
t AS (SELECT row_key, family, qualifier, sum(delta)::BIGINT AS total FROM i GROUP BY ALL),
n AS (SELECT row_key, family, qualifier, value FROM cells
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1)
SELECT t.row_key, t.family, t.qualifier,
  coalesce(CASE WHEN octet_length(n.value) = 8 THEN
    ((('0x' || hex(n.value))::UBIGINT::HUGEINT - CASE WHEN ('0x' || hex(n.value))::UBIGINT >= 9223372036854775808
      THEN 18446744073709551616 ELSE 0 END))::BIGINT END, 0) + t.total AS value
FROM t LEFT JOIN n USING (row_key, family, qualifier)
WHERE n.value IS NULL OR octet_length(n.value) = 8"""

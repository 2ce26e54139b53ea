"""Weather ingest jobs bound to a folder of tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding
``weather_lines.parquet``, and returns a DataFrame.  Jobs whose purpose is to write
(text, Avro, per-year folders, cell tables) write under a fresh folder of the session's
shared checkpoint location and return what they wrote, read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import weather as W
from tessera.functions.codecs import encode_int, lit_bytes
from tessera.session import new_output_dir
from tessera.sources.cell_store import read_cells, write_cells
from tessera.sources.files import (read_avro, read_tab_text, write_avro, write_tab_text,
                                   write_text_by_key)
from tessera.sources.tables import SCHEMAS, read_columns, read_table

# record schema of the Avro output: named record, every field required
WEATHER_RECORD_AVRO = (
    '{"type": "record", "name": "WeatherRecord", "fields": ['
    '{"name": "year", "type": "string"}, '
    '{"name": "temperature", "type": "int"}, '
    '{"name": "stationId", "type": "string"}]}'
)

INT32_MAX = 2147483647


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_lines")


def max_temperature_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Highest valid temperature per year, written as ``year<TAB>max`` text lines.

    The input is read with a declared one-column schema, so only ``line`` is scanned.
    Re-delivered lines cannot change a maximum, so no de-duplication is needed.
    """
    lines = read_columns(spark, base, "weather_lines", "line")
    result = W.max_by_year(W.valid_readings(W.parse_lines(lines)))
    out = new_output_dir(spark, "max_temperature_by_year")
    write_tab_text(result, out, "year", "max_temperature")
    return read_tab_text(spark, out, ["year", "max_temperature"], ["int", "int"])


def ingest_weather(lines: DataFrame, out: str, layout: W.Layout = W.STANDARD,
                   mode: str = "errorifexists") -> None:
    """Write the readings table and the rejects table from one scan.

    The output folder is partitioned by ``outcome`` (``reading`` / ``reject``).  Parsing
    is deterministic, so a rerun into a new folder gives the same two tables.
    """
    W.ingest_outcomes(lines, layout).write.mode(mode).partitionBy("outcome").parquet(out)


def _read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Both tables, with a declared schema: without any line there is no file to infer one from."""
    schema = W.ingest_outcomes(spark.createDataFrame([], SCHEMAS["weather_lines"])).schema
    return spark.read.schema(schema).parquet(out)


def read_readings(spark: SparkSession, out: str) -> DataFrame:
    return (_read_outcomes(spark, out).where(F.col("outcome") == "reading")
            .select(*W.READING_COLUMNS))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return (_read_outcomes(spark, out).where(F.col("outcome") == "reject")
            .select("line_id", "line", "reason"))


def ingest_weather_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings of every parseable line; the rest go to the rejects table."""
    out = new_output_dir(spark, "ingest_weather_lines")
    ingest_weather(_lines(spark, base), out)
    return read_readings(spark, out)


def hottest_record_by_year(spark: SparkSession, base: str) -> DataFrame:
    """The hottest valid reading per year, written as ``WeatherRecord`` Avro records."""
    lines = read_columns(spark, base, "weather_lines", "line_id", "line", "ingested_at")
    result = W.hottest_by_year(W.valid_readings(W.parse_lines(lines)))
    out = new_output_dir(spark, "hottest_record_by_year")
    write_avro(result, out, "WeatherRecord", WEATHER_RECORD_AVRO)
    return read_avro(spark, out)


def record_highs_by_year(spark: SparkSession, base: str) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "line_id", "line", "ingested_at")
    return W.record_highs(W.valid_readings(W.parse_lines(lines)))


def weather_quality_counters(spark: SparkSession, base: str) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "line")
    return W.quality_counters(W.parse_lines(lines))


def readings_by_year_folders(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings as ``year<TAB>temperature`` text, one folder per year.

    Returns, per folder, the year and the number of lines read back from it.
    """
    lines = read_columns(spark, base, "weather_lines", "line")
    valid = W.valid_readings(W.parse_lines(lines))
    out = new_output_dir(spark, "readings_by_year_folders")
    write_text_by_key(valid.withColumn("year_dir", F.col("year")), out, "year_dir",
                      "year", "temperature")
    # declared, since without a valid reading there is no folder to infer the key column from
    back = spark.read.schema("year int, temperature int, year_dir int").csv(out, sep="\t")
    return (back.groupBy(F.col("year_dir").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("readings")))


def station_year_summary(spark: SparkSession, base: str) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "source_file", "byte_offset", "line")
    return W.station_year_summary(W.parse_lines(W.drop_redeliveries(lines)))


def yearly_temperature_moments(spark: SparkSession, base: str) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "source_file", "byte_offset", "line")
    return W.yearly_moments(W.valid_readings(W.parse_lines(W.drop_redeliveries(lines))))


def dedupe_redelivered_lines(spark: SparkSession, base: str) -> DataFrame:
    return W.first_deliveries(_lines(spark, base))


def approx_distinct_stations_by_year(spark: SparkSession, base: str) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "line")
    valid = W.valid_readings(W.parse_lines(lines)).where(F.col("station").isNotNull())
    return valid.groupBy("year").agg(
        F.approx_count_distinct("station", 0.05).alias("approx_stations"))


def count_to_cell(lines: DataFrame, ts: int = 1) -> DataFrame:
    """The line count as one 4-byte cell ``1 / mycf:count``; no cell for empty input.

    A count beyond the 32-bit range fails the job rather than being written truncated.
    """
    n = F.col("n")
    checked = F.when(n > INT32_MAX, F.raise_error(F.lit("line count exceeds a 4-byte int"))).otherwise(n)
    return (lines.agg(F.count(F.lit(1)).alias("n")).where(n > 0).select(
        lit_bytes(b"1").alias("row_key"),
        F.lit("mycf").alias("family"),
        lit_bytes(b"count").alias("qualifier"),
        F.lit(ts).cast("bigint").alias("ts"),
        encode_int(checked).alias("value"),
    ))


def count_lines_to_cell(spark: SparkSession, base: str, ts: int = 1) -> DataFrame:
    lines = read_columns(spark, base, "weather_lines", "line_id")
    out = new_output_dir(spark, "count_lines_to_cell")
    write_cells(count_to_cell(lines, ts), out, ["mycf"])
    return read_cells(spark, out)


def _network_readings(spark: SparkSession, base: str) -> list[DataFrame]:
    """Counted readings with a station of both networks; a line delivered twice counts once."""
    networks = (("weather_lines", W.STANDARD), ("station_lines", W.STATION_FIRST))
    return [W.valid_readings(W.parse_lines(
        read_table(spark, base, table).dropDuplicates(["source_file", "byte_offset", "line"]), layout))
        .where("station IS NOT NULL").select("station", "year", "temperature") for table, layout in networks]


def station_temperature_trend(spark: SparkSession, base: str) -> DataFrame:
    """Temperature trend of every station over both networks; a line delivered twice counts once."""
    standard, station_first = _network_readings(spark, base)
    return W.station_trend(standard.unionByName(station_first))


def compare_weather_networks(spark: SparkSession, base: str) -> DataFrame:
    """How far the two networks' yearly means differ at the stations that both measure, before their series are merged."""
    return W.network_differences(*_network_readings(spark, base))


def longest_station_series(spark: SparkSession, base: str) -> DataFrame:
    """Each station's longest series of years without a gap, over both networks.

    The aggregate can then also be called as ``longest_series(year)`` in SQL.
    """
    W.LONGEST_SERIES.register(spark, "longest_series")
    standard, station_first = _network_readings(spark, base)
    return W.longest_series(standard.unionByName(station_first))


# ------------------------------------------------------------------ expected results in SQL

_PARSED_SQL = r"""
parsed AS (
  SELECT *,
    CASE
      WHEN length(line) < 10 THEN 'short'
      WHEN NOT regexp_full_match(substring(line, 1, 4), '[0-9]{4}') THEN 'bad_year'
      WHEN NOT regexp_full_match(substring(line, 5, 4), '[+-][0-9]{3}|[0-9]{4}') THEN 'bad_temperature'
      WHEN NOT regexp_full_match(substring(line, 9, 2), '[0-9]{2}') THEN 'bad_quality'
    END AS reason
  FROM weather_lines
),
typed AS (
  SELECT *,
    CASE WHEN reason IS NULL THEN CAST(substring(line, 1, 4) AS INTEGER) END AS year,
    CASE WHEN reason IS NULL THEN CAST(substring(line, 5, 4) AS INTEGER) END AS temperature,
    CASE WHEN reason IS NULL THEN CAST(substring(line, 9, 2) AS INTEGER) END AS quality,
    CASE WHEN reason IS NULL THEN substring(line, 9, 2) END AS quality_code,
    CASE WHEN reason IS NULL AND regexp_full_match(substring(line, 11, 6), '[0-9]{6}')
         THEN substring(line, 11, 6) END AS station
  FROM parsed
),
valid AS (
  SELECT * FROM typed
  WHERE reason IS NULL AND temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)
)
"""

MAX_TEMPERATURE_BY_YEAR_SQL = "WITH " + _PARSED_SQL + """
SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year
"""

INGEST_WEATHER_LINES_SQL = "WITH " + _PARSED_SQL + """
SELECT line_id, source_file, byte_offset, year, temperature, quality, station,
       ingested_at, temperature = 9999 AS missing
FROM typed WHERE reason IS NULL
"""

HOTTEST_RECORD_BY_YEAR_SQL = "WITH " + _PARSED_SQL + """
SELECT lpad(CAST(year AS VARCHAR), 4, '0') AS year,
       max(temperature) AS temperature,
       coalesce(arg_min_null(station, (-temperature, ingested_at, line_id)), '1') AS "stationId"
FROM valid GROUP BY year
"""

RECORD_HIGHS_BY_YEAR_SQL = "WITH " + _PARSED_SQL + """,
ordered AS (
  SELECT year, line_id, temperature, ingested_at,
         max(temperature) OVER (PARTITION BY year ORDER BY ingested_at, line_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM valid
)
SELECT year, line_id, temperature, ingested_at FROM ordered
WHERE prev_max IS NULL OR temperature > prev_max
"""

WEATHER_QUALITY_COUNTERS_SQL = "WITH " + _PARSED_SQL + """
SELECT 'lines' AS counter, count(*)::BIGINT AS value FROM typed
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE reason IS NOT NULL) FROM typed
UNION ALL SELECT 'missing', count(*) FILTER (WHERE reason IS NULL AND temperature = 9999) FROM typed
UNION ALL SELECT 'suspect', count(*) FILTER (WHERE reason IS NULL AND temperature > 1000 AND temperature <> 9999) FROM typed
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'quality_' || quality_code, count(*) FROM typed WHERE reason IS NULL GROUP BY quality_code
"""

READINGS_BY_YEAR_FOLDERS_SQL = "WITH " + _PARSED_SQL + """
SELECT year, count(*)::BIGINT AS readings FROM valid GROUP BY year
"""

STATION_YEAR_SUMMARY_SQL = "WITH " + _PARSED_SQL.replace(
    "FROM weather_lines",
    "FROM (SELECT DISTINCT ON (source_file, byte_offset, line) * FROM weather_lines)") + """
SELECT station, year,
       count(*) FILTER (WHERE temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)) AS valid,
       count(*) FILTER (WHERE temperature = 9999) AS missing,
       count(*) FILTER (WHERE temperature <> 9999 AND quality IN (0, 1, 4, 5, 9) AND temperature > 1000) AS suspect,
       min(temperature) FILTER (WHERE temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)) AS min_temperature,
       max(temperature) FILTER (WHERE temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)) AS max_temperature,
       avg(temperature) FILTER (WHERE temperature <> 9999 AND quality IN (0, 1, 4, 5, 9)) AS mean_temperature
FROM typed WHERE reason IS NULL GROUP BY station, year
"""

YEARLY_TEMPERATURE_MOMENTS_SQL = "WITH " + _PARSED_SQL.replace(
    "FROM weather_lines",
    "FROM (SELECT DISTINCT ON (source_file, byte_offset, line) * FROM weather_lines)") + """
SELECT year, count(*) AS n, avg(temperature) AS mean,
       var_samp(temperature) AS var_samp, var_pop(temperature) AS var_pop,
       stddev_samp(temperature) AS stddev_samp, stddev_pop(temperature) AS stddev_pop,
       CASE WHEN var_pop(temperature) = 0 THEN NULL
            ELSE skewness(temperature) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS skewness,
       CASE WHEN var_pop(temperature) = 0 THEN NULL ELSE kurtosis_pop(temperature) END AS kurtosis
FROM valid GROUP BY year
"""

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT arg_min_null(line_id, (ingested_at, line_id)) AS line_id, source_file, byte_offset, line,
       min(ingested_at) AS ingested_at, count(*) AS copies
FROM weather_lines GROUP BY source_file, byte_offset, line
"""

COUNT_LINES_TO_CELL_SQL = """
SELECT '1'::BLOB AS row_key, 'mycf' AS family, 'count'::BLOB AS qualifier, 1::BIGINT AS ts,
       unhex(lpad(printf('%X', count(*)), 8, '0')) AS value
FROM weather_lines HAVING count(*) > 0
"""


def _counted_sql(table: str, year: int, temperature: int, quality: int, station: int, least: int) -> str:
    """Counted readings of one table, given where its fields start and how long a line is at least."""
    return f"""
SELECT substring(line, {station}, 6) AS station, substring(line, {year}, 4)::INTEGER AS year,
  substring(line, {temperature}, 4)::INTEGER AS temperature
FROM (SELECT DISTINCT source_file, byte_offset, line FROM {table})
WHERE length(line) >= {least} AND regexp_full_match(substring(line, {station}, 6), '[0-9]{{6}}')
  AND regexp_full_match(substring(line, {year}, 4), '[0-9]{{4}}')
  AND regexp_full_match(substring(line, {temperature}, 4), '[+-][0-9]{{3}}|[0-9]{{4}}') AND substring(line, {temperature}, 4) <> '9999'
  AND substring(line, {quality}, 2) IN ('00', '01', '04', '05', '09')"""


_NETWORKS_SQL = (_counted_sql("weather_lines", 1, 5, 9, 11, 10), _counted_sql("station_lines", 7, 11, 15, 1, 16))

STATION_TEMPERATURE_TREND_SQL = (
    "WITH r AS (" + "\nUNION ALL".join(_NETWORKS_SQL) + """),
y AS (SELECT station, year, avg(temperature) AS m, count(*) AS n FROM r GROUP BY ALL)
SELECT station, sum(n)::BIGINT AS readings, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
  avg(m) AS mean_temperature, CASE WHEN count(*) > 1 THEN regr_slope(m, year) END AS trend
FROM y GROUP BY station""")

COMPARE_WEATHER_NETWORKS_SQL = f"""
WITH a AS (SELECT station, year, avg(temperature) AS m FROM ({_NETWORKS_SQL[0]}) GROUP BY ALL),
b AS (SELECT station, year, avg(temperature) AS m FROM ({_NETWORKS_SQL[1]}) GROUP BY ALL)
SELECT station, count(*) AS shared_years, avg(b.m - a.m) AS mean_difference, max(abs(b.m - a.m)) AS largest_difference
FROM a JOIN b USING (station, year) GROUP BY station"""

LONGEST_STATION_SERIES_SQL = (
    "WITH r AS (" + "\nUNION ALL".join(_NETWORKS_SQL) + """),
y AS (SELECT DISTINCT station, year FROM r),
s AS (SELECT station, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS years
      FROM (SELECT *, year - row_number() OVER (PARTITION BY station ORDER BY year) AS run FROM y) GROUP BY station, run)
SELECT station, first_year, last_year, years, count(*) OVER (PARTITION BY station)::INTEGER AS series
FROM s QUALIFY row_number() OVER (PARTITION BY station ORDER BY years DESC, first_year) = 1""")

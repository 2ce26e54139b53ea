"""Wide-column reads, scans and filters bound to a folder of tables.

Each job takes ``(spark, base)`` with ``base`` holding ``cells.parquet`` (and
``lookups.parquet`` / ``protected_keys.parquet`` where used).  Parameters are keyword
arguments with the defaults of the standard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codecs import lit_bytes
from tessera.operators import cells as C
from tessera.operators.sizing import broadcast_if_small
from tessera.session import new_output_dir
from tessera.sources.cell_store import read_cells, write_cells
from tessera.sources.files import write_tab_text
from tessera.sources.tables import read_table

# typed columns of the user table: name -> (family, qualifier, type)
USER_COLUMNS = {
    "name": ("info", b"name", "string"),
    "email": ("info", b"email", "string"),
    "city": ("info", b"city", "string"),
    "active": ("info", b"active", "boolean"),
    "age": ("info", b"age", "int"),
    "hits": ("stats", b"hits", "bigint"),
    "clicks": ("stats", b"clicks", "bigint"),
    "gross": ("stats", b"gross", "bigint"),
    "score": ("stats", b"score", "float"),
}


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cells")


def range_scan_newest(spark: SparkSession, base: str, start: bytes = b"usr1", stop: bytes = b"usr11",
                      families: tuple[str, ...] = ("info", "stats")) -> DataFrame:
    """Newest cells of rows in ``[start, stop]`` (both inclusive) within ``families``."""
    cells = C.select_families(C.key_range(_cells(spark, base), start, stop, True, True), families)
    return C.newest(cells)


def time_range_scan(spark: SparkSession, base: str, lo: int = 1750000000000,
                    hi: int = 1760000000000) -> DataFrame:
    return C.newest(C.time_range(_cells(spark, base), lo, hi))


def newest_versions(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return C.newest_versions(_cells(spark, base), n, rank_col="version")


def hide_protected_rows(spark: SparkSession, base: str) -> DataFrame:
    policy = broadcast_if_small(read_table(spark, base, "protected_keys"))
    return C.newest(C.hide_rows(_cells(spark, base), policy))


def filter_row_key_compare(spark: SparkSession, base: str, op: str = "<=", key: bytes = b"usr22") -> DataFrame:
    return C.newest(C.filter_row_key(_cells(spark, base), op, key))


def filter_row_regex(spark: SparkSession, base: str, pattern: str = ".*2") -> DataFrame:
    return C.newest(C.filter_row_regex(_cells(spark, base), pattern))


def filter_family_compare(spark: SparkSession, base: str, op: str = "<", family: str = "stats") -> DataFrame:
    return C.newest(C.filter_family(_cells(spark, base), op, family))


def filter_qualifier_compare(spark: SparkSession, base: str, op: str = "<=", qualifier: bytes = b"email") -> DataFrame:
    return C.newest(C.filter_qualifier(_cells(spark, base), op, qualifier))


def filter_value_substring(spark: SparkSession, base: str, substring: str = "quartz") -> DataFrame:
    # the version limit comes first, so an older matching version never reappears
    return C.filter_value(C.newest(_cells(spark, base)), C.value_contains_ci(substring))


def filter_single_column_value(spark: SparkSession, base: str, family: str = "info",
                               qualifier: bytes = b"city", op: str = "=", value: bytes = b"Tavrin",
                               drop_missing: bool = False) -> DataFrame:
    return C.filter_column_value(_cells(spark, base), family, qualifier, op, value, drop_missing)


def prefix_scan(spark: SparkSession, base: str, prefix: bytes = b"usr12") -> DataFrame:
    return C.newest(C.key_prefix(_cells(spark, base), prefix))


def page_rows(spark: SparkSession, base: str, start: bytes = b"usr5", size: int = 15) -> DataFrame:
    return C.page_rows(_cells(spark, base), start, size)


def filter_inclusive_stop(spark: SparkSession, base: str, stop: bytes = b"usr2") -> DataFrame:
    return C.newest(C.key_range(_cells(spark, base), None, stop, stop_inclusive=True))


def filter_timestamps(spark: SparkSession, base: str, versions: tuple[int, ...] = (5, 10, 15)) -> DataFrame:
    return C.newest(C.at_versions(_cells(spark, base), versions))


def column_page(spark: SparkSession, base: str, offset: int = 1, limit: int = 2) -> DataFrame:
    return C.column_page(C.newest(_cells(spark, base)), limit, offset)


def skip_rows_failing(spark: SparkSession, base: str) -> DataFrame:
    """Drop whole rows that hold an empty newest value; keep the other rows whole."""
    return C.skip_rows(_cells(spark, base), F.octet_length("value") > 0)


def filter_list_ordered(spark: SparkSession, base: str, offset: int = 1, limit: int = 1) -> DataFrame:
    """Value filter (non-empty), then column pagination over the cells that passed."""
    passed = C.filter_value(C.newest(_cells(spark, base)), F.octet_length("value") > 0)
    return C.column_page(passed, limit, offset)


def filter_column_prefix(spark: SparkSession, base: str, prefix: bytes = b"a") -> DataFrame:
    return C.newest(C.filter_qualifier_prefix(_cells(spark, base), prefix))


def multi_get_requests(spark: SparkSession, base: str) -> DataFrame:
    return C.multi_get(_cells(spark, base), read_table(spark, base, "lookups"))


def cell_exists_requests(spark: SparkSession, base: str) -> DataFrame:
    return C.cell_exists(_cells(spark, base), read_table(spark, base, "lookups"))


def masked_gets(spark: SparkSession, base: str, placeholder_ts: int = 0) -> DataFrame:
    policy = broadcast_if_small(read_table(spark, base, "protected_keys"))
    return C.masked_gets(_cells(spark, base), read_table(spark, base, "lookups"), policy, placeholder_ts)


def row_width_profile(spark: SparkSession, base: str) -> DataFrame:
    return C.row_profile(_cells(spark, base))


def cells_to_typed_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.cells_to_rows(C.newest(_cells(spark, base)), USER_COLUMNS)


def cell_sum_by_range(spark: SparkSession, base: str, family: str = "stats", qualifier: bytes = b"gross",
                      start: bytes = b"usr1", stop: bytes = b"usr5") -> DataFrame:
    cells = C.key_range(_cells(spark, base), start, stop)
    cells = cells.where((F.col("family") == family) & (F.col("qualifier") == lit_bytes(qualifier)))
    return C.sum_longs(C.newest(cells))


def sum_per_key_range(spark: SparkSession, base: str, family: str = "stats", qualifier: bytes = b"gross", most: int = 16) -> DataFrame:
    """Sums as in :func:`cell_sum_by_range`, one for each range of :func:`plan_key_ranges`: a range without values has total 0."""
    cells = _cells(spark, base)
    ranges = C.key_ranges(cells, most)
    column = cells.where((F.col("family") == family) & (F.col("qualifier") == lit_bytes(qualifier)))
    placed = C.newest(column).withColumn("range", C.range_of(F.col("row_key"), [r[1] for r in ranges[1:]]))
    planned = spark.createDataFrame([r[:3] for r in ranges], "range INT, start_key BINARY, stop_key BINARY")
    sums = planned.join(C.sum_longs(placed, "range"), "range", "left")
    return sums.select("range", "start_key", "stop_key", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("total", "summed", "skipped")])


def sql_over_cells(spark: SparkSession, base: str) -> DataFrame:
    """Users and total hits per city, as SQL over the typed view of the cell table."""
    typed = C.cells_to_rows(C.newest(_cells(spark, base)),
                            {"city": USER_COLUMNS["city"], "hits": USER_COLUMNS["hits"]})
    view = "user_cells"
    typed.createOrReplaceTempView(view)
    return spark.sql(CITY_HITS_QUERY.format(view=view))


# SQL run over the typed user view
CITY_HITS_QUERY = "SELECT city, count(*) AS users, sum(hits) AS total_hits FROM {view} GROUP BY city"


def export_cells(cells: DataFrame, out: str) -> DataFrame:
    """Write each row as ``key<TAB>joined`` text; returns the (row_key, joined) table.

    The joined rows are materialised once in the shared checkpoint folder, so the text
    file and the returned table come from the same computation.
    """
    joined = C.join_values(C.newest(cells), wide=C.wide_rows(cells)).checkpoint(eager=True)
    write_tab_text(joined, out, F.col("row_key").cast("string"), F.col("joined").cast("string"))
    return joined


def export_cells_to_text(spark: SparkSession, base: str) -> DataFrame:
    return export_cells(_cells(spark, base), new_output_dir(spark, "export_cells_to_text"))


def texts_to_cells(spark: SparkSession, base: str, ts: int = 1) -> DataFrame:
    """Text records as cells ``txt<id> / info:<source>``, bulk-written to a cell table."""
    texts = read_table(spark, base, "texts")
    cells = texts.where(F.col("value").isNotNull()).select(
        F.concat(F.lit("txt"), F.col("text_id").cast("string")).cast("binary").alias("row_key"),
        F.lit("info").alias("family"),
        F.col("source").cast("binary").alias("qualifier"),
        F.lit(ts).cast("bigint").alias("ts"),
        F.col("value").cast("binary").alias("value"),
    )
    out = new_output_dir(spark, "texts_to_cells")
    write_cells(cells, out, ["info"])
    return read_cells(spark, out)


def plan_key_ranges(spark: SparkSession, base: str, most: int = 16) -> DataFrame:
    """Row-key ranges of similar size, to spread a bulk load over."""
    return spark.createDataFrame(C.key_ranges(_cells(spark, base), most),
                                 "range INT, start_key BINARY, stop_key BINARY, rows BIGINT, bytes BIGINT")


def touched_row_keys(spark: SparkSession, base: str) -> DataFrame:
    changes = read_table(spark, base, "changes").select(F.lit("changes").alias("origin"), "row_key")
    lookups = read_table(spark, base, "lookups").select(F.lit("lookups").alias("origin"), "row_key")
    return changes.union(lookups)


# ------------------------------------------------------------------ expected results in SQL

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1"
_CELL = "SELECT row_key, family, qualifier, ts, value FROM cells"

RANGE_SCAN_NEWEST_SQL = f"""{_CELL} WHERE row_key >= 'usr1'::BLOB AND row_key <= 'usr11'::BLOB
AND family IN ('info', 'stats') {_NEWEST}"""
TIME_RANGE_SCAN_SQL = f"{_CELL} WHERE ts >= 1750000000000 AND ts < 1760000000000 {_NEWEST}"
NEWEST_VERSIONS_SQL = """SELECT row_key, family, qualifier, ts, value,
  row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC)::INTEGER AS version
FROM cells QUALIFY version <= 3"""
HIDE_PROTECTED_ROWS_SQL = f"{_CELL} WHERE row_key NOT IN (SELECT row_key FROM protected_keys) {_NEWEST}"
FILTER_ROW_KEY_COMPARE_SQL = f"{_CELL} WHERE row_key <= 'usr22'::BLOB {_NEWEST}"
FILTER_ROW_REGEX_SQL = f"{_CELL} WHERE regexp_matches(decode(row_key, 'replace'), '.*2') {_NEWEST}"
FILTER_FAMILY_COMPARE_SQL = f"{_CELL} WHERE family < 'stats' {_NEWEST}"
FILTER_QUALIFIER_COMPARE_SQL = f"{_CELL} WHERE qualifier <= 'email'::BLOB {_NEWEST}"
FILTER_VALUE_SUBSTRING_SQL = f"""SELECT * FROM ({_CELL} {_NEWEST})
WHERE contains(lower(decode(value, 'replace')), 'quartz')"""
FILTER_SINGLE_COLUMN_VALUE_SQL = f"""WITH n AS ({_CELL} {_NEWEST})
SELECT * FROM n WHERE row_key NOT IN (
  SELECT row_key FROM n WHERE family = 'info' AND qualifier = 'city'::BLOB AND value <> 'Tavrin'::BLOB)"""
PREFIX_SCAN_SQL = f"{_CELL} WHERE starts_with(hex(row_key), hex('usr12'::BLOB)) {_NEWEST}"
PAGE_ROWS_SQL = f"""{_CELL} WHERE row_key IN (
  SELECT DISTINCT row_key FROM cells WHERE row_key >= 'usr5'::BLOB ORDER BY row_key LIMIT 15) {_NEWEST}"""
FILTER_INCLUSIVE_STOP_SQL = f"{_CELL} WHERE row_key <= 'usr2'::BLOB {_NEWEST}"
FILTER_TIMESTAMPS_SQL = f"{_CELL} WHERE ts IN (5, 10, 15) {_NEWEST}"
COLUMN_PAGE_SQL = f"""SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS pos
  FROM ({_CELL} {_NEWEST})) WHERE pos > 1 AND pos <= 3"""
SKIP_ROWS_FAILING_SQL = f"""WITH n AS ({_CELL} {_NEWEST})
SELECT * FROM n WHERE row_key NOT IN (SELECT row_key FROM n WHERE octet_length(value) = 0)"""
FILTER_LIST_ORDERED_SQL = f"""SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS pos
  FROM ({_CELL} {_NEWEST}) WHERE octet_length(value) > 0) WHERE pos = 2"""
FILTER_COLUMN_PREFIX_SQL = f"{_CELL} WHERE starts_with(hex(qualifier), hex('a'::BLOB)) {_NEWEST}"

_GETS = """hits AS (
  SELECT r.request_id, c.row_key, c.family, c.qualifier, c.ts, c.value
  FROM {requests} r JOIN {cells} c ON c.row_key = r.row_key
   AND (r.family IS NULL OR c.family = r.family)
   AND (r.qualifier IS NULL OR c.qualifier = r.qualifier)
   AND (r.min_ts IS NULL OR r.max_ts IS NULL OR (c.ts >= r.min_ts AND c.ts < r.max_ts))
  QUALIFY row_number() OVER (PARTITION BY r.request_id, c.family, c.qualifier ORDER BY c.ts DESC)
          <= coalesce(r.max_versions, 1)
)"""
MULTI_GET_REQUESTS_SQL = "WITH " + _GETS.format(requests="lookups", cells="cells") + """
SELECT * FROM hits
UNION ALL
SELECT request_id, row_key, NULL, NULL, NULL, NULL FROM lookups
WHERE request_id NOT IN (SELECT request_id FROM hits)"""
CELL_EXISTS_REQUESTS_SQL = "WITH " + _GETS.format(requests="lookups", cells="cells") + """
SELECT request_id, request_id IN (SELECT request_id FROM hits) AS found FROM lookups"""
MASKED_GETS_SQL = """WITH open_requests AS (
  SELECT * FROM lookups WHERE row_key NOT IN (SELECT row_key FROM protected_keys)),
""" + _GETS.format(requests="open_requests", cells="cells") + """
SELECT * FROM hits
UNION ALL
SELECT request_id, row_key, NULL, NULL, NULL, NULL FROM open_requests
WHERE request_id NOT IN (SELECT request_id FROM hits)
UNION ALL
SELECT l.request_id, l.row_key, p.placeholder_family, p.placeholder_qualifier, 0, p.placeholder_value
FROM lookups l JOIN protected_keys p ON l.row_key = p.row_key"""
ROW_WIDTH_PROFILE_SQL = """SELECT row_key, count(DISTINCT (family, qualifier)) AS columns,
  count(*) AS versions, count(DISTINCT family) AS families,
  sum(octet_length(value))::BIGINT AS value_bytes, max(ts) AS newest_ts
FROM cells GROUP BY row_key"""

CELL_SUM_BY_RANGE_SQL = f"""WITH n AS ({_CELL} WHERE family = 'stats' AND qualifier = 'gross'::BLOB
  AND row_key >= 'usr1'::BLOB AND row_key < 'usr5'::BLOB {_NEWEST})
SELECT coalesce(sum(CASE WHEN octet_length(value) = 8
         THEN ('0x' || hex(value))::UBIGINT::BIGINT END), 0)::BIGINT AS total,
  count(*) FILTER (WHERE octet_length(value) = 8) AS summed,
  count(*) FILTER (WHERE octet_length(value) <> 8) AS skipped
FROM n"""

TOUCHED_ROW_KEYS_SQL = """SELECT 'changes' AS origin, row_key FROM changes
UNION ALL SELECT 'lookups', row_key FROM lookups"""

TEXTS_TO_CELLS_SQL = """SELECT ('txt' || text_id)::BLOB AS row_key, 'info' AS family,
  encode(source) AS qualifier, 1::BIGINT AS ts, encode(value) AS value
FROM texts WHERE value IS NOT NULL"""

# big-endian signed decodes of a BLOB column, for the typed views below
_LONG = ("CASE WHEN octet_length({v}) = 8 THEN ((('0x' || hex({v}))::UBIGINT::HUGEINT - CASE WHEN "
         "('0x' || hex({v}))::UBIGINT >= 9223372036854775808 THEN 18446744073709551616 ELSE 0 END))::BIGINT END")
_INT = ("CASE WHEN octet_length({v}) = 4 THEN (('0x' || hex({v}))::UBIGINT::BIGINT - CASE WHEN "
        "('0x' || hex({v}))::UBIGINT >= 2147483648 THEN 4294967296 ELSE 0 END)::INTEGER END")
# IEEE 754 single precision from its 32 bits: sign, 8-bit exponent, 23-bit fraction
_FLOAT = ("CASE WHEN octet_length({v}) = 4 THEN (CASE "
          "WHEN (('0x' || hex({v}))::UBIGINT >> 23) & 255 = 255 THEN "
          "  CASE WHEN ('0x' || hex({v}))::UBIGINT & 8388607 = 0 THEN "
          "    (CASE WHEN ('0x' || hex({v}))::UBIGINT >> 31 = 1 THEN '-inf' ELSE 'inf' END)::DOUBLE ELSE 'nan'::DOUBLE END "
          "WHEN (('0x' || hex({v}))::UBIGINT >> 23) & 255 = 0 THEN "
          "  (CASE WHEN ('0x' || hex({v}))::UBIGINT >> 31 = 1 THEN -1 ELSE 1 END) "
          "  * (('0x' || hex({v}))::UBIGINT & 8388607) * pow(2, -149) "
          "ELSE (CASE WHEN ('0x' || hex({v}))::UBIGINT >> 31 = 1 THEN -1 ELSE 1 END) "
          "  * (1 + (('0x' || hex({v}))::UBIGINT & 8388607) / 8388608.0) "
          "  * pow(2, ((('0x' || hex({v}))::UBIGINT >> 23) & 255)::INTEGER - 127) END)::FLOAT END")

_TYPED = """WITH n AS (SELECT row_key, family, qualifier, value FROM cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1),
p AS (SELECT row_key,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'name'::BLOB) AS name,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'email'::BLOB) AS email,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'city'::BLOB) AS city,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'active'::BLOB) AS active,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'age'::BLOB) AS age,
  max(value) FILTER (WHERE family = 'stats' AND qualifier = 'hits'::BLOB) AS hits,
  max(value) FILTER (WHERE family = 'stats' AND qualifier = 'clicks'::BLOB) AS clicks,
  max(value) FILTER (WHERE family = 'stats' AND qualifier = 'gross'::BLOB) AS gross,
  max(value) FILTER (WHERE family = 'stats' AND qualifier = 'score'::BLOB) AS score
  FROM n GROUP BY row_key)"""

CELLS_TO_TYPED_ROWS_SQL = _TYPED + """
SELECT row_key, try(decode(name)) AS name, try(decode(email)) AS email, try(decode(city)) AS city,
  CASE WHEN octet_length(active) = 1 THEN active <> '\\x00'::BLOB END AS active,
  """ + _INT.format(v="age") + """ AS age,
  """ + _LONG.format(v="hits") + """ AS hits,
  """ + _LONG.format(v="clicks") + """ AS clicks,
  """ + _LONG.format(v="gross") + """ AS gross,
  """ + _FLOAT.format(v="score") + """ AS score
FROM p"""

SQL_OVER_CELLS_SQL = _TYPED + """
SELECT try(decode(city)) AS city, count(*) AS users, sum(""" + _LONG.format(v="hits") + """)::BIGINT AS total_hits
FROM p GROUP BY 1"""

EXPORT_CELLS_TO_TEXT_SQL = f"""WITH n AS ({_CELL} {_NEWEST})
SELECT row_key, list_reduce(list(value ORDER BY family, qualifier), lambda a, b: a || '|'::BLOB || b) AS joined
FROM n GROUP BY row_key"""

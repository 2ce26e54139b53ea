"""Reads, scans and filters over a wide-column table held as a DataFrame of cells.

A cell is ``(row_key, family, qualifier, ts, value)``; a coordinate is
``(row_key, family, qualifier)``.  Byte columns compare bytewise and unsigned.

Scale notes.  One row key may hold a large share of all cells, so version windows are
partitioned by the whole coordinate (which spreads a wide row over many tasks), never by
``row_key`` alone.  Row-level decisions (single-column-value, skip) are computed from at
most one flag per row, and the rows they drop are gone before versions are compared.
Key ranges, and the keys of a batch of gets, are plain predicates on ``row_key``: they reach the Parquet
scan as pushed filters, which skip row groups by their statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.codecs import (decode_bool, decode_float, decode_int, decode_long,
                                      decode_text, decode_text_lenient, encode_bool,
                                      encode_float, encode_int, encode_long, encode_text,
                                      lit_bytes, prefix_successor)
from tessera.functions.text import lower_simple
from tessera.operators.search import place_among
from tessera.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, row_count_at_most
from tessera.operators.windows import gathered, running_sum_mean

COORD = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def cell_columns(df: DataFrame) -> DataFrame:
    return df.select(*CELL_COLUMNS)


# ---------------------------------------------------------------- versions and ranges

def newest_versions(cells: DataFrame, n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The newest ``n`` versions of every coordinate (largest ``ts`` first).

    ``row_number() <= n`` lets Spark keep a partial top-n per coordinate before the
    shuffle (window group limit), so old versions never cross the network.
    """
    w = Window.partitionBy(*COORD).orderBy(F.desc("ts"), F.desc("value"))
    ranked = cells.withColumn("_version", F.row_number().over(w)).where(F.col("_version") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_version", rank_col)
    return ranked.drop("_version")


def newest(cells: DataFrame) -> DataFrame:
    return newest_versions(cells, 1)


def key_range(cells: DataFrame, start: bytes | None = None, stop: bytes | None = None,
              start_inclusive: bool = True, stop_inclusive: bool = False) -> DataFrame:
    """Rows whose key lies between ``start`` and ``stop`` (bytewise)."""
    k = F.col("row_key")
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((k >= lit_bytes(start)) if start_inclusive else (k > lit_bytes(start)))
    if stop is not None:
        cond = cond & ((k <= lit_bytes(stop)) if stop_inclusive else (k < lit_bytes(stop)))
    return cells.where(cond)


def key_prefix(cells: DataFrame, prefix: bytes) -> DataFrame:
    """Rows whose key starts with ``prefix``, as a pushed-down key range."""
    return key_range(cells, prefix, prefix_successor(prefix))


def select_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    return cells.where(F.col("family").isin(*families))


def time_range(cells: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """Versions with ``lo <= ts < hi``; applied before any version limit."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("ts") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("ts") < F.lit(hi))
    return cells.where(cond)


def at_versions(cells: DataFrame, versions: Sequence[int]) -> DataFrame:
    return cells.where(F.col("ts").isin(*versions))


# ---------------------------------------------------------------- comparisons

_OPS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    ">=": lambda a, b: a >= b,
    ">": lambda a, b: a > b,
}


def compare(col: str | Column, op: str, value: Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _OPS[op](c, value)


def filter_row_key(cells: DataFrame, op: str, key: bytes) -> DataFrame:
    return cells.where(compare("row_key", op, lit_bytes(key)))


def filter_row_regex(cells: DataFrame, pattern: str) -> DataFrame:
    """Rows whose key, read as text, matches ``pattern`` anywhere (unanchored)."""
    return cells.where(decode_text_lenient("row_key").rlike(pattern))


def filter_family(cells: DataFrame, op: str, family: str) -> DataFrame:
    return cells.where(compare("family", op, F.lit(family)))


def filter_qualifier(cells: DataFrame, op: str, qualifier: bytes) -> DataFrame:
    return cells.where(compare("qualifier", op, lit_bytes(qualifier)))


def filter_qualifier_prefix(cells: DataFrame, prefix: bytes) -> DataFrame:
    q = F.col("qualifier")
    cond = q >= lit_bytes(prefix)
    nxt = prefix_successor(prefix)
    if nxt is not None:
        cond = cond & (q < lit_bytes(nxt))
    return cells.where(cond)


def value_contains_ci(substring: str) -> Column:
    """Value, read as UTF-8 with invalid bytes replaced, contains ``substring`` after simple
    lower-casing of both sides."""
    return F.contains(lower_simple(decode_text_lenient("value")), F.lit(substring.lower()))


def filter_value(cells_newest: DataFrame, test: Column) -> DataFrame:
    """Cell filter on values; apply to newest versions so old ones never reappear."""
    return cells_newest.where(test)


def filter_column_value(cells: DataFrame, family: str, qualifier: bytes, op: str,
                        value: bytes, drop_missing: bool = False) -> DataFrame:
    """Rows whose newest ``family:qualifier`` passes ``op value``; rows lacking it pass
    unless ``drop_missing``.  Returns every newest cell of the passing rows.

    Only the one column is read to decide.  Cells of dropped rows leave before their versions are compared.
    """
    target = (F.col("family") == F.lit(family)) & (F.col("qualifier") == lit_bytes(qualifier))
    passes = compare("value", op, lit_bytes(value))
    decided = newest(cells.where(target)).where(passes if drop_missing else ~passes).select("row_key")
    return newest(cells.join(broadcast_if_small(decided), "row_key", "left_semi" if drop_missing else "left_anti"))


def skip_rows(cells: DataFrame, test: Column) -> DataFrame:
    """The newest cells of all rows but those where one of them fails ``test``.

    The test's results travel without the values.  Cells of dropped rows leave before their versions are compared.
    """
    passes = F.max_by(F.coalesce(test, F.lit(False)), "ts")
    failing = cells.groupBy(*COORD).agg(passes.alias("_passes")).where(~F.col("_passes")).select("row_key").distinct()
    return newest(cells.join(broadcast_if_small(failing), "row_key", "left_anti"))


def column_page(cells_newest: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """Per row, the columns at positions ``offset+1 .. offset+limit`` in (family, qualifier)
    order.  The bound on ``row_number`` lets each task keep only the first
    ``offset+limit`` columns of a row before the shuffle, so a very wide row stays cheap.
    """
    w = Window.partitionBy("row_key").orderBy("family", "qualifier")
    pos = F.row_number().over(w)
    return (
        cells_newest.withColumn("_pos", pos)
        .where((F.col("_pos") <= offset + limit) & (F.col("_pos") > offset))
        .drop("_pos")
    )


def page_keys(cells: DataFrame, start: bytes, size: int) -> DataFrame:
    """The ``size`` smallest distinct row keys at or after ``start`` (an exact global page)."""
    return (
        key_range(cells, start).select("row_key").distinct()
        .orderBy("row_key").limit(size)
    )


def page_rows(cells: DataFrame, start: bytes, size: int) -> DataFrame:
    keys = page_keys(cells, start, size)
    # the page holds at most ``size`` keys, so broadcasting it is bounded by the parameter
    return newest(key_range(cells, start)).join(F.broadcast(keys), "row_key", "left_semi")


# ---------------------------------------------------------------- gets

#: A batch that names at most so many row keys has them pushed into the scan.
PUSHED_KEYS = 10_000


def with_keys(cells: DataFrame, named: DataFrame) -> DataFrame:
    """``cells`` of the row keys in ``named``, for a small batch; all cells for a large one.

    The keys become a predicate that the scan applies: row groups whose key range or Bloom filter rules all
    of them out are not read.
    """
    keys = named.where(F.col("row_key").isNotNull()).select("row_key").distinct().limit(PUSHED_KEYS + 1).collect()
    if len(keys) > PUSHED_KEYS:
        return cells
    return cells.where(f"row_key IN ({', '.join(f"X'{r.row_key.hex()}'" for r in keys)})" if keys else "false")


#: Up to so many hashes of what requests name are broadcast.
NAMED_HASHES = 5_000_000


def _of_requested_rows(cells: DataFrame, asked: DataFrame) -> DataFrame:
    """``cells`` without nearly all rows that no request names, unless more than ``NAMED_HASHES`` rows are named.

    Rows are told apart by hash, so that a large batch can be broadcast, too.
    """
    hashes = asked.where(F.col("row_key").isNotNull()).select(F.xxhash64("row_key").alias("named")).distinct()
    cells = with_keys(cells, asked).where(F.col("row_key").isNotNull())
    if not row_count_at_most(hashes, NAMED_HASHES):
        return cells
    return cells.join(F.broadcast(hashes), F.xxhash64("row_key") == F.col("named"), "left_semi")


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with ``keep``, the number of versions wanted; the version range applies when both of its ends are given."""
    ranged = F.col("min_ts").isNotNull() & F.col("max_ts").isNotNull()
    return requests.select("request_id", *COORD, F.when(ranged, F.col("min_ts")).alias("min_ts"), F.when(ranged, F.col("max_ts")).alias("max_ts"),
                           F.coalesce("max_versions", F.lit(1)).alias("keep"))


def _scopes(cells: DataFrame, asked: DataFrame, *more: str) -> DataFrame:
    """All that a request can name to read each cell: its column, family, row, or qualifier in any family.

    Most of what ``asked`` doesn't name is left out early, by hash.
    """
    family, qualifier, none = F.col("family"), F.col("qualifier"), F.lit(None)
    named = [(family, qualifier), (family, none), (none, none), (none, qualifier)]
    scopes = cells.select("row_key", *more, F.inline(F.array(*[
        F.struct(f.cast("string").alias("family"), q.cast("binary").alias("qualifier")) for f, q in named])))
    hashes = asked.select(F.xxhash64(*COORD).alias("named")).distinct()
    if row_count_at_most(hashes, NAMED_HASHES):
        scopes = scopes.join(F.broadcast(hashes), F.xxhash64(*COORD) == F.col("named"), "left_semi")
    return scopes.distinct()


def _requests_with_cells(cells: DataFrame, asked: DataFrame) -> DataFrame:
    """``request_id`` of the requests that some cell matches.

    Requests and cells of one row are never paired.  Without a version range, what a request names is looked up among all that cells
    can be named by.  With one, it has a cell if more versions lie before the end of the range than before its start.
    """
    bounds = ["min_ts", "max_ts"]
    spans = asked.where(F.col("min_ts") < F.col("max_ts")).select(*COORD, *bounds).distinct()
    versions = _scopes(cells, spans, "ts").withColumn("n", F.lit(1))
    ends = spans.select("*", F.explode(F.array(*bounds)).alias("ts"), F.lit(0).alias("n"))
    # at an equal ``ts`` the end of a range comes first, so that it counts only earlier versions
    counted = running_sum_mean(ends.unionByName(versions, allowMissingColumns=True), COORD, ["ts", "n"], "n", "before", "mean")
    within = (counted.where("n = 0").groupBy(*COORD, *bounds).agg(F.min("before").alias("low"), F.max("before").alias("high"))
              .where("low < high").select(*COORD, *bounds))
    whole = _scopes(cells, asked.where(F.col("min_ts").isNull())).select(*COORD, *[F.lit(None).cast("bigint").alias(b) for b in bounds])
    found = whole.unionByName(within)
    same = reduce(Column.__and__, [asked[n].eqNullSafe(found[n]) for n in [*COORD, *bounds]])
    return asked.join(found, same, "inner").select("request_id").distinct()


#: Wide rows are cut into parts of about so many cells, or about so many bytes of values where that gives more parts.
ROW_PART = 1_000
PART_BYTES = 16_000_000

#: So many requests for the same are answered at a time.
TOGETHER = 504


def multi_get(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer get requests: per request, the newest ``max_versions`` (null = 1) versions of
    each matching coordinate, or one row of nulls after ``request_id, row_key`` on a miss.

    Many requests may read the same very wide row, so the answers can outnumber the cells by far.  They are therefore
    never shuffled: the versions of a column are put together before requests meet them, requests
    that ask for the same are answered together, and misses are found apart from the hits.

    Each request, or group of equal ones, gets a whole part of a row before the next one does.  The same short
    series of cells and ids then come again and again, which column files store in little space.
    """
    asked = _asked(requests)
    named = _of_requested_rows(cells, asked)
    together = F.transform(F.sequence(F.lit(1), F.size("ids"), F.lit(TOGETHER)), lambda i: F.slice("ids", i, TOGETHER))
    same = (asked.where(F.col("row_key").isNotNull()).groupBy(*COORD, "min_ts", "max_ts", "keep")
            .agg(F.transform(F.sort_array(F.collect_set(F.struct("request_id"))), lambda s: s["request_id"]).alias("ids"))
            .withColumn("ids", F.explode(together)))
    # requests for a whole row or family go to all parts of a wide row, others to that of their column
    place = ["row_key", "part"]
    parts = F.ceil(F.greatest(F.count("*") / ROW_PART, F.sum(F.octet_length("value")) / PART_BYTES))
    wide = broadcast_if_small(named.groupBy("row_key").agg(parts.alias("parts")).where("parts > 1"), BROADCAST_MAX_ROWS)
    own = F.pmod(F.xxhash64("family", "qualifier"), F.coalesce("parts", F.lit(1)))
    every = F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)
    whole = F.col("family").isNull() | F.col("qualifier").isNull()
    r = same.join(wide, "row_key", "left").withColumn("part", F.explode(F.when(whole, every).otherwise(F.array(own))))
    # the number of tasks is set, as the size of the cells says little about that of the answers
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = (named.join(wide, "row_key", "left").withColumn("part", own).repartition(tasks, *place)
               .groupBy(*place, "family", "qualifier").agg(
        F.sort_array(F.collect_list(F.struct("ts", "value")), asc=False).alias("versions"), F.min("ts").alias("oldest"), F.max("ts").alias("newest")))
    matches = ((F.col("r.family").isNull() | (F.col("r.family") == F.col("c.family")))
               & (F.col("r.qualifier").isNull() | (F.col("r.qualifier") == F.col("c.qualifier")))
               & (F.col("min_ts").isNull() | ((F.col("newest") >= F.col("min_ts")) & (F.col("oldest") < F.col("max_ts")))))
    within = F.filter("versions", lambda v: (v["ts"] >= F.col("min_ts")) & (v["ts"] < F.col("max_ts")))
    kept = F.slice(F.when(F.col("min_ts").isNull(), F.col("versions")).otherwise(within), 1, F.greatest("keep", F.lit(0)))
    # a merge join takes its left rows one by one and gives each all that match on the right
    met = reduce(Column.__and__, [F.col(f"r.{k}") == F.col(f"c.{k}") for k in place])
    hits = (r.alias("r").hint("merge").join(columns.alias("c"), met & matches, "inner")
            .select(*[F.col(f"c.{k}") for k in COORD], kept.alias("kept"), "ids")
            .select(*COORD, "ids", F.inline("kept"))
            .select(F.explode("ids").alias("request_id"), *CELL_COLUMNS))
    misses = requests.join(_requests_with_cells(named, asked.where("keep > 0")), "request_id", "left_anti").select(
        "request_id", "row_key",
        F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("binary").alias("qualifier"),
        F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("binary").alias("value"),
    )
    return hits.unionByName(misses)


def cell_exists(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, whether any cell matches its row, family, qualifier and version range."""
    asked = _asked(requests)
    found = _requests_with_cells(_of_requested_rows(cells, asked), asked).withColumn("found", F.lit(True))
    return (requests.select("request_id").join(found, "request_id", "left")
            .select("request_id", F.coalesce("found", F.lit(False)).alias("found")))


def masked_gets(cells: DataFrame, requests: DataFrame, policy: DataFrame,
                placeholder_ts: int = 0) -> DataFrame:
    """Gets under an access policy: a protected key yields only its placeholder cell."""
    p = policy.alias("p")
    protected = requests.alias("q").join(p, F.col("q.row_key") == F.col("p.row_key"), "inner").select(
        F.col("q.request_id").alias("request_id"),
        F.col("q.row_key").alias("row_key"),
        F.col("p.placeholder_family").alias("family"),
        F.col("p.placeholder_qualifier").alias("qualifier"),
        F.lit(placeholder_ts).cast("bigint").alias("ts"),
        F.col("p.placeholder_value").alias("value"),
    )
    open_requests = requests.join(policy.select("row_key"), "row_key", "left_anti")
    open_cells = cells.join(policy.select("row_key"), "row_key", "left_anti")
    return multi_get(open_cells, open_requests).unionByName(protected)


def hide_rows(cells: DataFrame, policy: DataFrame) -> DataFrame:
    """Drop every cell of a row named by the policy (exact key match)."""
    return cells.join(policy.select("row_key"), "row_key", "left_anti")


# ---------------------------------------------------------------- typed views

# decoders by type name, for mapping cells to typed columns
DECODERS = {
    "string": decode_text,
    "boolean": decode_bool,
    "int": decode_int,
    "bigint": decode_long,
    "long": decode_long,
    "float": decode_float,
}


# encoders by type name, for turning typed columns into cell values
ENCODERS = {
    "string": encode_text,
    "boolean": encode_bool,
    "int": encode_int,
    "bigint": encode_long,
    "long": encode_long,
    "float": encode_float,
}


def rows_to_cells(df: DataFrame, key: str | Column, mapping: dict[str, tuple[str, bytes, str]],
                  ts: int | Column) -> DataFrame:
    """Typed records to cells: one cell per non-null mapped column, ``ts`` as version.

    ``key`` gives the row key (cast to bytes); each ``name -> (family, qualifier, type)``
    encodes column ``name``.  One projection and one explode, so the table is read once.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("binary")
    version = F.lit(ts) if isinstance(ts, int) else ts
    entries = F.array(*[
        F.struct(F.lit(family).alias("family"), lit_bytes(qualifier).alias("qualifier"),
                 ENCODERS[t](F.col(name)).alias("value"))
        for name, (family, qualifier, t) in mapping.items()])
    return (df.select(k.alias("row_key"), version.cast("bigint").alias("ts"), F.inline(entries))
            .where(F.col("value").isNotNull())
            .select("row_key", "family", "qualifier", "ts", "value"))


def cells_to_rows(cells_newest: DataFrame, mapping: dict[str, tuple[str, bytes, str]]) -> DataFrame:
    """One row per row key with a typed column per ``name -> (family, qualifier, type)``.

    Cells are reduced per key with ordinary aggregates, which merge map-side, so a very
    wide row never has to be gathered.  Text decodes to '' for empty bytes; other types
    are null unless the width is exact.
    """
    aggs = []
    for name, (family, qualifier, _type) in mapping.items():
        match = (F.col("family") == F.lit(family)) & (F.col("qualifier") == lit_bytes(qualifier))
        aggs.append(F.max(F.when(match, F.col("value"))).alias(name))
    raw = cells_newest.groupBy("row_key").agg(*aggs)
    return raw.select(
        "row_key",
        *[DECODERS[t](F.col(name)).alias(name) for name, (_f, _q, t) in mapping.items()],
    )


def undecoded_values(cells_newest: DataFrame, mapping: dict[str, tuple[str, bytes, str]]) -> DataFrame:
    """Row, family, qualifier and value of the mapped columns' cells whose value :func:`cells_to_rows` can't decode."""
    broken = F.lit(False)
    for family, qualifier, kind in mapping.values():
        broken |= (F.col("family") == family) & (F.col("qualifier") == lit_bytes(qualifier)) & DECODERS[kind]("value").isNull()
    return cells_newest.where(broken & F.col("value").isNotNull()).select(*COORD, "value")


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Coordinates whose newest value differs between two snapshots: ``kind`` (added, removed or changed)
    with the old and the new value.  Only the newest version of each side is compared."""
    old, new = (newest(side).select(*COORD, F.struct("value").alias(name)) for side, name in ((before, "old"), (after, "new")))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, COORD, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*COORD, kind.alias("kind"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")))


def key_ranges(cells: DataFrame, most: int = 16) -> list[tuple[int, bytes | None, bytes | None, int, int]]:
    """Cut a table into at most ``most`` (an even number) ranges of whole rows: (range, start_key, stop_key, rows, bytes).

    No range of several rows has more than twice an even share of the bytes.  Running sums over the row keys
    put the rows into small pieces, at most 128 for each range, and a row larger than a piece into one of its own;
    neighbouring pieces are then joined while they fit.
    """
    size = F.lit(8) + sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("row_key", "family", "qualifier", "value"))
    rows = cells.groupBy("row_key").agg(F.sum(size).alias("bytes"))
    placed = running_sum_mean(rows, [], [F.col("row_key")], "bytes", "end", "mean").checkpoint()
    total = placed.agg(F.max("end")).first()[0] or 0
    width = max(total / (64 * most), 1)
    pieces = placed.groupBy(F.floor((F.col("end") - F.col("bytes")) / width).alias("piece"), (F.col("bytes") >= width).alias("large")).agg(
        F.min("row_key").alias("start"), F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")).orderBy("piece", "large")
    ranges: list[list] = []
    for piece in pieces.collect():
        if not ranges or (ranges[-1][2] + piece["bytes"]) * most > 2 * total:
            ranges.append([bytes(piece["start"]), 0, 0])
        ranges[-1][1] += piece["rows"]
        ranges[-1][2] += piece["bytes"]
    ranges = ranges or [[None, 0, 0]]
    borders = [None, *(r[0] for r in ranges[1:]), None]
    return [(i + 1, borders[i], borders[i + 1], n, held) for i, (_, n, held) in enumerate(ranges)]


def range_of(key: Column, borders: Sequence[bytes]) -> Column:
    """Number, from 1, of the key range that ``key`` lies in; each of the sorted ``borders`` begins a range."""
    return place_among(key, [lit_bytes(b) for b in borders]) + 1


def row_profile(cells: DataFrame) -> DataFrame:
    """Per row: distinct columns, versions, distinct families, stored bytes, newest ts."""
    per_coord = cells.groupBy(*COORD).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
        F.max("ts").alias("newest_ts"),
    )
    per_family = per_coord.groupBy("row_key", "family").agg(
        F.count(F.lit(1)).alias("columns"),
        F.sum("versions").alias("versions"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("newest_ts").alias("newest_ts"),
    )
    return per_family.groupBy("row_key").agg(
        F.sum("columns").alias("columns"),
        F.sum("versions").alias("versions"),
        F.count(F.lit(1)).alias("families"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("newest_ts").alias("newest_ts"),
    )


def sum_longs(cells_newest: DataFrame, *by: str) -> DataFrame:
    """Total of 8-byte values (0 when none); values of another width are skipped and counted.
    A long overflow fails the job (ANSI arithmetic).  With ``by``, one row for each group."""
    v = decode_long("value")
    return cells_newest.groupBy(*by).agg(
        F.coalesce(F.sum(v), F.lit(0).cast("bigint")).alias("total"),
        F.count(v).alias("summed"),
        F.count_if(F.octet_length("value") != 8).alias("skipped"),
    )


def wide_rows(cells: DataFrame) -> Column:
    """A condition on ``row_key`` that holds for rows with more cells than an even share of a shuffle partition, and for null.

    There are fewer such rows than partitions.  They are found with a sketch of fixed size for each task.
    """
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(16 * parts, 1_000_000)  # with so many, no key that has an even share is missed
    top, count = cells.agg(F.expr(f"approx_top_k(hex(row_key), {min(parts, tracked)}, {tracked})"), F.count("row_key")).first()
    wide = [lit_bytes(bytes.fromhex(r["item"])) for r in top if r["item"] is not None and r["count"] * parts > count]
    return F.col("row_key").isNull() | F.col("row_key").isin(wide)


def join_values(cells_newest: DataFrame, sep: bytes = b"|", wide: Column | None = None) -> DataFrame:
    """Per row key, its newest values in (family, qualifier) order joined by ``sep``, as bytes.

    Binary values are carried as raw UTF8String bytes (the cast does not validate), so
    the join is byte-exact; the result is cast back to binary.  A very wide row is joined in pieces;
    ``wide`` (:func:`wide_rows`) tells which rows are, so that the others need not be sorted.
    """
    def join(values: Column) -> Column:
        return F.when(F.exists(values, lambda v: v.isNotNull()), F.array_join(values, sep.decode("latin-1")))

    rows = gathered(cells_newest, "row_key", ["family", "qualifier"], F.col("value").cast("string"), join, frequent=wide)
    return rows.select("row_key", F.coalesce("joined", F.lit("")).cast("binary").alias("joined"))

"""Small built inputs with known answers, one case per decision; odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions import codecs
from tessera.functions.text import capitalize, lower_simple, swap_case, upper_simple, words
from tessera.operators import cells as C
from tessera.operators import textprep as TP
from tessera.operators import weather as W
from tessera.operators.windows import global_row_number, running_sum_mean
from tessera.sources.tables import CELLS, EMPLOYEES

# ------------------------------------------------------------------ weather


def test_weather_lines(spark):
    # made-up lines for the test, deliberately including broken ones: a byte-order mark,
    # a trailing CR, short and empty lines, letters in the temperature, a blank in a code
    lines = ["1950002201", "1950-01104", "1950+03105", "1950999901", "1951050002",
             "1951110009", "1952abcd01", "1952", "", "\ufeff1950002201", "1950002201\r",
             "1953-0010 1", "1953001001123456", "1953001001 23456"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id BIGINT, line STRING")
    parsed = {r.line_id: r for r in W.parse_lines(df).collect()}
    assert parsed[0].temperature == 22 and parsed[0].quality == 1
    assert parsed[1].temperature == -11 and parsed[2].temperature == 31
    assert parsed[3].missing is True
    assert [parsed[i].reason for i in (6, 7, 8, 9)] == ["bad_temperature", "short", "short", "bad_year"]
    assert parsed[10].reason is None
    assert parsed[11].reason == "bad_quality"
    assert parsed[12].station == "123456" and parsed[13].station is None
    maxima = {r.year: r.max_temperature for r in W.max_by_year(W.valid_readings(W.parse_lines(df))).collect()}
    assert maxima[1950] == 31 and maxima[1951] == 1100


def test_record_highs_keep_strict_rises(spark):
    import datetime as dt
    rows = [(1, "1950002201", dt.datetime(2020, 1, 1)), (2, "1950003101", dt.datetime(2020, 1, 2)),
            (3, "1950003101", dt.datetime(2020, 1, 3)), (4, "1950001001", dt.datetime(2020, 1, 4)),
            (5, "1950004001", dt.datetime(2020, 1, 5)), (6, "1950004001", dt.datetime(2020, 1, 5))]
    df = spark.createDataFrame(rows, "line_id BIGINT, line STRING, ingested_at TIMESTAMP")
    got = sorted((r.line_id, r.temperature) for r in W.record_highs(W.valid_readings(W.parse_lines(df))).collect())
    assert got == [(1, 22), (2, 31), (5, 40)]


# ------------------------------------------------------------------ cells

# made-up cells for the test; "admin" plays the protected row
FIXTURE = [
    (b"admin", "mycf", b"qual1", 20, b"hidden"),
    (b"row1", "mycf", b"name", 20, b"test"),
    (b"row1", "mycf", b"qual1", 20, b"val"),
    (b"row1", "mycf", b"qual1", 5, b"old1"),
    (b"row1", "mycf", b"qual3", 20, b"z"),
    (b"row10", "mycf2", b"qual1", 10, b"x"),
    (b"row2", "mycf", b"qual1", 15, b"val1"),
    (b"row2", "mycf", b"qual2", 20, b"y"),
    (b"row21", "mycf", b"qual1", 20, b"w"),
    (b"row3", "mycf", b"qual2", 20, b"val2"),
]


def ids(df):
    rows = {(bytes(r.row_key), r.family, bytes(r.qualifier), r.ts) for r in df.collect()}
    return sorted(i + 1 for i, c in enumerate(FIXTURE) if c[:4] in rows)


def test_cell_filters(spark):
    cells = spark.createDataFrame(FIXTURE, CELLS)
    n = C.newest(cells)
    assert ids(C.newest(C.key_range(cells, b"row1", b"row11", True, True))) == [2, 3, 5, 6]
    assert ids(C.newest(C.time_range(cells, 0, 15))) == [4, 6]
    assert ids(C.newest(C.key_prefix(cells, b"row"))) == [2, 3, 5, 6, 7, 8, 9, 10]
    assert ids(C.newest(C.filter_row_key(cells, "<=", b"row22"))) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert ids(C.newest(C.filter_row_regex(cells, ".*2"))) == [7, 8, 9]
    assert ids(C.newest(C.filter_family(cells, "<", "mycf2"))) == [1, 2, 3, 5, 7, 8, 9, 10]
    assert ids(C.newest(C.filter_qualifier(cells, "<=", b"qual2"))) == [1, 2, 3, 6, 7, 8, 9, 10]
    assert ids(C.filter_value(n, F.contains(F.col("value"), F.lit(b"1")))) == [7]
    assert ids(C.filter_column_value(n, "mycf", b"qual1", "=", b"val1", True)) == [7, 8]
    assert ids(C.page_rows(cells, b"row1", 2)) == [2, 3, 5, 6]
    assert ids(C.newest(C.at_versions(cells, [5, 10, 15]))) == [4, 6, 7]
    assert ids(C.column_page(n, 1, 1)) == [3, 8]
    assert ids(C.skip_rows(n, F.col("value") != F.lit(b"val"))) == [1, 6, 7, 8, 9, 10]
    passed = C.filter_value(n, F.col("value") != F.lit(b"val"))
    assert ids(C.column_page(passed, 1, 1)) == [5, 8]


def test_prefix_successor():
    assert codecs.prefix_successor(b"usr12") == b"usr13"
    assert codecs.prefix_successor(b"a\xff") == b"b"
    assert codecs.prefix_successor(b"\xff\xff") is None


def test_codecs_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, -1, 2**31 - 1, -2**31, 2**62, -2**63)], "x BIGINT")
    back = df.select(codecs.decode_long(codecs.encode_long("x")).alias("y"), "x").collect()
    assert all(r.x == r.y for r in back)
    ints = df.where(F.col("x").between(-2**31, 2**31 - 1))
    back = ints.select(codecs.decode_int(codecs.encode_int("x")).alias("y"), "x").collect()
    assert all(r.x == r.y for r in back)
    odd = spark.createDataFrame([(b"",), (b"\x01",), (b"\x00\x00\x00\x00\x00\x00\x00\x01\x00",)], "v BINARY")
    assert [r.l for r in odd.select(codecs.decode_long("v").alias("l")).collect()] == [None, None, None]
    assert [r.b for r in odd.select(codecs.decode_bool("v").alias("b")).collect()] == [None, True, None]


def test_typed_rows(spark):
    import struct
    cells = spark.createDataFrame([
        (b"u1", "info", b"name", 1, "Ann".encode()), (b"u1", "info", b"age", 1, struct.pack(">i", -7)),
        (b"u1", "stats", b"score", 1, struct.pack(">f", 2.5)), (b"u1", "stats", b"hits", 1, struct.pack(">q", 5)),
        (b"u1", "stats", b"hits", 2, struct.pack(">i", 5)), (b"u1", "info", b"active", 1, b"\x00"),
        (b"u2", "info", b"name", 1, b"\xff\xfe"), (b"u2", "info", b"email", 1, b""),
    ], CELLS)
    mapping = {"name": ("info", b"name", "string"), "email": ("info", b"email", "string"),
               "age": ("info", b"age", "int"), "score": ("stats", b"score", "float"),
               "hits": ("stats", b"hits", "bigint"), "active": ("info", b"active", "boolean")}
    rows = {bytes(r.row_key): r for r in C.cells_to_rows(C.newest(cells), mapping).collect()}
    assert rows[b"u1"].name == "Ann" and rows[b"u1"].age == -7 and rows[b"u1"].score == 2.5
    assert rows[b"u1"].hits is None  # newest version has the wrong width
    assert rows[b"u1"].active is False
    assert rows[b"u2"].name is None and rows[b"u2"].email == ""


# ------------------------------------------------------------------ staff

def test_running_sums_balanced(spark):
    # made-up staff records for the test (not real people), with null and repeated rows
    rows = [("Michael A", 3000, 6, "A", None), ("Andy B", 4500, 9, "B", None), ("Justin C", 3500, 7, "A", None),
            ("Berta D", 4000, 8, "B", None), ("Berta D", 4000, 8, "B", None), ("Berta D", 4000, 8, "D", None),
            ("Nul", None, None, "D", None), (None, 100, None, None, None)]
    df = spark.createDataFrame(rows, EMPLOYEES)
    order = [F.col(c).asc_nulls_first() for c in ("salary", "name", "count", "details")]
    for chunks in (1, 3, 8):
        out = running_sum_mean(df, ["category"], order, "count", chunks=chunks).collect()
        got = sorted((r.category or "", r.salary or 0, r.running_sum) for r in out)
        assert got == sorted([("A", 3000, 6), ("A", 3500, 13), ("B", 4000, 8), ("B", 4000, 16),
                              ("B", 4500, 25), ("D", 4000, 8), ("D", 0, None), ("", 100, None)])


def test_global_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    for chunks in (1, 4, 16):
        out = global_row_number(df, [F.col("k").desc()], "pos", chunks).collect()
        assert sorted((r.pos, r.k) for r in out) == [(i + 1, 999 - i) for i in range(1000)]


# ------------------------------------------------------------------ text

def test_case_and_words(spark):
    # made-up values for the test, with non-ASCII, a title-case digraph and an emoji
    vals = ["The dog has a BONE", "straße", "ΟΔΟΣ", "İx", "ǅx", "😀a", "", None, "a　b c\td"]
    df = spark.createDataFrame([(v,) for v in vals], "s STRING")
    out = df.select(swap_case("s").alias("sw"), upper_simple("s").alias("up"), lower_simple("s").alias("lo"),
                    capitalize("s").alias("cap"), words("s").alias("w")).collect()
    assert out[0].sw == "tHE DOG HAS A bone"
    assert out[1].up == "STRAßE"
    assert out[2].lo == "οδοσ"
    assert out[3].lo == "ix"
    assert out[4].cap == "ǅx" and out[4].up == "ǄX"
    assert out[5].up == "😀A"
    assert out[6].sw == "" and out[7].sw is None
    assert out[8].w == ["a", "b c", "d"]


def test_text_rules(spark):
    df = spark.createDataFrame([("abcdef",), ("abcde",), ("abcdfg",), ("a",), ("aabaabaa",), ("abcba",),
                                ("a..b.c",), ("12 3",)], "v STRING")
    r = df.select(
        TP.overlay("v", "zz", 2, 4).alias("ov"), TP.replace_each("v", [("ab", "w"), ("d", "t")]).alias("re"),
        TP.abbreviate("v", 4).alias("ab"), TP.center("v", 5, "*").alias("ce"),
        TP.index_of("v", "b").alias("ib"), TP.ordinal_index_of("v", "a", 3).alias("oa"),
        TP.last_ordinal_index_of("v", "b", 1).alias("lb"), TP.last_ordinal_index_of("v", "ab", 2).alias("lab"),
        TP.substring_before("v", "b").alias("sb"), TP.substring_before_last("v", "b").alias("sbl"),
        TP.substring_after("v", "b").alias("sa"), TP.substring_after_last("v", "b").alias("sal"),
        TP.is_digits("v").alias("dig"), F.col("v").rlike(TP.DIGITS_OR_SPACE).alias("ds"),
    ).collect()
    assert r[0].ov == "abzzef" and r[1].re == "wcte" and r[2].ab == "a..." and r[3].ce == "**a**"
    assert (r[4].ib, r[4].oa, r[4].lb, r[4].lab) == (2, 3, 5, 1)
    assert (r[5].sb, r[5].sbl, r[5].sa, r[5].sal) == ("a", "abc", "cba", "a")
    assert (r[7].dig, r[7].ds) == (False, True)


def test_common_prefix(spark):
    df = spark.createDataFrame([("s", "abcde"), ("s", "abxyz"), ("t", "x"), ("t", ""), ("u", None),
                                ("w", "same"), ("w", "same")], "g STRING, v STRING")
    got = {r.g: r.prefix for r in TP.common_prefix(df, "g", "v").collect()}
    assert got == {"s": "ab", "t": "", "w": "same"}


def test_hot_group_spreads_over_chunks(spark):
    from tessera.operators.windows import range_chunks
    # one group holds 95% of the rows; its order key still splits it into similar chunks
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 20 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"), F.col("id").alias("k"))
    sizes = {r["_chunk"]: r["count"] for r in range_chunks(df, ["g", "k"], 8).groupBy("_chunk").count().collect()}
    hot_chunks = range_chunks(df, ["g", "k"], 8).where("g = 'hot'").select("_chunk").distinct().count()
    assert hot_chunks >= 6
    assert max(sizes.values()) <= 2 * (20000 / 8)

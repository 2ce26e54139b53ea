"""Property tests on generated inputs: round trips and agreement with the model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tessera.operators import cells as C
from tessera.sources.tables import CELLS

MAPPING = {
    "name": ("info", b"name", "string"),
    "active": ("info", b"active", "boolean"),
    "age": ("info", b"age", "int"),
    "hits": ("stats", b"hits", "bigint"),
    "score": ("stats", b"score", "float"),
}

records = st.lists(st.tuples(
    st.text(max_size=6),
    st.booleans() | st.none(),
    st.integers(-2**31, 2**31 - 1) | st.none(),
    st.integers(-2**63, 2**63 - 1) | st.none(),
    st.floats(width=32, allow_nan=False) | st.none(),
), min_size=1, max_size=12, unique_by=lambda r: r[0])

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(records)
def test_rows_cells_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "name STRING, active BOOLEAN, age INT, hits BIGINT, score FLOAT")
    cells = C.rows_to_cells(df, "name", MAPPING, 7)
    back = {r.row_key: r for r in C.cells_to_rows(C.newest(cells), MAPPING).collect()}
    for name, active, age, hits, score in rows:
        got = back.get(name.encode())
        assert got is not None  # the name column is never null, so every record has a cell
        assert got.name == name and got.active == active and got.age == age and got.hits == hits
        assert got.score == score or abs(got.score - score) <= abs(score) * 1e-7


keys = st.sampled_from([b"r1", b"r2", b"r3"])
quals = st.sampled_from([b"a", b"b"])
fams = st.sampled_from(["info", "stats"])
ops = st.sampled_from(["put", "delete", "delete_column", "delete_family", "delete_row", "increment",
                       "check_and_put", "check_and_delete", "get", "PUT"])
versions = st.integers(1, 6)
values = st.sampled_from([b"x", b"y", b"", (5).to_bytes(8, "big")])

change = st.fixed_dictionaries({
    "seq": st.integers(1, 8), "op": ops, "row_key": keys | st.none(), "family": fams | st.none(),
    "qualifier": quals | st.none(), "ts": versions | st.none(), "value": values | st.none(),
    "delta": st.integers(-3, 3) | st.none(), "check_family": fams | st.none(),
    "check_qualifier": quals | st.none(), "check_value": values | st.none(),
})
cell = st.tuples(keys, fams, quals, versions, values)


cell_keys = st.sampled_from([b"a", b"a\xff", b"ab", b"b", b"b\x00", b"\xff"])
cell_rows = st.lists(st.tuples(cell_keys, fams, quals, versions, values), min_size=1, max_size=14,
                     unique_by=lambda c: c[:4])


def _newest_model(rows):
    best = {}
    for k, f, q, t, v in rows:
        if (k, f, q) not in best or t > best[(k, f, q)][0]:
            best[(k, f, q)] = (t, v)
    return {(k, f, q, t, v) for (k, f, q), (t, v) in best.items()}


def _cells_set(df):
    return {(bytes(r.row_key), r.family, bytes(r.qualifier), r.ts, bytes(r.value)) for r in df.collect()}


@SETTINGS
@given(cell_rows, cell_keys, st.integers(0, 2), st.integers(1, 2))
def test_cell_filters_agree_with_model(spark, rows, key, offset, limit):
    cells = spark.createDataFrame(rows, CELLS)
    newest = _newest_model(rows)
    n = C.newest(cells)
    assert _cells_set(n) == newest
    # key range, prefix and compare filters keep whole rows by key
    assert _cells_set(C.newest(C.key_range(cells, key, None))) == {c for c in newest if c[0] >= key}
    assert _cells_set(C.newest(C.key_prefix(cells, key))) == {c for c in newest if c[0].startswith(key)}
    assert _cells_set(C.newest(C.filter_row_key(cells, "<=", key))) == {c for c in newest if c[0] <= key}
    # column pagination per row in (family, qualifier) order
    by_row: dict = {}
    for c in sorted(newest, key=lambda c: (c[0], c[1], c[2])):
        by_row.setdefault(c[0], []).append(c)
    paged = {c for cs in by_row.values() for c in cs[offset:offset + limit]}
    assert _cells_set(C.column_page(n, limit, offset)) == paged
    # skip: rows with an empty newest value disappear whole
    failing = {c[0] for c in newest if c[4] == b""}
    assert _cells_set(C.skip_rows(n, F.octet_length("value") > 0)) == {c for c in newest if c[0] not in failing}
    # single column value: rows whose newest info:a is not x drop; rows lacking it stay
    bad = {c[0] for c in newest if c[1] == "info" and c[2] == b"a" and c[4] != b"x"}
    got = _cells_set(C.filter_column_value(n, "info", b"a", "=", b"x", False))
    assert got == {c for c in newest if c[0] not in bad}


request = st.tuples(cell_keys, fams | st.none(), quals | st.none(), versions | st.none(),
                    versions | st.none(), st.integers(0, 3) | st.none())


@SETTINGS
@given(cell_rows, st.lists(request, min_size=1, max_size=6))
def test_gets_agree_with_model(spark, rows, reqs):
    from tessera.sources.tables import LOOKUPS
    cells = spark.createDataFrame(rows, CELLS)
    lookups = spark.createDataFrame([(i,) + r for i, r in enumerate(reqs)], LOOKUPS)
    want = set()
    for i, (k, f, q, lo, hi, mv) in enumerate(reqs):
        hits: dict = {}
        for ck, cf, cq, t, v in rows:
            if ck != k or (f is not None and cf != f) or (q is not None and cq != q):
                continue
            if lo is not None and hi is not None and not lo <= t < hi:
                continue
            hits.setdefault((cf, cq), []).append((t, v))
        keep = 1 if mv is None else mv
        found = [(i, k, cf, cq, t, v) for (cf, cq), vs in hits.items() for t, v in sorted(vs, reverse=True)[:keep]]
        want |= set(found) if found else {(i, k, None, None, None, None)}
    got = {(r.request_id, bytes(r.row_key), r.family, None if r.qualifier is None else bytes(r.qualifier), r.ts,
            None if r.value is None else bytes(r.value)) for r in C.multi_get(cells, lookups).collect()}
    assert got == want


increment = st.fixed_dictionaries({
    "seq": st.integers(1, 30), "op": st.just("increment"), "row_key": st.sampled_from([b"hot", b"r2"]),
    "family": st.sampled_from(["stats", "cf9"]), "qualifier": st.sampled_from([b"hits", b"clicks"]),
    "ts": st.none(), "value": st.none(), "delta": st.integers(-5, 5) | st.none(),
    "check_family": st.none(), "check_qualifier": st.none(), "check_value": st.none(),
})


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.integers(0, 20),
                          st.integers(-5, 5) | st.none()), min_size=1, max_size=60),
       st.integers(1, 9))
def test_balanced_windows_agree_with_pandas(spark, rows, chunks):
    import pandas as pd
    from tessera.operators.windows import global_row_number, running_sum_mean

    data = [(g, k, v, i) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g STRING, k INT, v INT, i INT")
    order = [F.col("k").asc_nulls_first(), F.col("i").asc_nulls_first()]
    got = {r.i: (r.running_sum, r.running_avg) for r in running_sum_mean(df, ["g"], order, "v", chunks=chunks).collect()}
    pdf = pd.DataFrame(data, columns=["g", "k", "v", "i"]).sort_values(["k", "i"])
    for _g, part in pdf.groupby(pdf["g"].fillna("<null>"), sort=False):
        vals = part["v"].tolist()
        total, n = 0, 0
        for idx, v in zip(part["i"], vals):
            if v is not None and v == v:
                total += int(v)
                n += 1
            want = (total, total / n) if n else (None, None)
            assert got[idx][0] == want[0]
            assert (got[idx][1] is None and want[1] is None) or abs(got[idx][1] - want[1]) < 1e-9
    numbered = sorted((r.pos, r.k, r.i) for r in global_row_number(df, [F.col("k").desc(), F.col("i")], "pos", chunks).collect())
    expected = sorted(((k, i) for _g, k, _v, i in data), key=lambda x: (-x[0], x[1]))
    assert [(p, k, i) for p, k, i in numbered] == [(n + 1, k, i) for n, (k, i) in enumerate(expected)]

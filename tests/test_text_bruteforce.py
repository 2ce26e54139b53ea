"""Text jobs whose results are not stated in SQL, checked against plain Python over the whole table."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import duckdb
import pytest

from helpers import data_dir
from tessera.plans import texts

NO_BREAK = {"\u00a0", "\u2007", "\u202f"}


def is_ws(c: str) -> bool:
    return c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f" or (unicodedata.category(c) == "Zs" and c not in NO_BREAK)


def words(s):
    out, cur = [], []
    for c in s or "":
        if is_ws(c):
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(c)
    if cur:
        out.append("".join(cur))
    return out


def simple_lower(c: str) -> str:
    low = c.lower()
    return low if len(low) == 1 else {"İ": "i"}.get(c, c)


def rows(scale):
    con = duckdb.connect()
    return con.execute(f"SELECT text_id, source, value FROM read_parquet('{data_dir(scale)}/texts.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_characters_and_lookup_by_initial(spark, scale):
    per_key = defaultdict(list)
    lookups = []
    for tid, src, val in sorted(rows(scale), key=lambda r: r[0]):
        if src != "crm_name":
            continue
        for pos, w in enumerate(words(val)):
            key = simple_lower(w[0])
            per_key[key].extend(list(w))
            if key == "s":
                lookups.append((tid, pos, w))
    got = {r.key: list(r.chars) for r in texts.characters_by_initial(spark, data_dir(scale)).collect()}
    assert got == dict(per_key)
    got_lookup = sorted((r.text_id, r.word_pos, r.word) for r in texts.lookup_words_by_key(spark, data_dir(scale)).collect())
    assert got_lookup == sorted(lookups)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_common_prefix(spark, scale):
    by_src = defaultdict(list)
    for _tid, src, val in rows(scale):
        if val is not None:
            by_src[src].append(val)
    want = {}
    for src, vals in by_src.items():
        p = vals[0]
        for v in vals[1:]:
            n = 0
            while n < min(len(p), len(v)) and p[n] == v[n]:
                n += 1
            p = p[:n]
        want[src] = p
    got = {r.source: r.prefix for r in texts.common_prefix_by_source(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile(spark, scale):
    want = defaultdict(lambda: defaultdict(int))
    for _tid, src, v in rows(scale):
        w = want[src]
        w["rows"] += 1
        w["all_upper"] += bool(v) and all(unicodedata.category(c) == "Lu" for c in v)
        w["all_lower"] += bool(v) and all(unicodedata.category(c) == "Ll" for c in v)
        w["blank"] += v is None or all(is_ws(c) for c in v)
        w["empty"] += v is None or v == ""
        w["numeric"] += bool(v) and all(unicodedata.category(c) == "Nd" for c in v)
        w["numeric_space"] += v is not None and all(unicodedata.category(c) == "Nd" or c == " " for c in v)
    got = {r.source: r for r in texts.profile_text(spark, data_dir(scale)).collect()}
    assert set(got) == set(want)
    for src, w in want.items():
        g = got[src]
        assert (g.rows, g.all_upper, g.all_lower, g.blank, g.empty, g.numeric, g.numeric_space) == (
            w["rows"], w["all_upper"], w["all_lower"], w["blank"], w["empty"], w["numeric"], w["numeric_space"])
        assert g.not_blank == w["rows"] - w["blank"] and g.not_empty == w["rows"] - w["empty"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_tags(spark, scale):
    def low(s):
        return "".join(simple_lower(c) for c in s)

    got = {r.text_id: r for r in texts.match_text(spark, data_dir(scale)).collect()}
    for tid, _src, v in rows(scale):
        g = got[tid]
        if v is None:
            assert not any([g.has_road, g.has_road_ci, g.starts_ab, g.is_plus7, g.is_nan_ci])
            continue
        assert g.has_road == ("Road" in v) and g.has_road_ci == ("road" in low(v))
        assert g.starts_ab == v.startswith("AB") and g.starts_ab_ci == low(v).startswith("ab")
        assert g.starts_any == (v.startswith("AB") or v.startswith("ZX"))
        assert g.ends_red == v.endswith("RED") and g.ends_red_ci == low(v).endswith("red")
        assert g.ends_any == (v.endswith("RED") or v.endswith("X1"))
        assert g.is_plus7 == (v == "+7") and g.is_nan_ci == (low(v) == "nan")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tokens_per_position_uniform(spark, scale):
    out = texts.assign_tokens(spark, data_dir(scale)).collect()
    alphabet = texts.TOKEN_ALPHABET
    for i in range(8):
        counts = defaultdict(int)
        for r in out:
            counts[r.code[i]] += 1
        expected = len(out) / len(alphabet)
        # chi-square with 31 degrees of freedom stays far below 80 for a uniform draw
        chi2 = sum((counts[c] - expected) ** 2 / expected for c in alphabet)
        assert chi2 < 80


def _one(mapped: str, c: str) -> str:
    # a one-to-one mapping keeps its result; a one-to-many (full) mapping leaves c unchanged
    return mapped if len(mapped) == 1 else c


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_mapping_whole_table(spark, scale):
    def up(c):
        return _one(c.upper(), c)

    def title(c):
        return _one(c.title(), c)

    def swap(c):
        if c.isupper() or (c.istitle() and not c.islower()):
            return simple_lower(c)
        return up(c) if c.islower() else c

    vals = {tid: v for tid, _src, v in rows(scale)}
    for r in texts.normalize_case(spark, data_dir(scale)).collect():
        v = vals[r.text_id]
        if v is None:
            assert r.upper is None and r.swapped is None
            continue
        assert r.capitalized == (title(v[0]) + v[1:] if v else v)
        assert r.uncapitalized == (simple_lower(v[0]) + v[1:] if v else v)
        assert r.upper == "".join(map(up, v)) and r.lower == "".join(map(simple_lower, v))
        assert r.swapped == "".join(map(swap, v))

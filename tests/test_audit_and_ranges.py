"""Differences between snapshots and row-key ranges, against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter

import pytest

from helpers import data_dir
from tessera.operators.cells import key_ranges
from tessera.sources.tables import CELLS, read_table


def _check_ranges(cells):
    sizes: Counter = Counter()
    for r in cells.collect():
        sizes[bytes(r.row_key)] += 8 + len(r.row_key) + len(r.family) + len(r.qualifier) + len(r.value or b"")
    ranges = key_ranges(cells)
    assert [r[0] for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= 16
    assert ranges[0][1] is None and ranges[-1][2] is None and all(a[2] == b[1] for a, b in zip(ranges, ranges[1:]))
    for _, start, stop, rows, held in ranges:
        inside = [n for k, n in sizes.items() if (start is None or k >= start) and (stop is None or k < stop)]
        assert (rows, held) == (len(inside), sum(inside))
        assert rows <= 1 or held * 8 <= sum(sizes.values())
    return ranges


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_ranges_are_even(spark, scale):
    _check_ranges(read_table(spark, data_dir(scale), "cells"))


def test_key_ranges_with_wide_rows_and_without_rows(spark):
    wide = [(b"%04d" % i, "info", b"a", 1, b"x" * (9000 if i % 90 == 7 else 10)) for i in range(900)]
    assert len(_check_ranges(spark.createDataFrame(wide, CELLS))) > 8
    assert key_ranges(spark.createDataFrame([], CELLS)) == [(1, None, None, 0, 0)]

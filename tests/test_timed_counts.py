import random
import time

import pytest

from tessera.operators.keyed import count_files_within, rows_from_files


def _drawn(files, seed):
    """``files`` in an order where larger ones tend to come first."""
    draw = random.Random(seed)
    return sorted(files, key=lambda f: draw.expovariate(f[1]))


@pytest.mark.parametrize("share", [0.22, 0.4, 0.8])
def test_bounds_hold_on_uneven_files(share):
    # sizes over four orders of magnitude, one file with a third of all bytes, rows per byte between 1/200 and 1/20
    make = random.Random(5)
    files = [(round(size / make.uniform(20, 200)), size) for size in (int(10 ** make.uniform(3, 7)) for _ in range(150))]
    half = sum(size for _, size in files) // 2
    files.append((half // 60, half))
    rows, total = sum(n for n, _ in files), sum(size for _, size in files)
    runs = 1000
    held = estimates = 0
    for seed in range(runs):
        estimate, low, high = rows_from_files(_drawn(files, seed)[: int(share * len(files))], total, 0.95)
        assert low <= estimate <= high
        held += low <= rows <= high
        estimates += estimate / runs
    assert held >= 0.95 * runs
    assert abs(estimates - rows) < 0.03 * rows


def test_few_files_give_no_upper_bound():
    assert rows_from_files([], 0, 0.95) == (0, 0, float("inf"))
    assert rows_from_files([(10, 100)], 1000, 0.95) == (100, 10, float("inf"))


@pytest.mark.parametrize("most_files", [6, 90])
def test_files_are_counted_within_the_budget(spark, tmp_path, most_files):
    path = str(tmp_path / "some rows")
    for n, files in ((0, 1), (1, 1), (10, 5), (5000, most_files)):
        spark.range(n).repartition(files).write.mode("append").parquet(path)
    assert count_files_within(spark, path, 60_000, 0.95) == (5011, 5011, 5011, True)
    began = time.monotonic()
    estimate, low, high, complete = count_files_within(spark, path, 1, 0.95)
    assert time.monotonic() - began < 3 and not complete
    assert low <= estimate <= high and low <= 5011 <= high
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        count_files_within(spark, path + "-none", 60_000, 0.95)

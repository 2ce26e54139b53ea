"""Every query whose result is stated in SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tessera.plans as plans_pkg
from helpers import assert_same_rows, data_dir, duck, duck_rows, spark_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(mod, fn, getattr(mod, attr), id=fn.__name__))
    return out


PAIRS = _pairs()


def test_expected_sql_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,fn,sql", PAIRS)
def test_query_matches_expected_sql(spark, scale, mod, fn, sql):
    base = data_dir(scale)
    got = spark_rows(fn(spark, base))
    want = duck_rows(duck(base), sql)
    assert_same_rows(got, want, fn.__name__)

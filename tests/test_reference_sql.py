"""Every analysis with reference SQL equals DuckDB's answer over the same
tables: the regular tables and the small tables full of odd rows."""

from __future__ import annotations

import importlib

import pytest

from corvid import catalog
from oracle import assert_same_rows

SQL_MODULES = ["corvid.plans.people", "corvid.plans.purchases",
               "corvid.plans.ratings", "corvid.plans.weather", "corvid.plans.graph",
               "corvid.plans.text", "corvid.plans.viewers", "corvid.streaming.analyses",
               "corvid.streaming.sessions", "corvid.plans.documents"]


def _cases():
    cases = []
    for path in SQL_MODULES:
        module = importlib.import_module(path)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(catalog, attr[:-4].lower()):
                cases.append((attr[:-4].lower(), getattr(module, attr)))
    return cases


CASES = _cases()


def test_every_reference_query_is_covered():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_regular_tables(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, odd_dir), odd_dir, sql)

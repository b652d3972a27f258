"""Every query with expected-result SQL agrees with DuckDB over the same tables."""

import pytest

from basketcast.plans import cart, events, exports, features, ingest, models, streams
from tests.oracle import SQL_DIR, assert_same, sql_for

MODULES = (events, features, cart, models, exports, ingest, streams)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def plan(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_has_a_query():
    for name in NAMES:
        assert callable(plan(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(plan(name)(spark, tables_dir), tables_dir, sql_for(name))

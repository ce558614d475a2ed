"""Every query that has reference SQL returns the same multiset of rows as DuckDB running it."""

import pytest

from compare import diff, duckdb_rows, multiset, spark_rows
from geoweave.plans import dictionaries, locations, monthly, reports, resolution
from geoweave.plans.reference_sql import BY_QUERY

MODULES = (dictionaries, locations, monthly, reports, resolution)


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, tables, name):
    folder = f"{data_root}/{tables}"
    cols, expected = duckdb_rows(folder, BY_QUERY[name])
    got_cols, got = spark_rows(_query(name)(spark, folder))
    assert got_cols == cols
    assert multiset(got) == multiset(expected), diff(got, expected)

"""With broadcasting disabled (bound 0), every resolver takes its shuffle path and gives the same rows."""

import pytest

from compare import multiset
from geoweave.plans import monthly, reports, resolution
from geoweave.session import BROADCAST_ROWS_KEY

QUERIES = [
    resolution.attach_match_hierarchical,
    resolution.attach_match_spans,
    resolution.resolve_alias_chain,
    monthly.geotag_month_alias_chain,
    reports.backfill_user_location,
]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_KEY, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_KEY)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_shuffle_path_gives_same_rows(spark, data_root, query, request):
    folder = f"{data_root}/sf0.001"
    broadcast_rows = [tuple(r) for r in query(spark, folder).collect()]
    request.getfixturevalue("no_broadcast")
    df = query(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffled_rows = [tuple(r) for r in df.collect()]
    # Empty sides still fit a bound of 0; every non-empty side is joined by shuffling.
    # (A month job's result is read back from its CSV output, so its plan is a scan.)
    if "FileScan csv" not in plan:
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert multiset(shuffled_rows) == multiset(broadcast_rows)

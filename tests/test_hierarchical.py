"""Hand-traced cases of the hierarchical resolver on the literal fixture."""

import pytest
from pyspark.sql import functions as F

from fixture_tables import PAYLOAD_BY_ROW, gazetteer, locations
from geoweave.functions.place import place_columns
from geoweave.operators.attach import attach_match, geotag
from geoweave.operators.gazetteer import fold_keys, tier_table
from geoweave.operators.hierarchical import resolve_texts

CASES = [
    ("INDIA", 1),
    ("UK", 3),
    ("U.S.A.", None),
    ("Georgia", 4),
    ("Texas, USA", 14),
    ("Goa,IN", 15),
    ("Paris, Texas", 19),
    ("Dallas, Texas", 7),
    ("Austin, Texas, USA", 20),
    ("Dallas, Texas, USA", 14),
    ("Mumbai, Nowhere, India", 1),
    ("Home, Austin, Texas, USA", None),
    ("Texas, India", 1),
    ("Texas United States", None),
    ("Texas , USA", None),
    ("India,", None),
    (", India", 1),
    ("Washington, D.C.", None),
    ("KwaZulu-Natal", 12),
    ("Bogotá, Réunion", 6),
    (None, None),
    ("", None),
    ("Seoul", 18),
    (" India\t", 1),
]


@pytest.fixture(scope="module")
def resolved(spark):
    locs = locations(spark, [c[0] for c in CASES])
    rows = resolve_texts(locs, "user_location", tier_table(fold_keys(gazetteer(spark)))).collect()
    return {r["user_location"]: r["payload"] for r in rows}


@pytest.mark.parametrize("location,row", CASES)
def test_case(resolved, location, row):
    assert resolved[location] == (PAYLOAD_BY_ROW[row] if row else None)


def test_comma_in_name_shifts_country(spark):
    df = spark.createDataFrame([("Seoul,,Seoul,Korea, Republic of",)], "p string")
    plain = df.select(*[c.alias(n) for n, c in place_columns("p").items()]).first()
    fixed = df.select(*[c.alias(n) for n, c in place_columns("p", keep_commas=True).items()]).first()
    assert plain["user_country"] == "Korea"
    assert fixed["user_country"] == "Korea, Republic of"


def test_null_matches_a_none_key(spark):
    gaz = spark.createDataFrame([("city_mapping_overall", 1, "none", "None,,,X")], "dictionary string, ord long, name string, mapped_data string")
    out = resolve_texts(locations(spark, [None]), "user_location", tier_table(gaz)).first()
    assert out["payload"] == "None,,,X"


def test_null_payload_stops_the_search(spark):
    gaz = spark.createDataFrame(
        [("state_country_mapping", 1, "texas india", None), ("country_mapping", 2, "india", ",,,India")],
        "dictionary string, ord long, name string, mapped_data string",
    )
    out = resolve_texts(locations(spark, ["Texas, India"]), "user_location", tier_table(gaz)).first()
    assert out["payload"] is None


def test_attach_keeps_rows_and_columns(spark):
    msgs = spark.createDataFrame(
        [(1, "INDIA", "x"), (1, "INDIA", "x"), (2, None, "y"), (3, "Nowhere", "z")], "id long, user_location string, name string"
    )
    out = attach_match(msgs, fold_keys(gazetteer(spark)), "hierarchical")
    assert out.columns == ["id", "user_location", "name", "state_abbreviation"]
    assert out.count() == 4
    mapped = geotag(msgs, fold_keys(gazetteer(spark)), "hierarchical")
    assert sorted(r["id"] for r in mapped.collect()) == [1, 1]
    assert mapped.where(F.col("user_country") == "India").count() == 2


def _shuffles_outside_broadcasts(node) -> int:
    """Shuffle exchanges in a physical plan, not counting broadcast sides or cached tables."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffles_outside_broadcasts(node.executedPlan())
    if name in ("BroadcastExchangeExec", "InMemoryTableScanExec"):
        return 0
    children = node.children()
    own = 1 if name == "ShuffleExchangeExec" else 0
    return own + sum(_shuffles_outside_broadcasts(children.apply(i)) for i in range(children.size()))


def test_message_side_is_not_shuffled(spark):
    msgs = spark.range(100).select(F.col("id"), F.lit("Goa,IN").alias("user_location"))
    attached = attach_match(msgs, fold_keys(gazetteer(spark)), "hierarchical")
    plan = attached._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert _shuffles_outside_broadcasts(plan) == 0
    # The check does see shuffles: a grouped count over the same rows has one.
    grouped = attached.groupBy("state_abbreviation").count()._jdf.queryExecution().executedPlan()
    assert _shuffles_outside_broadcasts(grouped) == 1


def test_lookup_exact_and_priority(spark):
    from geoweave.operators.hierarchical import lookup_exact, lookup_priority

    gaz = spark.createDataFrame(
        [("a", 1, "X", "a1"), ("a", 2, "X", "a2"), ("b", 3, "X", "b3"), ("b", 4, "Y", "b4"), ("a", 5, "y", None)],
        "dictionary string, ord long, name string, mapped_data string",
    )
    keys = spark.createDataFrame([("X",), ("Y",), ("y",), ("Z",), (None,)], "k string")
    exact = {r["k"]: r["payload"] for r in lookup_exact(keys, "k", gaz, "a").collect()}
    assert exact == {"X": "a2", "Y": None, "y": None, "Z": None, None: None}
    first = {r["k"]: r["payload"] for r in lookup_priority(keys, "k", gaz, ["b", "a"]).collect()}
    assert first == {"X": "b3", "Y": "b4", "y": None, "Z": None, None: None}
    assert lookup_priority(keys, "k", gaz, ["b", "a"]).count() == 5

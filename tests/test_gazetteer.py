"""Dictionary preparation: allow-list filters, folding, last-wins keys, exclusion."""

from fixture_tables import GAZ_SCHEMA, gazetteer
from geoweave.operators.gazetteer import exclude_dictionaries, filter_gazetteer, fold_keys, unique_keys


def _terms(spark, *terms):
    return spark.createDataFrame([(t,) for t in terms], "term string")


def _ords(df):
    return sorted(r["ord"] for r in df.collect())


def test_words_keep_rows_mentioning_the_term(spark):
    assert _ords(filter_gazetteer(gazetteer(spark), _terms(spark, "India"))) == [1, 9, 15, 16, 21]


def test_words_and_exact_on_shared_name(spark):
    gaz = gazetteer(spark)
    assert _ords(filter_gazetteer(gaz, _terms(spark, "Georgia"))) == [4, 8]
    assert _ords(filter_gazetteer(gaz, _terms(spark, "Georgia"), exact=True)) == [4]


def test_whole_words_only(spark):
    gaz = spark.createDataFrame([("country_mapping", 1, "niger", ",,,Niger"), ("country_mapping", 2, "nigeria", ",,,Nigeria")], GAZ_SCHEMA)
    assert _ords(filter_gazetteer(gaz, _terms(spark, "Niger"))) == [1]


def test_each_row_kept_once(spark):
    assert _ords(filter_gazetteer(gazetteer(spark), _terms(spark, "India", "Goa"))) == [1, 9, 15, 16, 21]


def test_fold_keeps_first_row(spark):
    gaz = spark.createDataFrame([("d", 1, "Salem", "X"), ("d", 2, "salem", "Y")], GAZ_SCHEMA)
    assert [tuple(r) for r in fold_keys(gaz).collect()] == [("d", 1, "salem", "X")]


def test_unique_keys_last_row_wins_case_kept(spark):
    gaz = spark.createDataFrame([("d", 1, "salem", "X"), ("d", 2, "salem", "Y"), ("d", 3, "Salem", "Z")], GAZ_SCHEMA)
    assert {r["name"]: r["mapped_data"] for r in unique_keys(gaz).collect()} == {"salem": "Y", "Salem": "Z"}


def test_fold_on_fixture_drops_only_the_capitalised_duplicate(spark):
    folded = fold_keys(gazetteer(spark))
    assert 21 not in _ords(folded) and len(_ords(folded)) == 20
    assert folded.where("name = 'georgia'").count() == 2


def test_fold_is_idempotent(spark):
    gaz = spark.createDataFrame(
        [("d", 1, "A b", "x"), ("d", 2, "a B", "y"), ("d", 3, None, "z"), ("d", 4, None, "w"), ("e", 5, " Pad", None)], GAZ_SCHEMA
    )
    once = sorted(tuple(r) for r in fold_keys(gaz).collect())
    twice = sorted(tuple(r) for r in fold_keys(fold_keys(gaz)).collect())
    assert once == twice
    assert ("d", 3, None, "z") in once and ("e", 5, " pad", None) in once


def test_exclude_alias_dictionaries(spark):
    gaz = spark.createDataFrame([("cityAlias2city", 1, "a", "b"), ("state_mapping", 2, "c", "d")], GAZ_SCHEMA)
    assert [r["dictionary"] for r in exclude_dictionaries(gaz).collect()] == ["state_mapping"]


def test_gazetteer_problems(spark):
    from geoweave.plans.dictionaries import gazetteer_problems

    rows = [
        ("state_mapping", 1, "goa", ",,Goa,India"),
        ("state_mapping", 2, None, ",,X,Y"),
        ("state_mapping", 3, "", None),
        ("state_mapping", 4, "texas ", ",,Texas,US"),
        ("state_mapping", 5, "washington, d.c.", ",,Washington, D.C.,US"),
        ("state_mapping", 6, "Goa", ",,Goa,Portugal"),
        ("mystery_mapping", 7, "a", "a,b,c,d"),
        ("state_mapping", 8, " \u00a0", "x,y"),
        ("state_mapping", 1, "goa", ",,Goa,India"),
    ]
    got = sorted((r["ord"], r["problem"]) for r in gazetteer_problems(spark.createDataFrame(rows, GAZ_SCHEMA)).collect())
    assert got == sorted(
        [
            (3, "blank_name"), (3, "null_payload"), (2, "null_name"), (4, "padded_name"), (5, "long_payload"),
            (8, "blank_name"), (8, "short_payload"),
            (7, "unknown_dictionary"),
        ]
    )


def test_folded_tier_table_equals_tiers_of_folded_keys(spark, data_root):
    from geoweave.operators.gazetteer import folded_tier_table, tier_table

    for gaz in (gazetteer(spark), spark.read.parquet(f"{data_root}/odd/gazetteer.parquet")):
        assert sorted(tuple(r) for r in folded_tier_table(gaz).collect()) == sorted(tuple(r) for r in tier_table(fold_keys(gaz)).collect())

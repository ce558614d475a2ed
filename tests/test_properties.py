"""Properties over generated location texts: row counts kept, results independent of partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixture_tables import aliases, gazetteer
from geoweave.operators.attach import attach_match
from geoweave.operators.gazetteer import fold_keys

PIECES = ["India", "goa", "Texas", "usa", "UK", "Paris", "new south wales", "Bombay", "Réunion", "KwaZulu-Natal", "None", "x"]
SEPARATORS = [",", ", ", " , ", " ", "\t", " ", "!!", ""]

location = st.one_of(
    st.none(),
    st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from(SEPARATORS)), max_size=5).map(lambda xs: "".join(p + s for p, s in xs)),
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(location, min_size=1, max_size=30))
def test_attach_keeps_rows_and_ignores_partitioning(spark, values):
    msgs = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "id long, user_location string")
    for method, gaz, extra in (
        ("hierarchical", fold_keys(gazetteer(spark)), None),
        ("spans", gazetteer(spark), aliases(spark)),
        ("alias_chain", gazetteer(spark), aliases(spark)),
    ):
        one = attach_match(msgs.coalesce(1), gaz, method, extra)
        many = attach_match(msgs.repartition(5), gaz, method, extra)
        assert one.count() == len(values)
        assert _rows(one) == _rows(many)

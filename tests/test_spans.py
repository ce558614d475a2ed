"""Hand-traced cases of the span resolvers and the alias chain on the literal fixture."""

import pytest

from fixture_tables import PAYLOAD_BY_ROW, aliases, gazetteer, locations
from geoweave.operators import spans
from geoweave.operators.gazetteer import span_lexicon

SPAN_CASES = [
    ("living in Mumbai!!", 21),
    ("Georgia", 8),
    ("Paris, Texas", 19),
    ("Mumbai, Nowhere, India", 21),
    ("New South Wales", 11),
    ("New South Wales and Goa", 9),
    ("texas and Goa", 7),
    ("Indiana", None),
    ("KwaZulu-Natal", None),
    ("Kenya", None),
    ("kenya", 5),
    ("USA", None),
    ("!!!", None),
    ("", None),
    (None, None),
    ("Réunion", 6),
]

ALIAS_CASES = [
    ("Bombay", "Mumbai", 21),
    ("BOMBAY", "Mumbai", None),
    ("Madras", "Chennai", None),
    ("Bombay, India", ",,,India", 1),
    ("Bombay Madras", "Chennai", 21),
]


def _by_location(df):
    return {r["user_location"]: r["payload"] for r in df.collect()}


def _resolve(locs, best):
    keyed = locs.withColumn(spans.TEXT, spans.location_text("user_location"))
    return keyed.join(best, spans.TEXT, "left").select("user_location", "payload")


@pytest.fixture(scope="module")
def span_results(spark):
    locs = locations(spark, [c[0] for c in SPAN_CASES])
    return _by_location(_resolve(locs, spans.resolved_texts(locs, "user_location", span_lexicon(gazetteer(spark)))))


@pytest.mark.parametrize("location,row", SPAN_CASES)
def test_span_case(span_results, location, row):
    assert span_results[location] == (PAYLOAD_BY_ROW[row] if row else None)


@pytest.fixture(scope="module")
def alias_results(spark):
    locs = locations(spark, [c[0] for c in ALIAS_CASES])
    lexicon = spans.lexicon_with_aliases(gazetteer(spark), aliases(spark))
    with_aliases = _by_location(_resolve(locs, spans.resolved_texts(locs, "user_location", lexicon)))
    chain = _by_location(_resolve(locs, spans.resolved_texts_alias_chain(locs, "user_location", gazetteer(spark), aliases(spark))))
    return with_aliases, chain


@pytest.mark.parametrize("location,payload,row", ALIAS_CASES)
def test_alias_case(alias_results, location, payload, row):
    with_aliases, chain = alias_results
    assert with_aliases[location] == payload
    assert chain[location] == (PAYLOAD_BY_ROW[row] if row else None)


def test_span_cap_changes_nothing(spark):
    """Spans longer than the longest key cannot match: resolving with and without the cap agrees."""
    from pyspark.sql import functions as F

    from geoweave.functions.text import recased_tokens, token_spans, word_tokens

    texts = [c[0] or "None" for c in SPAN_CASES] + ["a b c d e f g New South Wales h i j k"]
    locs = spark.createDataFrame([(t,) for t in texts], f"{spans.TEXT} string")
    lex = span_lexicon(gazetteer(spark))
    capped = {r[spans.TEXT]: r["payload"] for r in spans.best_span(spans.span_candidates(locs, lex)).collect()}
    rows = []
    for p, tok in ((0, word_tokens(F.col(spans.TEXT))), (1, recased_tokens(F.col(spans.TEXT)))):
        rows.append(locs.select(spans.TEXT, F.lit(p).alias("pass"), F.inline(token_spans(tok))))
    every = rows[0].unionByName(rows[1])
    joined = every.join(lex.drop("words"), every["span"] == lex["name"]).drop("name")
    full = {r[spans.TEXT]: r["payload"] for r in spans.best_span(joined).collect()}
    assert capped == full

"""Tables may have columns that are called like those the operators work with."""

from geoweave.llm import language, line_dedup

SCHEMA = "doc_id long, text string, lang string, chosen int, id string, label string, at int, lines_removed string"
#: Invented sentences.
ROWS = [(i, text, lang, 1, "x", "y", 2, "z") for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20)]


def test_language_model(spark):
    model = language.train(spark.createDataFrame(ROWS, SCHEMA), "doc_id", "text", "lang")
    assert model.predict("the dog")[0] == "en" and model.predict("le chien")[0] == "fr"


def test_repeated_lines(spark):
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(ROWS, SCHEMA), "doc_id", "text")
    assert found.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert sum(r["lines_removed"] for r in found.collect()) == 38

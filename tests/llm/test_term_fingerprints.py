"""Fingerprints of invented texts: equal and edited texts, odd rows, and the lexicon against plain counting."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from geoweave.llm.term_fingerprints import band_lexicon, fingerprints, likeness

SCHEMA = "id long, text string, word string, fingerprint string"


def _texts(n: int = 300) -> list[tuple]:
    rng = random.Random(1)
    words = [f"w{i}" for i in range(4000)]
    weights = [1 / (i + 3) for i in range(4000)]
    sizes = [20, 60, 200, 2000]
    return [(i, " ".join(rng.choices(words, weights, k=sizes[i % 4])), "x", None) for i in range(n)]


def _found(spark, rows, lexicon_rows=None):
    texts = spark.createDataFrame(rows, SCHEMA)
    lexicon = band_lexicon(spark.createDataFrame(lexicon_rows or rows, SCHEMA), "text")
    return {r["id"]: r["fingerprint"] for r in fingerprints(texts, ["id"], "text", lexicon).collect()}


def _likeness(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    return [r[0] for r in rows.orderBy("i").select(likeness(F.col("a"), F.col("b"))).collect()]


def test_lexicon_equals_plain_counts(spark):
    rows = [*_texts(), (900, None, "x", None), (901, "", "x", None), (902, "W1 w1, w1!", "x", None)]
    texts = [set(re.findall(r"[^\W_]+", text.lower())) for _, text, *_ in rows if text is not None]
    counts = Counter(word for text in texts for word in text)
    expected = {word for word, n in counts.items() if 2.0 <= math.log(len(texts) / n) <= 8.0}
    hashed = spark.createDataFrame([(word,) for word in expected], "word string").select(F.xxhash64("word"))
    found = band_lexicon(spark.createDataFrame(rows, SCHEMA), "text").collect()
    assert 0 < len(expected) < len(counts)
    assert {r["word"] for r in found} == {r[0] for r in hashed.collect()} and len(found) == len(expected)


def test_edited_texts_stay_alike_and_others_do_not(spark):
    rows = _texts()
    edited = []
    for (i, text, *rest), (_, other, *_) in zip(rows, rows[4:] + rows[:4], strict=True):
        cut = len(text) // 3
        edited.append((i + 1000, text[: len(text) - cut] + other[:cut], *rest))
    found = _found(spark, rows + edited, rows)
    same = _likeness(spark, [(found[i], found[i + 1000]) for i in range(len(rows))])
    others = _likeness(spark, [(found[i], found[(i + 4) % len(rows)]) for i in range(len(rows))])
    assert all(0 <= x <= 1 for x in same + others)
    assert sum(a > b for a, b in zip(same, others, strict=True)) > 0.95 * len(rows)
    assert sum(same) / len(same) > 0.3 and sum(others) / len(others) < 0.1


def test_equal_and_odd_texts(spark):
    rows = [*_texts(40), (50, None, "x", None), (51, "", "x", None), (52, "?!", "x", None), (53, "nowhere else", "x", None)]
    rows += [(60, rows[2][1], "y", "z"), (61, rows[2][1].upper(), "y", None), (62, "?!", "y", None), (51, "", "x", None)]
    rows.append((63, "w1 " * 100_000, "very long", None))
    found = _found(spark, rows)
    assert len(found) == len({i for i, *_ in rows})
    assert found[2] == found[60] == found[61] != found[3]
    assert found[50] == found[51] == "" and found[52] == found[62] != ""
    pairs = [(found[2], found[60]), (found[50], found[51]), (found[52], found[2]), (found[51], found[2])]
    assert _likeness(spark, pairs) == [1.0, 1.0, 0.0, 0.0]


def test_no_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints(empty, ["id"], "text", band_lexicon(empty, "text")).isEmpty()

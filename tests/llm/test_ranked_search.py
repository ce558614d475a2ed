"""Ranked search against plain scoring of every text, on invented texts."""

import math
import random
import re
import string
from collections import Counter

from geoweave.llm import ranked_search

SCHEMA = "id long, text string, query_id string, score double"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def _expected(texts, queries, k):
    counted = [(i, _terms(text)) for i, text, *_ in texts if i is not None]
    counted = [(i, terms) for i, terms in counted if terms]
    words = sum(terms.total() for _, terms in counted)
    holders = Counter(word for _, terms in counted for word in terms)
    found = []
    for number, query in queries:
        scores = []
        for i, terms in counted:
            longer = 25 + 75 * terms.total() * len(counted) // words
            total = 0
            for word, asked in _terms(query).items():
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[word] + 1)))
                total += asked * weight * (10**9 * terms[word] // (1000 * terms[word] + 8 * longer))
            scores.append((-total, i))
        found += [(number, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(found)


def _texts():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(2000)] + ["Ünder", "straße", "東京", "A", "a"]
    weights = [1 / (i + 2) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 400]))) for _ in range(700)]
    texts += texts[:20] + [None, "", "?!", "w7 " * 50_000, "W7,w8;w9"]
    return [(3 * i, text, "x", 0.5) for i, text in enumerate(texts)] + [(0, texts[0], "x", None), (None, "w1 w2", "x", None)]


def test_best_texts_equal_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 5)
    texts, rng = _texts(), random.Random(3)
    queries = [(i, " ".join(rng.choice(texts[:700])[1].split()[:30])) for i in range(8)]
    queries += [(8, "w1 w1 w7"), (9, "nowhere"), (10, None), (11, " "), (12, "東京 A"), (12, "東京 A")]
    for k in (1, 10):
        table = spark.createDataFrame(texts, SCHEMA).repartition(4)
        found = ranked_search.best_texts(table, "id", "text", spark.createDataFrame(queries, "id int, text string"), "id", "text", k)
        assert sorted(map(tuple, found.collect())) == _expected(texts, queries, k)


def test_empty_tables(spark):
    texts, none = spark.createDataFrame(_texts()[:5], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert ranked_search.best_texts(none, "id", "text", texts, "id", "text").isEmpty()
    assert ranked_search.best_texts(texts, "id", "text", none, "id", "text").isEmpty()

"""Near copies and repeated lines against brute force, on small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from geoweave.llm import jaccard, line_dedup
from geoweave.llm.components import components

SCHEMA = "doc_id long, text string, id string, component string"


def _texts(seed: int) -> list[tuple]:
    """Invented texts with exact copies, edited copies, shared passages and odd rows; clashing extra columns."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n ", "one", "One", "one two", "one  two\tthree"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([9, 20, 60, 300]))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + rng.choice(["", "\n" + " ".join(base[:12])]))
    rng.shuffle(texts)
    return [(i, text, None, "x") for i, text in enumerate(texts)]


def _groups(rows, size, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_groups_equal_brute_force(spark):
    for seed, size, percent in ((1, 3, 90), (2, 5, 80), (3, 3, 90)):
        rows = _texts(seed)
        found = jaccard.jaccard_groups(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", size, percent).collect()
        assert {r["id"]: (r["n_shingles"], r["component"]) for r in found} == _groups(rows, size, percent)


def test_exact_copies_behind_less_similar_documents(spark):
    # Invented texts: each earlier one differs from the two equal ones in two words, just below the threshold.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(20):
        words = list(base)
        for at in (rng.randrange(5, 45), rng.randrange(55, 95)):
            words[at] = f"x{i}"
        rows.append((i, " ".join(words), None, "x"))
    rows += [(i, " ".join(base), None, "x") for i in (20, 21)]
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", 3, 90).collect()
    assert {r["id"]: r["component"] for r in found} == {i: i for i in range(21)} | {21: 20}


def test_unrelated_texts_share_no_tile():
    rng, bands, met = np.random.default_rng(1), jaccard.Bands(80), Counter()
    for size in (24, 101, 819) * 100:
        found = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        met.update(set(jaccard.tiles_of(found, bands)[0].tolist()))
    assert max(met.values()) <= 3


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard.jaccard_groups(empty, "doc_id", "text", 3, 90).isEmpty()
    assert line_dedup.drop_repeated_lines(empty, "doc_id", "text").isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def _one_edit(x: list[str], y: list[str]) -> bool:
    if len(x) < len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y, strict=True)) <= 1
    return len(x) == len(y) + 1 and any(x[:i] + x[i + 1 :] == y for i in range(len(x)))


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choices("abcdefgh", k=k)) for k in range(6, 20)]
    rows = []
    for i in range(40):
        text = []
        for _ in range(rng.randint(1, 6)):
            words = rng.choice(lines).split(" ")
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = rng.choices("abcdefgh", k=rng.randint(0, 1))
            text.append(" ".join(words))
        rows.append((i, "\n".join(text), None, "x"))
    rows += [(40, None, None, "x"), (41, "", None, "x"), (42, "short\n\nshort\n \n\n \nshore", None, "x")]
    rows += [(43, "没有空格的一行文字" * 9, None, "x"), (44, "a\n" + "没有空格的一行文字" * 9 + "\na b", None, "x")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), "doc_id", "text")
    assert found.columns == ["doc_id", "text", "id", "component", "lines_removed"]
    expected, seen, exact = {}, [], set()
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            long = len(words) >= line_dedup.MIN_WORDS
            repeated = line in exact or (long and any(_one_edit(words, other) for other in seen))
            if not line.strip() or not repeated:
                kept.append(line)
            exact.add(line)
            if long:
                seen.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected

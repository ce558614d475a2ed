"""Spelling fixes and alias proposals against plain Python, on the tables and on made-up texts."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from geoweave.operators.spelling import one_mistake_apart
from geoweave.plans import dictionaries, locations, resolution, suggestions

SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0                　"


def _one_mistake(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swapped


def test_one_mistake_equals_all_pairs(spark):
    rng = random.Random(1)
    texts = sorted({"".join(rng.choices("ab é😀", k=rng.randint(0, 5))) for _ in range(400)})
    texts += ["x" * 300]
    left = [(i % 2, text, "row") for i, text in enumerate(texts)] + [(0, None, "row")]
    right = [(rng.randint(0, 1), text) for text in texts[::2] if len(text) < 10] + [(0, None)]
    found = one_mistake_apart(
        spark.createDataFrame(left, "tier int, text string, more string"), "text", spark.createDataFrame(right, "tier int, name string"), "name", ["tier"]
    )
    expected = [(t, a, b) for t, a, _ in left for u, b in right if t == u and a is not None and b is not None and _one_mistake(a, b)]
    assert expected and sorted((r["tier"], r["text"], r["name"]) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_spelling_fixes_equal_all_pairs(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = Counter(r["user_location"] for r in pq.read_table(f"{folder}/msgs.parquet", columns=["user_location"]).to_pylist())
    unresolved = {r["user_location"] for r in resolution.resolve_hierarchical(spark, folder).collect() if r["payload"] is None} - {None}
    names = defaultdict(list)
    for r in dictionaries.lookup_priority_tiers(spark, folder).where("payload is not null").collect():
        names[r["tier"], len(r["name"])].append(r)
    expected = set()
    for r in locations.suffix_keys(spark, folder).collect():
        for tier in (1, 2, 3) if r["user_location"] in unresolved else ():
            key = r[f"key_{tier}"]
            for n in (-1, 0, 1) if key is not None else ():
                for other in names[tier, len(key) + n]:
                    if _one_mistake(key, other["name"]):
                        expected.add((r["user_location"], tier, other["name"], other["dictionary"], other["payload"], rows[r["user_location"]]))
    found = [tuple(r) for r in suggestions.suggest_spelling_fixes(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alias_votes_equal_plain_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    payloads = {r["user_location"]: r["payload"] for r in resolution.resolve_hierarchical(spark, folder).collect()}
    latest = {}
    for row in pq.read_table(f"{folder}/msgs.parquet").to_pylist():
        if row["ingested_at"] >= latest.get(row["message_id"], row)["ingested_at"]:
            latest[row["message_id"]] = row
    counts, votes = defaultdict(Counter), defaultdict(set)
    for row in latest.values():
        payload = payloads[row["user_location"]]
        if payload is not None:
            counts[row["user_id"]][payload] += 1
        elif row["user_location"] is not None and (alias := row["user_location"].lower().strip(SPACES)):
            votes[alias].add(row["user_id"])

    def most(counter):
        return min(counter, key=lambda value: (-counter[value], value.encode()))

    expected = set()
    for alias, authors in votes.items():
        homes = Counter(most(counts[author]) for author in authors if counts[author])
        if homes:
            best = most(homes)
            expected.add((alias, best, len(authors), homes.total(), homes[best], homes[best] / homes.total()))
    assert expected and {tuple(r) for r in suggestions.propose_aliases(spark, folder).collect()} == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_dictionaries_from_places(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    keys = {
        "country_mapping": ["country"], "state_mapping": ["admin1"], "city_mapping_overall": ["city"],
        "state_country_mapping": ["admin1", "country"], "district_country_mapping": ["admin2", "country"],
        "district_state_mapping": ["admin2", "admin1"], "city_country_mapping": ["city", "country"],
        "city_state_mapping": ["city", "admin1"], "city_admin2_mapping": ["city", "admin2"],
        "district_state_country_mapping": ["admin2", "admin1", "country"], "city_state_country_mapping": ["city", "admin1", "country"],
    }
    levels, best = ["city", "admin2", "admin1", "country"], {}
    for place in pq.read_table(f"{folder}/places.parquet").to_pylist():
        rank = (place["population"] is None, -(place["population"] or 0), place["place_id"])
        for name, columns in [*keys.items(), ("state_country_mapping", ["admin1", "country_code"])]:
            if all((place[c] or "").strip(SPACES) for c in columns):
                finest = levels.index(columns[0])
                payload = ",".join((place[c] or "") if i >= finest else "" for i, c in enumerate(levels))
                key = name, " ".join(place[c] for c in columns).lower()
                best[key] = min(best.get(key, (rank, payload)), (rank, payload))
    found = dictionaries.build_gazetteer_from_places(spark, folder).collect()
    assert {(r["dictionary"], r["name"]): r["mapped_data"] for r in found} == {key: payload for key, (_, payload) in best.items()}
    for name in keys:
        assert sorted(r["ord"] for r in found if r["dictionary"] == name) == list(range(sum(d == name for d, _ in best)))

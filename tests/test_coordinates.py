"""Placing messages by coordinates, and resolver accuracy, against plain Python over the tables."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from geoweave.plans import coordinates, resolution
from test_nearest import _distance, _usable

SAME_KM = 1e-6


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _truth(folder):
    places = [(p["place_id"], (p["latitude"], p["longitude"]), p) for p in _rows(folder, "places")]
    places = [p for p in places if _usable(*p[1])]
    found, known = {}, {}
    for row in _rows(folder, "msg_points"):
        spot = (row["latitude"], row["longitude"])
        if _usable(*spot):
            if spot not in known:
                far = [_distance(spot, place) for _, place, _ in places]
                known[spot] = min((p for p, d in zip(places, far, strict=True) if d <= min(far) + SAME_KM), key=lambda p: p[0])[2]
            found[row["message_id"]] = known[spot]
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_coordinates_come_first(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    truth = _truth(folder)
    by_text = {r["user_location"]: r["payload"] for r in resolution.resolve_hierarchical(spark, folder).collect()}
    expected = Counter()
    for row in _rows(folder, "msgs"):
        place = truth.get(row["message_id"])
        payload = ",".join(place[level] or "" for level in coordinates.LEVELS) if place else by_text[row["user_location"]]
        if payload is not None:
            pieces = (payload.split(",") + [None] * 4)[:4]
            source = "coordinates" if place else "user_location"
            expected[(row["message_id"], row["message"], row["user_location"], row["ingested_at"].replace(tzinfo=None), source, payload, *pieces)] += 1
    found = coordinates.geotag_coordinates_first(spark, folder)
    assert found.columns == [f.name for f in coordinates.PLACED_SCHEMA]
    found = found.drop("user_id", "created_at", "period", "lang", "client").collect()
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_accuracy_equals_plain_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    truth, latest = _truth(folder), {}
    for row in _rows(folder, "msgs"):
        if row["message_id"] in truth and row["ingested_at"] >= latest.get(row["message_id"], row)["ingested_at"]:
            latest[row["message_id"]] = row
    counts = defaultdict(Counter)
    for resolver, query in (("hierarchical", resolution.resolve_hierarchical), ("spans", resolution.resolve_with_aliases)):
        payloads = {r["user_location"]: r["payload"] for r in query(spark, folder).collect()}
        for i, level in enumerate(coordinates.LEVELS):
            for number, row in latest.items():
                # Commas before a space belong to a name.
                pieces = (payloads[row["user_location"]] or "").replace(", ", "\0").split(",")
                piece = pieces[i].replace("\0", ", ") if i < len(pieces) else ""
                counts[resolver, level].update(messages=1, compared=piece != "", agreed=piece != "" and piece == truth[number][level])
    found = coordinates.location_accuracy_by_level(spark, folder).collect()
    assert len(found) == 8
    for r in found:
        own = counts[r["resolver"], r["level"]]
        assert (r["messages"], r["compared"], r["agreed"]) == (own["messages"], own["compared"], own["agreed"])
        assert r["accuracy"] == (own["agreed"] / own["compared"] if own["compared"] else None)

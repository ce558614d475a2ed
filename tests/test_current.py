"""The merged current table: any period order, repeated merges, deletion of unresolved versions."""

import datetime as dt
import os

from fixture_tables import gazetteer
from geoweave.operators.gazetteer import fold_keys
from geoweave.plans import current
from geoweave.plans.reports import current_mapped
from geoweave.sources.csv_io import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def _msg(mid, location, period, day):
    return (mid, 7, dt.datetime(2021, 1, 1, tzinfo=UTC), period, "en", None, "made-up text", location, dt.datetime(2021, 1, day, tzinfo=UTC))


ROWS = [
    _msg(1, "Goa,IN", "2021_01", 2),
    _msg(1, "Nowhere", "2021_02", 5),  # newer version is unresolved: message 1 leaves the mapped table
    _msg(2, "Nowhere", "2021_01", 2),
    _msg(2, "INDIA", "2021_02", 6),  # newer version resolves
    _msg(3, "Texas, USA", "2021_01", 3),
    _msg(3, "Texas, USA", "2021_01", 3),  # an exact repeat
    _msg(4, "UK", "2021_02", 4),
]


def _mapped(spark, store):
    return sorted(tuple(r) for r in current.mapped_view(current.current_state(spark, store)).collect())


def test_merge_order_and_reruns_do_not_matter(spark, scratch):
    msgs = spark.createDataFrame(ROWS, MESSAGE_SCHEMA)
    prepared = fold_keys(gazetteer(spark))
    forward, backward = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for period in ("2021_01", "2021_02", "2021_02"):
        current.merge_period(spark, forward, msgs, period, prepared)
    for period in ("2021_02", "2021_01", "2021_01"):
        current.merge_period(spark, backward, msgs, period, prepared)
    expected = sorted(tuple(r) for r in current_mapped(msgs, prepared).collect())
    assert _mapped(spark, forward) == _mapped(spark, backward) == expected
    assert sorted(r[0] for r in expected) == [2, 3, 4]


def test_merging_again_after_a_dictionary_change_replaces_places(spark, scratch):
    msgs = spark.createDataFrame([_msg(i, "Goa,IN", "2021_01", 2) for i in range(50)], MESSAGE_SCHEMA)
    prepared = fold_keys(gazetteer(spark))
    store = os.path.join(scratch, "changed")
    current.merge_period(spark, store, msgs, "2021_01", prepared)
    assert len(_mapped(spark, store)) == 50
    current.merge_period(spark, store, msgs, "2021_01", prepared.where("name not like '%goa%' and name <> 'in'"))
    assert _mapped(spark, store) == []


def test_a_month_rewrites_only_the_buckets_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(current, "BUCKET_ROWS", 10)
    prepared, store = fold_keys(gazetteer(spark)), os.path.join(scratch, "buckets")
    first = [_msg(i, "Goa,IN", "2021_01", 2) for i in range(100)]
    second = [_msg(i, "UK", "2021_02", 5) for i in (3, 4, 200, 201)]
    written, seen = [], set()
    for rows in (first, second):
        current.merge_rows(spark, store, spark.createDataFrame(rows, MESSAGE_SCHEMA), prepared)
        (folder,) = set(os.listdir(f"{store}/data")) - seen
        seen.add(folder)
        written.append({b for b in os.listdir(f"{store}/data/{folder}") if b.startswith("bucket=")})
    assert len(written[0]) > 10 and len(written[1]) == 2 and len(written[0] & written[1]) == 1
    mapped = {r[0]: r[-1] for r in _mapped(spark, store)}
    assert mapped == {i: "India" for i in range(100)} | dict.fromkeys((3, 4, 200, 201), "United Kingdom")
    assert current.merge_rows(spark, store, spark.createDataFrame([], MESSAGE_SCHEMA), prepared) == 2


def test_months_with_ids_all_over_the_range_write_few_rows_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(current, "BUCKET_ROWS", 100)
    prepared, store = fold_keys(gazetteer(spark)), os.path.join(scratch, "spread")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for month in range(8):
            rows = [_msg(i * 8 + month, "Goa,IN", "2021_01", 2) for i in range(60)] + [_msg(0, "UK", "2021_01", 3 + month)]
            current.merge_rows(spark, store, spark.createDataFrame(rows, MESSAGE_SCHEMA), prepared)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/data")
    assert written.count() < 2.5 * 8 * 61
    assert max(len([f for f in files if f.endswith(".parquet")]) for _, _, files in os.walk(f"{store}/data")) > 1
    mapped = {r[0]: r[-1] for r in _mapped(spark, store)}
    assert mapped == {i: "India" for i in range(480)} | {0: "United Kingdom"}

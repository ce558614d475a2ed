"""Streaming jobs over made-up arrivals: restarts resume, nothing is lost or repeated."""

import datetime as dt
import os

from fixture_tables import gazetteer
from geoweave.operators.attach import geotag
from geoweave.operators.gazetteer import fold_keys
from geoweave.sources.csv_io import MESSAGE_SCHEMA
from geoweave.streaming import geotag_stream as gs

UTC = dt.timezone.utc
COLS = [f.name for f in MESSAGE_SCHEMA.fields]


def _msg(mid, location, ingested_day, created_day=1):
    return (mid, 100 + mid % 3, dt.datetime(2021, 1, created_day, tzinfo=UTC), "2021_01", "en", None, f"text {mid}", location,
            dt.datetime(2021, 2, ingested_day, tzinfo=UTC))


FIRST = [_msg(1, "Goa,IN", 1), _msg(2, "Nowhere", 1), _msg(3, "INDIA", 2), _msg(3, "Texas, USA", 3), _msg(1, "Goa,IN", 1)]
SECOND = [_msg(3, "UK", 5), _msg(4, "Paris, Texas", 6, created_day=2), _msg(5, None, 6)]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_geotag_stream_restarts_without_loss_or_repeats(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    prepared = fold_keys(gazetteer(spark))
    columns = COLS + ["state_abbreviation", "user_city", "user_admin2", "user_admin1", "user_country"]
    for chunk in (FIRST, SECOND):
        _land(spark, chunk, landing)
        gs.start_geotag(gs.read_arrivals(spark, landing, MESSAGE_SCHEMA), prepared, out, ckpt, columns).awaitTermination()
    gs.start_geotag(gs.read_arrivals(spark, landing, MESSAGE_SCHEMA), prepared, out, ckpt, columns).awaitTermination()
    batch = geotag(spark.createDataFrame(FIRST + SECOND, MESSAGE_SCHEMA), prepared).select(*columns)
    assert _sorted(spark.read.parquet(out).select(*columns)) == _sorted(batch)


def test_dedupe_stream_keeps_first_arrival(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for chunk in (FIRST, SECOND):
        _land(spark, chunk, landing)
        gs.start_dedupe(gs.read_arrivals(spark, landing, MESSAGE_SCHEMA), out, ckpt).awaitTermination()
    got = {r["message_id"]: r["user_location"] for r in gs.read_deduped(spark, out).collect()}
    assert got == {1: "Goa,IN", 2: "Nowhere", 3: "INDIA", 4: "Paris, Texas", 5: None}
    assert gs.read_deduped(spark, out).count() == 5


def test_daily_counts_stream_updates_late_days(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    prepared = fold_keys(gazetteer(spark))
    for chunk in (FIRST, SECOND):
        _land(spark, chunk, landing)
        gs.start_daily_counts(gs.read_arrivals(spark, landing, MESSAGE_SCHEMA), prepared, out, ckpt).awaitTermination()
    got = {(r["day"], r["user_country"]): r["messages"] for r in spark.read.parquet(out).collect()}
    day1, day2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    # Rows of both chunks count (this job counts what it is given, repeats included).
    assert got == {(day1, "India"): 3, (day1, "United States"): 1, (day1, "United Kingdom"): 1, (day2, "United States"): 1}

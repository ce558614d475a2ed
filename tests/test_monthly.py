"""Monthly runs from files, reruns, and streams over old files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from geoweave.plans import dictionaries, inputs, monthly
from geoweave.sources import csv_io
from geoweave.streaming import geotag_stream


def test_launched_month_from_files_equals_the_month_from_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    month = inputs.messages(spark, folder).where("period = '2021_03'")
    csv_io._writer(month.select(*[f.name for f in csv_io.MESSAGE_SCHEMA.fields]), True).csv(f"{scratch}/month")
    dictionaries.prepare_gazetteer(spark, folder, f"{scratch}/prepared")
    monthly.run_month(spark, f"{scratch}/month", f"{scratch}/mapped", f"{scratch}/prepared")
    got = csv_io.read_mapped(spark, f"{scratch}/mapped")
    expected = monthly.geotag_month_hierarchical(spark, folder, "2021_03")
    assert got.count() > 0
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_rerun_replaces_a_month_that_no_longer_resolves(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    msgs, tiers = inputs.messages(spark, folder), inputs.prepared_tiers(spark, folder)
    monthly.map_periods(msgs, None, scratch, "2021_01", "2021_03", tiers=tiers)
    before = {r["period"]: r["count"] for r in monthly.read_periods(spark, scratch).groupBy("period").count().collect()}
    nowhere = msgs.withColumn("user_location", F.when(F.col("period") != "2021_02", F.col("user_location")).otherwise("-"))
    monthly.map_periods(nowhere, None, scratch, "2021_02", "2021_03", tiers=tiers)
    after = {r["period"]: r["count"] for r in monthly.read_periods(spark, scratch).groupBy("period").count().collect()}
    assert after == {period: n for period, n in before.items() if period != "2021_02"}


def test_range_without_messages_is_empty(spark, data_root):
    assert monthly.geotag_periods(spark, f"{data_root}/sf0.001", "1999_01", "1999_12").isEmpty()


def test_stream_reads_files_older_than_the_newest(spark, scratch):
    schema = "message_id long, ingested_at timestamp"
    when = dt.datetime(2021, 1, 1)
    landing, out, state = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/state"

    def run():
        stream = geotag_stream.read_arrivals(spark, landing, spark.createDataFrame([], schema).schema)
        geotag_stream.start_dedupe(stream, out, state).awaitTermination()

    spark.createDataFrame([(0, when)], schema).coalesce(1).write.parquet(landing)
    run()
    known = set(os.listdir(landing))
    spark.createDataFrame([(1, when)], schema).coalesce(1).write.mode("append").parquet(landing)
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for name in set(os.listdir(landing)) - known:
        os.utime(f"{landing}/{name}", (month_ago, month_ago))
    run()
    assert sorted(r["message_id"] for r in geotag_stream.read_deduped(spark, out).collect()) == [0, 1]


def test_deduplication_starts_again_after_a_stop_in_its_first_batch(spark, scratch):
    schema = "message_id long, ingested_at timestamp"
    spark.createDataFrame([(1, dt.datetime(2021, 1, 1))], schema).write.parquet(f"{scratch}/landing")
    os.makedirs(f"{scratch}/out/batch=0/_temporary")
    stream = geotag_stream.read_arrivals(spark, f"{scratch}/landing", spark.createDataFrame([], schema).schema)
    geotag_stream.start_dedupe(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert geotag_stream.read_deduped(spark, f"{scratch}/out").count() == 1

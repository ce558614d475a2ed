"""Monthly mapping jobs: resolve one month, a range of months, or what is still pending.

The message table carries its export month in ``period``. A month is a
filter on that column, pushed into the Parquet scan; a range of months is one
job whose output is partitioned by ``period`` and overwritten per partition,
so rerunning a month replaces exactly that month.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators.attach import geotag
from geoweave.operators.gazetteer import PLACE_DICTIONARIES, filter_gazetteer, tier_table
from geoweave.operators.sizing import keep
from geoweave.plans import inputs
from geoweave.plans.exports import parse_lines
from geoweave.session import path_exists, scratch_path
from geoweave.sources.tables import read_table
from geoweave.sources.csv_io import (
    MAPPED_SCHEMA,
    MESSAGE_SCHEMA,
    export_periods,
    read_alias_file,
    read_exported,
    read_gazetteer,
    read_mapped,
    read_messages,
    write_gazetteer,
    write_mapped,
)
from geoweave.sources.exports import period_of

DEFAULT_PERIOD = "2020_12"
FIRST_PERIOD = "2020_12"
LAST_PERIOD = "2022_11"
MAPPED_COLUMNS = [f.name for f in MAPPED_SCHEMA.fields]


def month_rows(spark: SparkSession, folder: str, period: str) -> DataFrame:
    return inputs.messages(spark, folder).where(F.col("period") == period)


def _mapped(df: DataFrame) -> DataFrame:
    return df.select(*MAPPED_COLUMNS)


# --- one month -----------------------------------------------------------------------------------


def _append_and_read(spark: SparkSession, mapped: DataFrame, output: str | None) -> DataFrame:
    """Append the month's mapped rows as headerless CSV, then read what was written.

    ``output`` defaults to a fresh folder under the session's checkpoint folder.
    """
    out = output or scratch_path(spark, "month")
    write_mapped(mapped, out)
    return read_mapped(spark, out)


def geotag_month_hierarchical(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """One month resolved by comma hierarchy on the prepared dictionaries, unresolved rows dropped."""
    month = month_rows(spark, folder, period)
    mapped = _mapped(geotag(month, None, "hierarchical", tiers=inputs.prepared_tiers(spark, folder)))
    return _append_and_read(spark, mapped, output)


def geotag_month_spans(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """One month resolved by word spans on the allow-listed (unfolded) dictionaries, aliases last."""
    gaz = filter_gazetteer(inputs.gazetteer(spark, folder), inputs.terms(spark, folder))
    mapped = _mapped(geotag(month_rows(spark, folder, period), gaz, "spans", inputs.aliases(spark, folder)))
    return _append_and_read(spark, mapped, output)


def geotag_month_spans_no_alias(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """One month resolved by word spans on the eleven raw dictionaries only."""
    mapped = _mapped(geotag(month_rows(spark, folder, period), inputs.gazetteer(spark, folder), "spans_no_alias"))
    return _append_and_read(spark, mapped, output)


def geotag_month_alias_chain(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD, output: str | None = None) -> DataFrame:
    """One month resolved by word spans with the alias-to-city chain as last resort."""
    mapped = _mapped(
        geotag(month_rows(spark, folder, period), inputs.gazetteer(spark, folder), "alias_chain", inputs.aliases(spark, folder))
    )
    return _append_and_read(spark, mapped, output)


def run_month(
    spark: SparkSession,
    messages_path: str | Sequence[str],
    output: str,
    dictionaries: str,
    method: str = "hierarchical",
    aliases_path: str | None = None,
    schema: T.StructType = MESSAGE_SCHEMA,
) -> None:
    """The monthly job as launched: CSV month in, mapped CSV appended out.

    ``dictionaries`` is a folder written by ``write_gazetteer`` (prepared
    dictionaries for ``hierarchical``). Any failure propagates, so the run
    fails instead of reporting success.
    """
    msgs = read_messages(spark, messages_path, schema)
    gaz = read_gazetteer(spark, dictionaries).where(F.col("dictionary").isin(list(PLACE_DICTIONARIES)))
    aliases = read_alias_file(spark, aliases_path) if aliases_path is not None else None
    write_mapped(geotag(msgs, gaz, method, aliases), output)


# --- a range of months in one job ----------------------------------------------------------------


def map_periods(
    msgs: DataFrame,
    prepared: DataFrame | None,
    output: str,
    first: str = FIRST_PERIOD,
    last: str = LAST_PERIOD,
    tiers: DataFrame | None = None,
) -> None:
    """Map every month in ``[first, last]`` in one job into Parquet partitioned by ``period``.

    A rerun replaces every month in the range, also one that now resolves
    nothing, and leaves the other months as they were. A failure in any month fails
    the job and commits nothing. ``tiers`` may replace ``prepared`` with a
    ready tier table.
    """
    months = msgs.where(F.col("period").between(first, last))
    mapped = _mapped(geotag(months, prepared, "hierarchical", tiers=tiers))
    spark, before = msgs.sparkSession, None
    if path_exists(spark, output):
        before = _stored_files(spark, output, first, last)
    (
        mapped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(output)
    )
    if before:
        # Months whose old files are still there got no new rows.
        stale = {period for path, period in _stored_files(spark, output, first, last).items() if path in before}
        rows = T.StructType([f for f in MAPPED_SCHEMA.fields if f.name != "period"])
        for period in sorted(stale):
            spark.createDataFrame([], rows).write.mode("overwrite").parquet(f"{output.rstrip('/')}/period={period}")


def _stored_files(spark: SparkSession, output: str, first: str, last: str) -> dict[str, str]:
    """Files with rows in the months of a range, with their month."""
    stored = spark.read.schema(MAPPED_SCHEMA).parquet(output).where(F.col("period").between(first, last))
    return dict(stored.select("_metadata.file_path", "period").distinct().collect())


def read_periods(spark: SparkSession, output: str) -> DataFrame:
    """The stored months; none is an empty table."""
    return spark.read.schema(MAPPED_SCHEMA).parquet(output).select(*MAPPED_COLUMNS)


def geotag_periods(
    spark: SparkSession, folder: str, first: str = FIRST_PERIOD, last: str = LAST_PERIOD, output: str | None = None
) -> DataFrame:
    """All months in the range mapped in one job, stored per period and read back."""
    out = output or scratch_path(spark, "mapped")
    map_periods(inputs.messages(spark, folder), None, out, first, last, tiers=inputs.prepared_tiers(spark, folder))
    return read_periods(spark, out)


def export_mapped_periods(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mapped months shipped as exactly one CSV file per period, read back from those files."""
    mapped = geotag_periods(spark, folder)
    out = output or scratch_path(spark, "export")
    export_periods(mapped, out, (FIRST_PERIOD, LAST_PERIOD))
    return read_exported(spark, out)


EXPORT_FILE = "mapped_msgs_"
_EXPORT_FIELDS = ("message_id", "user_id", "created_at", "lang", "message", "user_location", "period")
EXPORT_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name in _EXPORT_FIELDS and f.name != "period"]
    + [T.StructField("period", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + MAPPED_SCHEMA.fields[len(MESSAGE_SCHEMA.fields) :]
)


def map_lines(lines: DataFrame, dictionaries: str, output: str, quarantine: str, first: str = FIRST_PERIOD, last: str = LAST_PERIOD) -> None:
    """The whole run over raw export files: parse, resolve, drop unresolved rows, write one file per month.

    ``lines`` are those of the export files, ``dictionaries`` is a folder of prepared
    dictionaries. Each month from ``first`` to ``last`` becomes one headerless file
    ``mapped_msgs_YYYY_MM.csv`` in ``output``. The months' files take their places
    only after all are written, so a failure in any month replaces none of them.
    """
    chosen = lines.where(period_of(F.col("file_name")).between(first, last))
    rows = parse_lines(chosen, quarantine)
    prepared = read_gazetteer(lines.sparkSession, dictionaries, PLACE_DICTIONARIES)
    mapped = geotag(rows, prepared, "hierarchical").select(*[f.name for f in EXPORT_SCHEMA.fields])
    export_periods(mapped, output, (first, last), EXPORT_FILE)


def map_export_files(
    spark: SparkSession, folder: str, first: str = FIRST_PERIOD, last: str = LAST_PERIOD, output: str | None = None
) -> DataFrame:
    """Raw monthly export files mapped to places, one file per month, read back from these files.

    The dictionaries are prepared and stored first, as the run loads them from files.
    """
    work = scratch_path(spark, "export-run")
    out = output or f"{work}/mapped"
    write_gazetteer(inputs.prepared(spark, folder), f"{work}/dictionaries")
    map_lines(read_table(spark, folder, "export_lines"), f"{work}/dictionaries", out, f"{work}/quarantine", first, last)
    return read_exported(spark, out, EXPORT_SCHEMA)


# --- restart after a stop ------------------------------------------------------------------------

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("period", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)


def pending_periods(msgs: DataFrame, runs: DataFrame) -> DataFrame:
    """Message periods whose latest run (greatest ``run_id``) did not succeed."""
    latest = runs.groupBy("period").agg(F.max_by("status", "run_id").alias("_gw_status"))
    done = latest.where(F.col("_gw_status") == "succeeded").select("period")
    return msgs.select("period").distinct().join(done, "period", "left_anti")


def resume_pending(
    spark: SparkSession,
    msgs: DataFrame,
    prepared: DataFrame | None,
    runs_log: str,
    output: str,
    method: str = "hierarchical",
    tiers: DataFrame | None = None,
) -> list[str]:
    """Map each pending period into ``output`` and append one run record per period to ``runs_log``.

    Periods are committed one at a time, so a stop part-way leaves every
    finished period recorded as done and a restart picks up the rest. The
    tier table (from ``prepared``, or ``tiers`` as given) is built once and
    reused by every month. Returns the periods mapped.
    """
    tiers = keep(tiers if tiers is not None else tier_table(prepared))
    runs = spark.read.schema(RUN_SCHEMA).parquet(runs_log)
    # Bounded: one row per month still to map.
    todo = sorted(r["period"] for r in pending_periods(msgs, runs).collect())
    for period in todo:
        run_id = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
        started = dt.datetime.now(dt.timezone.utc)
        status = "failed"
        try:
            map_periods(msgs.where(F.col("period") == period), None, output, period, period, tiers=tiers)
            status = "succeeded"
        finally:
            record = spark.createDataFrame(
                [(run_id, period, method, started, dt.datetime.now(dt.timezone.utc), status)], RUN_SCHEMA
            )
            record.write.mode("append").parquet(runs_log)
            runs = spark.read.schema(RUN_SCHEMA).parquet(runs_log)
    return todo


def resume_pending_periods(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Map only the months whose latest run did not succeed, logging a run per month."""
    root = output or scratch_path(spark, "resume")
    runs_log, mapped = f"{root}/runs", f"{root}/mapped"
    read_table(spark, folder, "mapping_runs").select(*[f.name for f in RUN_SCHEMA.fields]).write.mode("overwrite").parquet(runs_log)
    msgs = inputs.messages(spark, folder)
    done = resume_pending(spark, msgs, None, runs_log, mapped, tiers=inputs.prepared_tiers(spark, folder))
    if not done:
        return spark.createDataFrame([], MAPPED_SCHEMA)
    return read_periods(spark, mapped)


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``python -m geoweave.plans.monthly MESSAGES OUTPUT --dictionaries DIR``."""
    parser = argparse.ArgumentParser(description="Map one month of messages to places and append the result as CSV.")
    parser.add_argument("messages", help="CSV file or folder of the month's messages, with a header")
    parser.add_argument("output", help="folder to append mapped rows to")
    parser.add_argument("--dictionaries", required=True, help="folder of dictionaries written by write_gazetteer")
    parser.add_argument("--method", default="hierarchical", choices=["hierarchical", "spans", "spans_no_alias", "alias_chain"])
    parser.add_argument("--aliases", default=None, help="alias CSV for the span methods")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("geoweave-month").getOrCreate()
    run_month(spark, args.messages, args.output, args.dictionaries, args.method, args.aliases)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Inputs shared by the jobs: messages, raw and prepared dictionaries, aliases, allow-list.

Every job reads its tables from one folder given as an argument. Derived
inputs (prepared dictionaries, current message versions) are declared here
once so that every report builds on the same definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.operators.gazetteer import allowlist_terms, prepare_gazetteer, prepared_tier_table
from geoweave.sources.tables import read_table

MESSAGE_COLUMNS = (
    "message_id",
    "user_id",
    "created_at",
    "period",
    "lang",
    "client",
    "message",
    "user_location",
    "ingested_at",
)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "msgs")


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gazetteer")


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_aliases")


def terms(spark: SparkSession, folder: str) -> DataFrame:
    return allowlist_terms(read_table(spark, folder, "country_filter"))


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dictionaries cut to the allow-list, alias lists left out, keys folded."""
    return prepare_gazetteer(gazetteer(spark, folder), terms(spark, folder))


def prepared_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The hierarchical tier table of the prepared dictionaries, built in one aggregation."""
    return prepared_tier_table(gazetteer(spark, folder), terms(spark, folder))


def latest_versions(msgs: DataFrame, *ties: str) -> DataFrame:
    """One row per ``message_id``: the row with the greatest ``ingested_at``, then the least ``ties``.

    Rows equal in ``message_id`` and ``ingested_at`` are copies, so the
    winner is unique up to copies. Spark plans the rank-1 filter with a
    partial per-key limit before the shuffle, so older versions are dropped
    map-side and only one row per key and task is shuffled.
    """
    newest = Window.partitionBy("message_id").orderBy(F.col("ingested_at").desc(), *ties)
    return msgs.withColumn("_gw_rank", F.row_number().over(newest)).where(F.col("_gw_rank") == 1).drop("_gw_rank")

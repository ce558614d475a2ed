"""Load the stored tables a job works on.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller. Scans are declared lazily, so Catalyst prunes columns
and pushes filters (for example on ``period``) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

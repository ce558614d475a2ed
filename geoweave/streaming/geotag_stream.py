"""Structured Streaming versions of the mapping job.

Messages arrive as new files in a landing folder; each streaming query keeps
its progress (and any state) in a checkpoint folder, so a restart resumes
where it stopped without losing or repeating rows.

* ``start_geotag`` maps each arriving row as the monthly job does: a
  stream-static left join against the broadcast tier table, unresolved rows
  dropped, appended to a Parquet table partitioned by ``period``. The file
  sink's commit log makes the append exactly-once.
* ``start_dedupe`` keeps the first arrival of every ``message_id``. Inside a
  micro-batch the earliest ``ingested_at`` wins; across batches ids already
  emitted are removed with an anti join against the ids written so far.
  Each batch writes into folders named by its batch id with overwrite, so a
  replayed batch replaces its own earlier attempt.
* ``start_daily_counts`` keeps running counts per UTC posting day and country
  in the state store (no watermark: late rows still update their day), and
  writes the full table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geoweave.functions.time import utc_date
from geoweave.operators.attach import geotag
from geoweave.operators.sizing import broadcast_if_small
from geoweave.session import path_exists


def read_arrivals(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``landing``, oldest first, however old they are."""
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start_geotag(stream: DataFrame, prepared: DataFrame, output: str, checkpoint: str, columns: list[str]) -> StreamingQuery:
    """Append resolved rows of the stream to ``output``, partitioned by period."""
    mapped = geotag(stream, prepared, "hierarchical").select(*columns)
    return (
        mapped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("period")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def _first_per_id(batch: DataFrame) -> DataFrame:
    """The earliest-``ingested_at`` row of each ``message_id`` in a micro-batch."""
    earliest = Window.partitionBy("message_id").orderBy(F.col("ingested_at").asc())
    return batch.withColumn("_gw_rank", F.row_number().over(earliest)).where(F.col("_gw_rank") == 1).drop("_gw_rank")


def start_dedupe(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Emit each ``message_id`` once, its earliest arrival, into ``output/batch=<id>``."""
    columns = stream.columns

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, f"{output}/batch={batch_id}/_SUCCESS"):
            return  # a replayed batch: readers of the output may have seen its files already
        firsts = _first_per_id(batch)
        fresh = firsts
        if path_exists(spark, output):
            seen = spark.read.schema("message_id long, batch int").parquet(output).where(F.col("batch") < batch_id).select("message_id")
            fresh = firsts.join(broadcast_if_small(seen), "message_id", "left_anti")
        fresh.select(*columns).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch")


def start_daily_counts(stream: DataFrame, prepared: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Running message counts per UTC posting day and country, rewritten after every batch."""
    mapped = geotag(stream, prepared, "hierarchical")
    counts = mapped.groupBy(utc_date("created_at").alias("day"), "user_country").agg(F.count(F.lit(1)).alias("messages"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

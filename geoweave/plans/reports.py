"""Reports over mapped messages and over the raw message exports.

Counts per place are taken over the *current* mapped table: one row per
``message_id``, its latest exported version, resolved on the prepared
dictionaries. Distinct-author counts group by (key, author) first, so the
hot automated account collapses in the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions.time import month_index, utc_date, utc_month
from geoweave.operators.attach import PAYLOAD, attach_match, geotag
from geoweave.operators.sizing import broadcast_if_small, materialize
from geoweave.operators.topk import top_k_per_group
from geoweave.plans import current, inputs, resolution
from geoweave.plans.monthly import MAPPED_COLUMNS
from geoweave.session import scratch_path
from geoweave.sources.csv_io import MAPPED_SCHEMA


def current_mapped(msgs: DataFrame, prepared: DataFrame | None, tiers: DataFrame | None = None) -> DataFrame:
    """Latest version of each message, kept only when it resolves, with the five place columns."""
    return geotag(inputs.latest_versions(msgs), prepared, "hierarchical", tiers=tiers).select(*MAPPED_COLUMNS)


def upsert_mapped_messages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The mapped table keyed by message, each export month merged in turn; a later version replaces an earlier one."""
    target = store or scratch_path(spark, "current")
    resolved = attach_match(inputs.messages(spark, folder), None, "hierarchical", tiers=inputs.prepared_tiers(spark, folder))
    # Dealt by month once, so that each merge reads its own month instead of the whole table.
    months = scratch_path(spark, "months")
    resolved.write.partitionBy("period").parquet(months)
    resolved = spark.read.schema(resolved.schema).parquet(months)
    for period in sorted(r["period"] for r in resolved.select("period").distinct().collect()):
        current.merge_resolved(spark, target, resolved.where(F.col("period") == period))
    state = current.current_state(spark, target)
    return spark.createDataFrame([], MAPPED_SCHEMA) if state is None else current.mapped_view(state).select(*MAPPED_COLUMNS)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """Current mapped messages as one plan (same rows as the merged store), for the reports."""
    return current_mapped(inputs.messages(spark, folder), None, inputs.prepared_tiers(spark, folder))


def country_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped messages and distinct authors per posting month and country."""
    cur = _current(spark, folder).withColumn("month", utc_month("created_at"))
    return cur.groupBy("month", "user_country").agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users"))


def state_counts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped messages and distinct authors per posting month, country and state."""
    cur = _current(spark, folder).withColumn("month", utc_month("created_at"))
    return cur.groupBy("month", "user_country", "user_admin1").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )


def distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors and mapped messages per country over all months."""
    return _current(spark, folder).groupBy("user_country").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("messages")
    )


def approx_distinct_users_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per country, exact message counts."""
    return approx_distinct_users(_current(spark, folder), "user_country")


def approx_distinct_users(df: DataFrame, key: str, lg_k: int = 14) -> DataFrame:
    """Per ``key``: rows and an HLL estimate of distinct ``user_id``.

    The DataSketches HLL sketch keeps an exact list of hashed ids while a
    group is small, so small counts come out exact; large ones have a relative
    standard error of about ``1.04 / sqrt(2 ** lg_k)`` (0.8% at 14). Sketches
    are merged across tasks, so memory per group is bounded (``2 ** lg_k``
    bytes) whatever the group's size.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("messages"), estimate.alias("users_estimate"))


def daily_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped messages per UTC posting day and country."""
    cur = _current(spark, folder).withColumn("day", utc_date("created_at"))
    return cur.groupBy("day", "user_country").agg(F.count(F.lit(1)).alias("messages"))


def top_cities_by_country(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` cities with most mapped messages in each country."""
    cur = _current(spark, folder).where(
        F.col("user_city").isNotNull() & (F.col("user_city") != "") & F.col("user_country").isNotNull()
    )
    counts = cur.groupBy("user_country", "user_city").agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("user_city").asc()]
    ranked = top_k_per_group(counts, ["user_country"], order, top, salt_cols=["user_city"])
    return ranked.select("user_country", "rank", "user_city", "messages")


def user_home_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's most frequent mapped place; ties to the most recent, then the smallest payload."""
    return home_locations(_current(spark, folder))


def home_locations(cur: DataFrame) -> DataFrame:
    """Per ``user_id`` of mapped rows: the most frequent payload, its count and the author's total."""
    per_place = cur.groupBy("user_id", PAYLOAD).agg(F.count(F.lit(1)).alias("_gw_n"), F.max("created_at").alias("_gw_latest"))
    # A window partition holds one author's distinct places, not their messages.
    order = Window.partitionBy("user_id").orderBy(F.col("_gw_n").desc(), F.col("_gw_latest").desc(), F.col(PAYLOAD).asc())
    ranked = per_place.withColumn("_gw_rank", F.row_number().over(order)).withColumn(
        "messages", F.sum("_gw_n").over(Window.partitionBy("user_id")).cast("bigint")
    )
    return ranked.where(F.col("_gw_rank") == 1).select(
        "user_id", F.col(PAYLOAD).alias("home"), F.col("_gw_n").alias("home_messages"), "messages"
    )


def users_changing_country(spark: SparkSession, folder: str) -> DataFrame:
    """Authors whose mapped country changes between consecutive messages, with how often.

    An author's messages are ordered by posting time, then id; a change is a
    message whose country differs from the previous one's (null counts as a
    value). Ordering runs within (author, hour) blocks, so even an account
    posting a third of all rows is spread over many tasks; each block reports
    its first and last country and its inner changes, and one more pass over
    the blocks of each author (at most one per hour) adds the changes at block
    boundaries.
    """
    return country_changes(_current(spark, folder))


def country_changes(cur: DataFrame) -> DataFrame:
    """Per author with at least one change: country changes and distinct non-null countries."""
    cur = cur.select("user_id", "message_id", "created_at", "user_country")
    block = F.floor(F.unix_micros("created_at") / 3_600_000_000).alias("_gw_block")
    inner = Window.partitionBy("user_id", "_gw_block").orderBy("created_at", "message_id")
    prev = F.lag("user_country").over(inner)
    changed = (F.row_number().over(inner) > 1) & ~F.col("user_country").eqNullSafe(prev)
    blocks = (
        cur.withColumn("_gw_block", block)
        .withColumn("_gw_changed", changed.cast("int"))
        .groupBy("user_id", "_gw_block")
        .agg(
            F.sum("_gw_changed").alias("_gw_inner"),
            F.min_by("user_country", F.struct("created_at", "message_id")).alias("_gw_first"),
            F.max_by("user_country", F.struct("created_at", "message_id")).alias("_gw_last"),
            F.collect_set("user_country").alias("_gw_countries"),
        )
    )
    across = Window.partitionBy("user_id").orderBy("_gw_block")
    boundary = (F.row_number().over(across) > 1) & ~F.col("_gw_first").eqNullSafe(F.lag("_gw_last").over(across))
    per_user = blocks.withColumn("_gw_boundary", boundary.cast("int")).groupBy("user_id").agg(
        (F.sum("_gw_inner") + F.sum("_gw_boundary")).cast("bigint").alias("changes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_gw_countries")))).cast("bigint").alias("countries"),
    )
    return per_user.where(F.col("changes") > 0)


def resolution_rate_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Per export month: rows, rows the launched job resolves, and the rate."""
    attached = attach_match(inputs.messages(spark, folder), None, "hierarchical", tiers=inputs.prepared_tiers(spark, folder))
    return (
        attached.groupBy("period")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(PAYLOAD).alias("resolved"))
        .withColumn("rate", F.col("resolved") / F.col("rows"))
    )


def resolution_by_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export month: message rows answered by each tier and dictionary of the launched job.

    Unresolved rows form the group with null tier and dictionary; a row whose
    answering entry has a null payload counts under that entry.
    """
    from geoweave.operators.hierarchical import attach_answer

    answered = attach_answer(inputs.messages(spark, folder), inputs.prepared_tiers(spark, folder))
    return answered.groupBy(
        "period", F.col("answer.tier").alias("tier"), F.col("answer.dictionary").alias("dictionary")
    ).agg(F.count(F.lit(1)).alias("rows"))


def backfill_user_location(spark: SparkSession, folder: str) -> DataFrame:
    """Latest message versions with their own payload, else their author's home place."""
    msgs = inputs.messages(spark, folder)
    prepared = inputs.prepared(spark, folder)
    latest = attach_match(inputs.latest_versions(msgs), prepared, "hierarchical").select("message_id", "user_id", PAYLOAD)
    # One row per author: broadcast after a size check, so the hot author's messages are not shuffled.
    homes = broadcast_if_small(materialize(user_home_location(spark, folder).select("user_id", "home")))
    joined = latest.join(homes, "user_id", "left")
    return joined.select(
        "message_id",
        "user_id",
        F.coalesce(PAYLOAD, "home").alias("payload"),
        F.when(F.col(PAYLOAD).isNotNull(), F.lit("own")).when(F.col("home").isNotNull(), F.lit("user")).alias("source"),
    ).where(F.col("payload").isNotNull() | F.col("source").isNotNull())


# --- raw export hygiene --------------------------------------------------------------------------


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rows exported in another month than the one they were posted in, with the gap in months."""
    msgs = inputs.messages(spark, folder).withColumn("_gw_month", utc_month("created_at"))
    return msgs.where(F.col("period") != F.col("_gw_month")).select(
        "message_id",
        "user_id",
        "created_at",
        "period",
        "ingested_at",
        (month_index("period") - month_index("_gw_month")).cast("int").alias("months_late"),
    )


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per export month: rows, distinct rows, exact repeats and distinct message ids."""
    msgs = inputs.messages(spark, folder)
    per_row = msgs.groupBy(*msgs.columns).agg(F.count(F.lit(1)).alias("_gw_copies"))
    per_period = per_row.groupBy("period").agg(
        F.sum("_gw_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    ids = msgs.groupBy("period").agg(F.count_distinct("message_id").alias("messages"))
    return per_period.join(ids, "period").select(
        "period", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"), "messages"
    )


def message_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Messages exported in more than one distinct version, and whether the location changed."""
    distinct_rows = inputs.messages(spark, folder).distinct()
    return (
        distinct_rows.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
            (F.count_distinct(F.struct("user_location")) > 1).alias("location_changed"),
        )
        .where(F.col("versions") >= 2)
    )


def allowlist_misplacements(spark: SparkSession, folder: str) -> DataFrame:
    """Locations that the allow-listed dictionaries put in another country than the full dictionaries do.

    There the better match was filtered out. Messages are summed per location
    and author first, so a frequent location is counted by many tasks.
    """
    by_author = _current(spark, folder).groupBy("user_location", "user_country", "user_id").agg(F.count(F.lit(1)).alias("n"))
    mapped = by_author.groupBy("user_location", "user_country").agg(F.sum("n").alias("messages"), F.count("user_id").alias("users"))
    full = resolution.resolve_hierarchical(spark, folder).select(
        F.col("user_location").alias("_gw_text"), F.get(F.split("payload", ","), 3).alias("full_country")
    )
    same_text = F.col("user_location").eqNullSafe(F.col("_gw_text"))
    differs = ~F.col("user_country").eqNullSafe(F.col("full_country"))
    return mapped.join(full, same_text).where(differs).select("user_location", "user_country", "full_country", "messages", "users")


def approx_top_locations(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Location texts holding at least ``min_share`` of located rows, with their share, in one pass.

    Every value with share at least ``min_share`` is kept and none below
    ``min_share - 0.001``.
    """
    from geoweave.operators.heavy_hitters import heavy_hitters

    located = inputs.messages(spark, folder).select("user_location").where(F.col("user_location").isNotNull())
    return heavy_hitters(located, "user_location", min_share, error=0.001).select("user_location", "share_estimate")


def write_mapped_roundtrip(
    spark: SparkSession, folder: str, period: str = "2020_12", output: str | None = None
) -> DataFrame:
    """One month's mapped rows appended as headerless CSV and read back unchanged."""
    from geoweave.plans.monthly import geotag_month_hierarchical

    return geotag_month_hierarchical(spark, folder, period, output or scratch_path(spark, "mapped-csv"))

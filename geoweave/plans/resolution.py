"""Resolver jobs: each distinct location, or each message, with its place payload.

Per-location results are computed over ``distinct`` location texts, so each
text is resolved once however often it occurs; the distinct step combines
repeats map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.functions.place import payload_pieces
from geoweave.operators import hierarchical, spans
from geoweave.operators.attach import PAYLOAD, attach_match
from geoweave.operators.gazetteer import fold_keys, span_lexicon, tier_table
from geoweave.plans import inputs
from geoweave.session import scratch_path
from geoweave.sources.csv_io import write_quarantine

LOC = "user_location"


def _distinct_locations(msgs: DataFrame) -> DataFrame:
    return msgs.select(LOC).distinct()


def hierarchical_by_location(locs: DataFrame, folded: DataFrame) -> DataFrame:
    """``(user_location, payload)`` for each row of a distinct-location table."""
    return hierarchical.resolve_texts(locs, LOC, tier_table(folded), "payload")


def spans_by_location(locs: DataFrame, lexicon: DataFrame) -> DataFrame:
    best = spans.resolved_texts(locs, LOC, lexicon, "payload")
    keyed = locs.withColumn(spans.TEXT, spans.location_text(F.col(LOC)))
    return keyed.join(best, spans.TEXT, "left").select(LOC, "payload")


def resolve_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct location resolved by comma hierarchy against the folded dictionaries."""
    return hierarchical_by_location(_distinct_locations(inputs.messages(spark, folder)), fold_keys(inputs.gazetteer(spark, folder)))


def lookup_exact_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null location looked up unchanged in the country dictionary alone."""
    locs = _distinct_locations(inputs.messages(spark, folder)).where(F.col(LOC).isNotNull())
    return hierarchical.lookup_exact(locs, LOC, inputs.gazetteer(spark, folder), "country_mapping")


def resolve_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct location resolved by word spans against the eleven raw dictionaries."""
    return spans_by_location(_distinct_locations(inputs.messages(spark, folder)), span_lexicon(inputs.gazetteer(spark, folder)))


def resolve_with_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Span resolution with the alias lists as the two last dictionaries."""
    lexicon = spans.lexicon_with_aliases(inputs.gazetteer(spark, folder), inputs.aliases(spark, folder))
    return spans_by_location(_distinct_locations(inputs.messages(spark, folder)), lexicon)


def resolve_alias_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Span resolution where an alias leads to its canonical city's full payload."""
    locs = _distinct_locations(inputs.messages(spark, folder))
    best = spans.resolved_texts_alias_chain(locs, LOC, inputs.gazetteer(spark, folder), inputs.aliases(spark, folder))
    keyed = locs.withColumn(spans.TEXT, spans.location_text(F.col(LOC)))
    return keyed.join(best, spans.TEXT, "left").select(LOC, "payload")


def resolver_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the hierarchical and span-with-aliases resolvers agree, per category."""
    msgs = inputs.messages(spark, folder)
    counts = msgs.groupBy(LOC).agg(F.count(F.lit(1)).alias("_gw_rows"))
    gaz = inputs.gazetteer(spark, folder)
    h = hierarchical_by_location(counts, fold_keys(gaz)).withColumnRenamed("payload", "_gw_h")
    s = spans_by_location(counts.select(LOC), spans.lexicon_with_aliases(gaz, inputs.aliases(spark, folder)))
    both = h.join(s.withColumnRenamed("payload", "_gw_s"), h[LOC].eqNullSafe(s[LOC]), "inner").drop(s[LOC])
    hc, sc = F.get(payload_pieces("_gw_h"), 3), F.get(payload_pieces("_gw_s"), 3)
    category = (
        F.when(F.col("_gw_h").isNull() & F.col("_gw_s").isNull(), "both_null")
        .when(F.col("_gw_s").isNull(), "only_hierarchical")
        .when(F.col("_gw_h").isNull(), "only_spans")
        .when(F.col("_gw_h") == F.col("_gw_s"), "same")
        .when(hc.isNotNull() & (hc == sc), "same_country")
        .otherwise("different")
    )
    return both.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("locations"), F.sum("_gw_rows").cast("bigint").alias("rows")
    )


def top_unresolved_locations(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The location texts most often left unresolved by the hierarchical resolver."""
    msgs = inputs.messages(spark, folder).where(F.col(LOC).isNotNull())
    counts = msgs.groupBy(LOC).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
    resolved = hierarchical_by_location(counts, fold_keys(inputs.gazetteer(spark, folder)))
    unresolved = resolved.where(F.col("payload").isNull())
    # Top-k per partition, then a merge of at most ``top`` rows per partition.
    head = unresolved.orderBy(F.col("rows").desc(), F.col(LOC).asc()).limit(top)
    order = Window.orderBy(F.col("rows").desc(), F.col(LOC).asc())
    return head.select(F.row_number().over(order).cast("int").alias("rank"), LOC, "rows", "users")


def attach_match_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its hierarchical payload (folded dictionaries), null where unresolved."""
    return attach_match(inputs.messages(spark, folder), fold_keys(inputs.gazetteer(spark, folder)), "hierarchical")


def attach_match_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its span-with-aliases payload, null where unresolved."""
    return attach_match(inputs.messages(spark, folder), inputs.gazetteer(spark, folder), "spans", inputs.aliases(spark, folder))


def unresolved_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Messages whose location the hierarchical resolver leaves unresolved, all columns unchanged.

    The rows are written to ``quarantine`` (by default a fresh folder under
    the checkpoint folder) and read back from there.
    """
    attached = attach_match(inputs.messages(spark, folder), fold_keys(inputs.gazetteer(spark, folder)), "hierarchical")
    rows = attached.where(F.col(PAYLOAD).isNull()).drop(PAYLOAD)
    out = quarantine or scratch_path(spark, "unresolved")
    write_quarantine(rows, out)
    return spark.read.parquet(out).select(*rows.columns)

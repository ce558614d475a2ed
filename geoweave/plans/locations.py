"""Location-text jobs: how each distinct location is normalised, split and probed.

These expose the intermediate forms the resolvers work on, one row per
distinct location text, so dictionary and alias work can be aimed at what
users actually type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.text import location_parts as parts_of
from geoweave.functions.text import location_text, recased_tokens as recased, suffix_key, token_spans as spans_of
from geoweave.functions.text import word_tokens as words_of
from geoweave.plans import inputs

LOC = "user_location"


def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.messages(spark, folder).select(LOC).distinct()


def location_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase comma parts the hierarchical resolver probes, with their count."""
    parts = _locations(spark, folder).withColumn("parts", parts_of(F.col(LOC)))
    return parts.select(LOC, "parts", F.size("parts").cast("int").alias("n_parts"))


def suffix_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The three probe keys: the last one, two and three parts joined by spaces."""
    parts = _locations(spark, folder).withColumn("_gw_parts", parts_of(F.col(LOC)))
    return parts.select(LOC, *[suffix_key(F.col("_gw_parts"), k).alias(f"key_{k}") for k in (1, 2, 3)])


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each location as written, punctuation removed (null read as ``None``)."""
    return _locations(spark, folder).select(LOC, words_of(location_text(F.col(LOC))).alias("tokens"))


def recased_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Second-pass tokens: lowercase, five country names given back their capitals."""
    return _locations(spark, folder).select(LOC, recased(location_text(F.col(LOC))).alias("tokens"))


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every contiguous run of words of each location in both passes, with its position."""
    text = location_text(F.col(LOC))
    locs = _locations(spark, folder).select(LOC, words_of(text).alias("_gw_t0"), recased(text).alias("_gw_t1"))
    per_pass = F.array(
        F.struct(F.lit(0).alias("pass"), spans_of(F.col("_gw_t0")).alias("spans")),
        F.struct(F.lit(1).alias("pass"), spans_of(F.col("_gw_t1")).alias("spans")),
    )
    return (
        locs.select(LOC, F.inline(per_pass))
        .select(LOC, "pass", F.inline("spans"))
        .select(LOC, F.col("pass").cast("int"), F.col("start").cast("int"), F.col("end").cast("int"), "span")
    )


def location_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct authors for every distinct location text, null being one value."""
    msgs = inputs.messages(spark, folder)
    return msgs.groupBy(LOC).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))

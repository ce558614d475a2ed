"""Suggestions for location texts that resolve to nothing: misspelt places and unknown names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.text import location_parts, strip_space, suffix_key
from geoweave.operators.attach import attach_match
from geoweave.operators.gazetteer import fold_keys, folded_tier_table
from geoweave.operators.sizing import broadcast_if_small, materialize
from geoweave.operators.spelling import one_mistake_apart
from geoweave.plans import inputs
from geoweave.plans.resolution import LOC, hierarchical_by_location


def suggest_spelling_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary keys one typing mistake away from the keys of locations that resolve to nothing."""
    gaz = inputs.gazetteer(spark, folder)
    counts = inputs.messages(spark, folder).where(F.col(LOC).isNotNull()).groupBy(LOC).agg(F.count("*").alias("rows"))
    unresolved = hierarchical_by_location(counts, fold_keys(gaz)).where("payload is null").select(LOC, "rows")
    parts = materialize(unresolved.withColumn("_gw_parts", location_parts(LOC)))
    keys = F.array(*[F.struct(F.lit(k).alias("tier"), suffix_key("_gw_parts", k).alias("_gw_key")) for k in (1, 2, 3)])
    probes = parts.select(LOC, "rows", F.inline(keys)).where("_gw_key is not null")
    names = folded_tier_table(gaz).where("payload is not null")
    # Many locations end in the same misspelt part, so each key is compared once.
    found = one_mistake_apart(probes.select("tier", "_gw_key").distinct(), "_gw_key", names, "name", ["tier"])
    return probes.join(broadcast_if_small(materialize(found)), ["tier", "_gw_key"]).select(
        LOC, "tier", "name", "dictionary", "payload", "rows"
    )


def vote_on_aliases(messages: DataFrame, payload: str) -> DataFrame:
    """What each unresolved location text probably means, by where its authors are otherwise.

    ``messages`` has one row per message with ``user_id``, ``user_location`` and the
    resolved ``payload`` or null. Each author first gets a home, the payload of most
    of their messages, and then has one vote for each text they use, however often
    they wrote. Ties go to the smaller payload.
    """
    # Counted per author and text first: one busy account then weighs no more than others.
    uses = materialize(messages.groupBy("user_id", LOC, F.col(payload).alias("payload")).agg(F.count("*").alias("n")))
    places = uses.where("payload is not null").groupBy("user_id", "payload").agg(F.sum("n").alias("n"))
    homes = places.groupBy("user_id").agg(F.min_by("payload", F.struct(-F.col("n"), "payload")).alias("home"))
    alias = strip_space(F.lower(LOC)).alias("alias")
    votes = uses.where(F.col("payload").isNull() & F.col(LOC).isNotNull()).select("user_id", alias).where("alias <> ''").distinct()
    counts = votes.join(homes, "user_id", "left").groupBy("alias", "home").agg(F.count("*").alias("n"))
    placed = F.col("home").isNotNull()
    best = F.min(F.when(placed, F.struct((-F.col("n")).alias("less"), "home")))
    totals = counts.groupBy("alias").agg(
        best.alias("best"), F.sum("n").alias("authors"), F.sum(F.when(placed, F.col("n"))).alias("placed_authors")
    )
    support = -F.col("best.less")
    return totals.where("best is not null").select(
        "alias",
        F.col("best.home").alias("mapped_data"),
        "authors",
        "placed_authors",
        support.alias("support"),
        (support / F.col("placed_authors")).alias("share"),
    )


def propose_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Meanings for unresolved location texts, from the places their authors name in other messages."""
    latest = inputs.latest_versions(inputs.messages(spark, folder).select("message_id", "ingested_at", "user_id", LOC))
    resolved = attach_match(latest, fold_keys(inputs.gazetteer(spark, folder)), "hierarchical", out_col="payload")
    return vote_on_aliases(resolved, "payload")

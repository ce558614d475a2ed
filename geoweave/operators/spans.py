"""Span resolver: find a dictionary key anywhere in the location text.

The text (null read as the word ``None``) is cut into word tokens twice: as
written (pass 0) and lowercased with a few country names recased (pass 1).
Every contiguous run of tokens is a span. Among spans equal to a key, the
winner has the lowest dictionary rank, then pass 0, then the rightmost end,
then the leftmost start: ``min_by(payload, struct(rank, pass, -end, start))``.

Plan shape: spans are generated once per distinct location (never per
message), capped at the longest key's word count (longer spans cannot match,
so the cap changes no result), inner-joined with a one-row-per-key lexicon and
reduced per location. Resolved locations are written as a checkpoint and
joined back to the messages, broadcast only when their row count is within
the session bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import location_text, recased_tokens, token_spans, two_pass_spans, word_tokens
from geoweave.operators.gazetteer import (
    ALIAS_DICTIONARIES,
    CITY_DICTIONARY,
    SPAN_RANKS,
    WORD,
    alias_dictionaries,
    span_lexicon,
)
from geoweave.operators.sizing import broadcast_if_small, keep, materialize

TEXT = "_gw_text"


def lexicon_with_aliases(gaz: DataFrame, aliases: DataFrame) -> DataFrame:
    """The eleven dictionaries plus the two alias dictionaries at ranks 12 and 13."""
    gaz4 = gaz.select("dictionary", "ord", "name", "mapped_data")
    return span_lexicon(gaz4.unionByName(alias_dictionaries(aliases)), tuple(SPAN_RANKS) + tuple(ALIAS_DICTIONARIES))


def span_candidates(texts: DataFrame, lexicon: DataFrame, both_passes: bool = True) -> DataFrame:
    """Spans of each text in ``TEXT`` that equal a lexicon key, with the key's columns.

    ``lexicon`` needs ``name`` and ``words``; its other columns are carried over.
    """
    lexicon = keep(lexicon)
    cap = lexicon.agg(F.max("words")).scalar()
    # Token arrays are columns of their own, so span lambdas read them instead of re-deriving them.
    tokens = texts.select(
        TEXT, word_tokens(F.col(TEXT)).alias("_gw_t0"), recased_tokens(F.col(TEXT)).alias("_gw_t1"), cap.alias("_gw_cap")
    )
    if both_passes:
        spans = two_pass_spans(F.col("_gw_t0"), F.col("_gw_t1"), F.col("_gw_cap"))
        exploded = tokens.select(TEXT, F.inline(spans))
    else:
        exploded = tokens.select(TEXT, F.inline(token_spans(F.col("_gw_t0"), F.col("_gw_cap")))).withColumn("pass", F.lit(0))
    side = broadcast_if_small(lexicon.drop("words"))
    return exploded.join(side, exploded["span"] == side["name"], "inner").drop("name")


def best_span(candidates: DataFrame, out_col: str = "payload") -> DataFrame:
    """Winner per text: lowest rank, pass 0 first, rightmost end, leftmost start."""
    order = F.struct(F.col("rank"), F.col("pass"), -F.col("end"), F.col("start"))
    return candidates.groupBy(TEXT).agg(F.min_by(F.col("payload"), order).alias(out_col))


def resolved_texts(df: DataFrame, col: str, lexicon: DataFrame, out_col: str = "payload") -> DataFrame:
    """One row per distinct location text of ``df`` that has a candidate: ``(TEXT, out_col)``."""
    texts = df.select(location_text(F.col(col)).alias(TEXT)).distinct()
    return best_span(span_candidates(texts, lexicon), out_col)


def join_back(df: DataFrame, col: str, resolved: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col`` to every row of ``df`` from a per-text result; all rows and columns kept.

    The per-text result is checkpointed so its size is known before choosing
    between a broadcast and a shuffle join.
    """
    side = broadcast_if_small(materialize(resolved))
    keyed = df.withColumn(TEXT, location_text(F.col(col)))
    return keyed.join(side, TEXT, "left").drop(TEXT)


def attach_spans(df: DataFrame, lexicon: DataFrame, col: str = "user_location", out_col: str = "state_abbreviation") -> DataFrame:
    """Add the span payload to every row of ``df``."""
    return join_back(df, col, resolved_texts(df, col, lexicon, out_col), out_col)


# --- alias chain -------------------------------------------------------------------------------


def _alias_lexicon(aliases: DataFrame, name_col: str, kind: int) -> DataFrame:
    matchable = F.col("name").rlike(f"^{WORD}+( {WORD}+)*$")
    return (
        aliases.select(F.col(name_col).alias("name"), "ord", "city")
        .where(F.col("name").isNotNull() & matchable)
        .groupBy("name")
        .agg(F.max_by(F.col("city"), F.col("ord")).alias("payload"))
        .select("name", F.lit(0).alias("rank"), "payload", F.size(F.split("name", " ")).alias("words"), F.lit(kind).alias("kind"))
    )


def city_chain(gaz: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each distinct canonical alias city, the payload of its city-dictionary match.

    The city's tokens are searched for a key of the city dictionary (raw,
    case-sensitive, repeated keys use the greatest ``ord``), preferring the
    rightmost end, then the leftmost start. Cities without a match are absent.
    """
    city_lex = span_lexicon(gaz.where(F.col("dictionary") == CITY_DICTIONARY), (CITY_DICTIONARY,))
    cities = aliases.select(F.col("city").alias(TEXT)).where(F.col(TEXT).isNotNull()).distinct()
    cands = span_candidates(cities, city_lex, both_passes=False)
    order = F.struct(-F.col("end"), F.col("start"))
    return cands.groupBy(TEXT).agg(F.min_by(F.col("payload"), order).alias("payload")).select(
        F.col(TEXT).alias("city"), "payload"
    )


def resolved_texts_alias_chain(df: DataFrame, col: str, gaz: DataFrame, aliases: DataFrame, out_col: str = "payload") -> DataFrame:
    """Per distinct text: span payload, else alias to canonical city to that city's payload.

    Raw aliases are tried first, then clean aliases. The alias span is the
    pass-0 span ending furthest left, then the shortest.
    """
    texts = df.select(location_text(F.col(col)).alias(TEXT)).distinct()
    places = span_lexicon(gaz).withColumn("kind", F.lit(0))
    lexicon = places.unionByName(_alias_lexicon(aliases, "city_alias", 1)).unionByName(
        _alias_lexicon(aliases, "city_alias_clean", 2)
    )
    cands = span_candidates(texts, lexicon)
    dict_order = F.when(F.col("kind") == 0, F.struct(F.col("rank"), F.col("pass"), -F.col("end"), F.col("start")))

    def alias_order(kind: int):
        return F.when((F.col("kind") == kind) & (F.col("pass") == 0), F.struct(F.col("end"), -F.col("start")))

    picked = cands.groupBy(TEXT).agg(
        F.min_by(F.col("payload"), dict_order).alias("_gw_dict"),
        F.min_by(F.col("payload"), alias_order(1)).alias("_gw_raw_city"),
        F.min_by(F.col("payload"), alias_order(2)).alias("_gw_clean_city"),
    )
    chain = broadcast_if_small(keep(city_chain(gaz, aliases)))
    raw = chain.select(F.col("city").alias("_gw_raw_city"), F.struct(F.col("payload")).alias("_gw_raw_hit"))
    clean = chain.select(F.col("city").alias("_gw_clean_city"), F.struct(F.col("payload")).alias("_gw_clean_hit"))
    joined = picked.join(raw, "_gw_raw_city", "left").join(clean, "_gw_clean_city", "left")
    payload = (
        F.when(F.col("_gw_dict").isNotNull(), F.col("_gw_dict"))
        .when(F.col("_gw_raw_hit").isNotNull(), F.col("_gw_raw_hit.payload"))
        .when(F.col("_gw_clean_hit").isNotNull(), F.col("_gw_clean_hit.payload"))
    )
    return joined.select(TEXT, payload.alias(out_col))


def attach_alias_chain(
    df: DataFrame, gaz: DataFrame, aliases: DataFrame, col: str = "user_location", out_col: str = "state_abbreviation"
) -> DataFrame:
    return join_back(df, col, resolved_texts_alias_chain(df, col, gaz, aliases, out_col), out_col)

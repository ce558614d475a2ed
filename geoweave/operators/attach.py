"""Attach payloads to message rows, drop unresolved rows and expand places.

``geotag`` is the monthly mapping job's whole transformation: resolve, keep
resolved rows, add the five place columns. It is one declarative plan; the
resolver decides whether the message side is probed in place (broadcast
dictionaries) or joined back from resolved distinct locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.place import place_columns
from geoweave.operators import hierarchical, spans
from geoweave.operators.gazetteer import span_lexicon, tier_table

PAYLOAD = "state_abbreviation"
METHODS = ("hierarchical", "spans", "spans_no_alias", "alias_chain")


def attach_match(
    df: DataFrame,
    gaz: DataFrame,
    method: str = "hierarchical",
    aliases: DataFrame | None = None,
    col: str = "user_location",
    out_col: str = PAYLOAD,
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Add the resolver's payload as ``out_col`` (null where unresolved); every row and column kept.

    ``gaz`` is the dictionary table the method expects: prepared (folded)
    dictionaries for ``hierarchical``, raw ones for the span methods. For
    ``hierarchical`` a ready tier table may be given as ``tiers`` instead.
    """
    if method == "hierarchical":
        return hierarchical.attach_hierarchical(df, tiers if tiers is not None else tier_table(gaz), col, out_col)
    if method == "spans_no_alias" or (method == "spans" and aliases is None):
        return spans.attach_spans(df, span_lexicon(gaz), col, out_col)
    if method == "spans":
        return spans.attach_spans(df, spans.lexicon_with_aliases(gaz, aliases), col, out_col)
    if method == "alias_chain":
        if aliases is None:
            raise ValueError("the alias chain needs the alias table")
        return spans.attach_alias_chain(df, gaz, aliases, col, out_col)
    raise ValueError(f"unknown method {method!r}; expected one of {METHODS}")


def drop_unresolved(df: DataFrame, col: str = PAYLOAD) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def expand_place(df: DataFrame, col: str = PAYLOAD, keep_commas: bool = False) -> DataFrame:
    """Add ``user_city``, ``user_admin2``, ``user_admin1`` and ``user_country`` from the payload."""
    return df.withColumns(place_columns(F.col(col), keep_commas))


def geotag(
    df: DataFrame,
    gaz: DataFrame,
    method: str = "hierarchical",
    aliases: DataFrame | None = None,
    col: str = "user_location",
    keep_commas: bool = False,
    tiers: DataFrame | None = None,
) -> DataFrame:
    """Resolve, drop unresolved rows and expand the payload into four place columns."""
    return expand_place(drop_unresolved(attach_match(df, gaz, method, aliases, col, tiers=tiers)), PAYLOAD, keep_commas)

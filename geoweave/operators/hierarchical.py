"""Hierarchical resolver: comma parts probed against tiers of dictionaries.

A location with ``n <= 3`` comma parts is looked up by its last ``k`` parts
joined by spaces in tier ``k``, for ``k = n`` down to 1; the longest suffix
found wins and leading parts are never checked. Four or more parts resolve
to nothing. A key present with a null payload ends the search with null,
so hits are tracked as structs and coalesced, not the payloads themselves.

Plan shape: the three probes are three left joins against the tier table.
The tier table comes from the prepared dictionaries, whose size is set by the
allow-list rather than by the message volume, so it is normally broadcast and
the message side is never shuffled. When it is too large to broadcast, the
probes run once per distinct location instead and the result is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import location_parts, location_text, suffix_key
from geoweave.operators.sizing import broadcast_if_small, fits, keep, materialize

_TEXT = "_gw_text"


def lookup_exact(df: DataFrame, key: str, gaz: DataFrame, dictionary: str, out_col: str = "payload") -> DataFrame:
    """Add the payload of ``key`` in one dictionary, compared exactly (case and white space kept).

    A key repeated in the dictionary uses its greatest-``ord`` row; no match gives null.
    """
    return lookup_priority(df, key, gaz, [dictionary], out_col)


def lookup_priority(df: DataFrame, key: str, gaz: DataFrame, order: Sequence[str], out_col: str = "payload") -> DataFrame:
    """Add the payload of ``key`` from the first dictionary in ``order`` that holds it.

    The dictionaries are reduced to one row per key first (first dictionary in
    ``order``, then greatest ``ord``), so the join never multiplies rows; the
    reduced side is broadcast after a size check.
    """
    rank = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("dictionary"))
    reduced = (
        gaz.where(F.col("dictionary").isin(list(order)) & F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min_by(F.col("mapped_data"), F.struct(rank, -F.col("ord"))).alias(out_col))
        .withColumnRenamed("name", "_gw_lookup")
    )
    side = broadcast_if_small(keep(reduced))
    return df.join(side, df[key] == side["_gw_lookup"], "left").drop("_gw_lookup")


def probe_keys(parts: Column) -> dict[str, Column]:
    """The three probe keys of a location's parts (null where the part count rules a key out)."""
    return {f"_gw_key{k}": suffix_key(parts, k) for k in (1, 2, 3)}


def _probe(
    df: DataFrame, location: Column, tiers: DataFrame, out_col: str, small: bool, null_as: str | None, detail: bool = False
) -> DataFrame:
    """Add ``out_col`` to every row of ``df`` by probing its location's keys.

    With ``detail`` the column is a struct ``(payload, tier, dictionary)`` of
    the answering entry instead of the payload alone.
    """
    # Parts first, in their own projection, so the regex work runs once per row.
    keyed = df.withColumn("_gw_parts", location_parts(location, null_as)).withColumns(probe_keys(F.col("_gw_parts")))
    hits = []
    for k in (3, 2, 1):
        hit = F.struct(F.col("payload"), F.col("tier"), F.col("dictionary")) if detail else F.struct(F.col("payload"))
        side = tiers.where(F.col("tier") == k).select(F.col("name").alias(f"_gw_name{k}"), hit.alias(f"_gw_hit{k}"))
        if small:
            side = F.broadcast(side)
        keyed = keyed.join(side, keyed[f"_gw_key{k}"] == side[f"_gw_name{k}"], "left")
        hits.append(F.col(f"_gw_hit{k}"))
    helper = [c for c in keyed.columns if c.startswith(("_gw_key", "_gw_name", "_gw_hit", "_gw_parts"))]
    first_hit = F.coalesce(*hits)
    return keyed.withColumn(out_col, first_hit if detail else first_hit["payload"]).drop(*helper)


def resolve_texts(locations: DataFrame, col: str, tiers: DataFrame, out_col: str = "payload", null_as: str | None = "None") -> DataFrame:
    """Resolve a (small, distinct) table of locations; one output row per input row."""
    tiers = keep(tiers)
    return _probe(locations, F.col(col), tiers, out_col, fits(tiers), null_as)


def attach_hierarchical(
    df: DataFrame,
    tiers: DataFrame,
    col: str = "user_location",
    out_col: str = "state_abbreviation",
    null_as: str | None = "None",
) -> DataFrame:
    """Add the hierarchical payload to every row of ``df``; all rows and columns kept."""
    tiers = keep(tiers)
    small = fits(tiers)
    if small or df.isStreaming:
        # A stream is probed row by row: a stream-static join, broadcast when small.
        return _probe(df, F.col(col), tiers, out_col, small, null_as)
    texts = df.select(location_text(F.col(col), null_as).alias(_TEXT)).distinct()
    resolved = _probe(texts, F.col(_TEXT), tiers, out_col, False, null_as).where(F.col(out_col).isNotNull())
    resolved = broadcast_if_small(materialize(resolved))
    keyed = df.withColumn(_TEXT, location_text(F.col(col), null_as))
    return keyed.join(resolved, _TEXT, "left").drop(_TEXT)


def attach_answer(
    df: DataFrame, tiers: DataFrame, col: str = "user_location", out_col: str = "answer", null_as: str | None = "None"
) -> DataFrame:
    """Add ``struct(payload, tier, dictionary)`` of the entry that answers each row's location (null if none).

    Probes each row against the broadcast tier table when it fits the bound,
    else runs once per distinct location and joins the answers back.
    """
    tiers = keep(tiers)
    if fits(tiers):
        return _probe(df, F.col(col), tiers, out_col, True, null_as, detail=True)
    texts = df.select(location_text(F.col(col), null_as).alias(_TEXT)).distinct()
    answers = _probe(texts, F.col(_TEXT), tiers, out_col, False, null_as, detail=True).where(F.col(out_col).isNotNull())
    keyed = df.withColumn(_TEXT, location_text(F.col(col), null_as))
    return keyed.join(broadcast_if_small(materialize(answers)), _TEXT, "left").drop(_TEXT)

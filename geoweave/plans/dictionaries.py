"""Dictionary jobs: load, filter, fold, prepare and audit the gazetteer.

All of these work on the gazetteer table (and the alias list and allow-list)
and shuffle only dictionary rows, never messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.place import country_field, payload_pieces, place_columns
from geoweave.operators import gazetteer as gz
from geoweave.operators.gazetteer import (
    PLACE_DICTIONARIES,
    TIERS,
    alias_dictionaries,
    exclude_dictionaries,
    filter_gazetteer,
    key_words,
    named_dictionaries,
    position_in,
    tier_table,
)
from geoweave.operators.spans import city_chain
from geoweave.plans import inputs
from geoweave.session import scratch_path
from geoweave.sources.csv_io import read_gazetteer, write_gazetteer
from geoweave.sources.tables import read_table

DEFAULT_NAMED = ("country_mapping", "state_mapping", "state_country_mapping")


def read_gazetteer_named(spark: SparkSession, folder: str, names: Sequence[str] = DEFAULT_NAMED) -> DataFrame:
    """The rows of the named dictionaries, all four columns unchanged; a missing name is an error."""
    gaz = named_dictionaries(inputs.gazetteer(spark, folder), names)
    present = {r["dictionary"] for r in gaz.select("dictionary").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise LookupError(f"dictionaries not in the gazetteer: {missing}")
    return gaz


def read_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The alias list as two dictionaries: raw alias to city and clean alias to city."""
    return alias_dictionaries(inputs.aliases(spark, folder))


def read_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct allow-list terms, stripped, blank lines dropped, case kept."""
    return inputs.terms(spark, folder)


def exclude_alias_dictionaries(spark: SparkSession, folder: str, text: str = "Alias") -> DataFrame:
    """Gazetteer plus alias dictionaries, minus dictionaries whose name contains ``text``."""
    gaz = inputs.gazetteer(spark, folder).unionByName(read_aliases(spark, folder))
    return exclude_dictionaries(gaz, text)


def filter_gazetteer_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rows mentioning an allow-listed term as a whole word in key or payload."""
    return filter_gazetteer(inputs.gazetteer(spark, folder), inputs.terms(spark, folder))


def filter_gazetteer_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose payload country field equals an allow-listed term."""
    return filter_gazetteer(inputs.gazetteer(spark, folder), inputs.terms(spark, folder), exact=True)


def allowlist_overmatch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the word-level allow-list keeps although their country is not on the list."""
    gaz, terms = inputs.gazetteer(spark, folder), inputs.terms(spark, folder)
    words = filter_gazetteer(gaz, terms)
    exact = filter_gazetteer(gaz, terms, exact=True)
    return words.join(exact.select("dictionary", "ord"), ["dictionary", "ord"], "left_anti").dropDuplicates(["dictionary", "ord"])


def fold_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys lowercased, the first row of each lowercase key kept per dictionary."""
    return gz.fold_keys(inputs.gazetteer(spark, folder))


def unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys made unique as stored, the last row winning."""
    return gz.unique_keys(inputs.gazetteer(spark, folder))


def prepare_gazetteer(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared dictionaries, written as one named CSV file each and read back.

    ``output`` defaults to a fresh folder under the session's checkpoint folder.
    """
    out = output or scratch_path(spark, "prepared")
    write_gazetteer(gz.prepare_gazetteer(inputs.gazetteer(spark, folder), inputs.terms(spark, folder)), out)
    return read_gazetteer(spark, out).select("dictionary", "ord", "name", "mapped_data")


def build_gazetteer_from_places(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dictionaries for all countries of the table of places, written as one CSV file each and read back."""
    out = output or scratch_path(spark, "from-places")
    write_gazetteer(gz.gazetteer_from_places(read_table(spark, folder, "places")), out)
    return read_gazetteer(spark, out).select("dictionary", "ord", "name", "mapped_data")


def write_gazetteer_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The prepared dictionaries written as one named CSV file each and read back unchanged."""
    return prepare_gazetteer(spark, folder, output or scratch_path(spark, "gazetteer"))


def gazetteer_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dictionary: raw, after folding, after preparation, and the folding ratio."""
    gaz = inputs.gazetteer(spark, folder)
    raw = gaz.groupBy("dictionary").agg(F.count(F.lit(1)).alias("raw_rows"))
    folded = fold_keys_of(gaz).groupBy("dictionary").agg(F.count(F.lit(1)).alias("folded_rows"))
    prepared = gz.prepare_gazetteer(gaz, inputs.terms(spark, folder)).groupBy("dictionary").agg(F.count(F.lit(1)).alias("prepared_rows"))
    return (
        raw.join(folded, "dictionary", "left")
        .join(prepared, "dictionary", "left")
        .select(
            "dictionary",
            "raw_rows",
            F.coalesce("folded_rows", F.lit(0)).alias("folded_rows"),
            F.coalesce("prepared_rows", F.lit(0)).alias("prepared_rows"),
            (F.coalesce("folded_rows", F.lit(0)) / F.col("raw_rows")).alias("folded_ratio"),
        )
    )


def fold_keys_of(gaz: DataFrame) -> DataFrame:
    return gz.fold_keys(gaz)


def dictionary_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase keys with more than one payload, and what folding and last-wins loading keep."""
    gaz = inputs.gazetteer(spark, folder).where(F.col("name").isNotNull())
    first = F.min(F.struct("ord", "mapped_data"))["mapped_data"]
    last = F.max(F.struct("ord", "mapped_data"))["mapped_data"]
    return (
        gaz.groupBy("dictionary", F.lower("name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("mapped_data").alias("payloads"),
            first.alias("first_payload"),
            last.alias("last_payload"),
        )
        .where(F.col("payloads") >= 2)
    )


def cross_dictionary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Folded keys held by several dictionaries of one hierarchical tier, with the winner."""
    folded = fold_keys_of(inputs.gazetteer(spark, folder)).where(F.col("name").isNotNull())
    tier_of = None
    rank_of = None
    for tier, names in TIERS.items():
        cond = F.col("dictionary").isin(list(names))
        tier_of = F.when(cond, F.lit(tier)) if tier_of is None else tier_of.when(cond, F.lit(tier))
        rank_of = F.when(cond, position_in("dictionary", names)) if rank_of is None else rank_of.when(cond, position_in("dictionary", names))
    ranked = folded.select(tier_of.alias("tier"), rank_of.alias("rank"), "dictionary", "name", "mapped_data").where(F.col("tier").isNotNull())
    grouped = ranked.groupBy("tier", "name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "dictionary", "mapped_data"))).alias("_gw_held")
    )
    return grouped.where(F.size("_gw_held") >= 2).select(
        F.col("tier").cast("int"),
        "name",
        F.transform("_gw_held", lambda x: x["dictionary"]).alias("dictionaries"),
        F.col("_gw_held")[0]["dictionary"].alias("winner"),
        F.col("_gw_held")[0]["mapped_data"].alias("payload"),
    )


def lookup_priority_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """For each tier and key, the dictionary that answers it and its payload."""
    return tier_table(fold_keys_of(inputs.gazetteer(spark, folder)))


def unreachable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Folded keys the hierarchical resolver can never probe, one row per reason."""
    folded = fold_keys_of(inputs.gazetteer(spark, folder))
    name = F.col("name")
    reasons = F.array(
        F.when(name.isNull(), F.lit("null")),
        F.when(name == "", F.lit("empty")),
        F.when(name.contains(","), F.lit("comma")),
        F.when(name.rlike(r"^[\p{Z}\t-\r\x1c-\x1f\x85]|[\p{Z}\t-\r\x1c-\x1f\x85]$"), F.lit("padded")),
        F.when(name != F.lower(name), F.lit("case")),
    )
    return folded.select("dictionary", "ord", "name", F.explode(F.array_compact(reasons)).alias("reason"))


def payload_field_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads with more than three commas, and their country under both splits."""
    payloads = inputs.gazetteer(spark, folder).select("mapped_data").where(F.col("mapped_data").isNotNull()).distinct()
    pieces = payload_pieces("mapped_data")
    return payloads.where(F.size(pieces) > 4).select(
        "mapped_data",
        F.size(pieces).cast("int").alias("pieces"),
        F.get(pieces, 3).alias("country_plain"),
        country_field("mapped_data", keep_commas=True).alias("country_fixed"),
    )


def _expand(spark: SparkSession, folder: str, keep_commas: bool) -> DataFrame:
    payloads = inputs.gazetteer(spark, folder).select("mapped_data").where(F.col("mapped_data").isNotNull()).distinct()
    return payloads.withColumns(place_columns("mapped_data", keep_commas))


def expand_place(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payload split at every comma into the four level columns."""
    return _expand(spark, folder, False)


def expand_place_keep_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct payload split only at commas not followed by a space."""
    return _expand(spark, folder, True)


def longest_key_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary, the most words any key has, and the number of keys."""
    gaz = inputs.gazetteer(spark, folder)
    return gaz.groupBy("dictionary").agg(
        F.coalesce(F.max(F.when(F.col("name").isNotNull(), key_words("name"))), F.lit(0)).cast("int").alias("max_words"),
        F.count("name").alias("keys"),
    )


def alias_chain_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Alias rows whose canonical city no span of the city dictionary matches."""
    aliases = inputs.aliases(spark, folder)
    found = city_chain(inputs.gazetteer(spark, folder), aliases).select("city")
    return aliases.join(found, "city", "left_anti").select("ord", "city_alias", "city_alias_clean", "city", "country_code")


def validate_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem found in raw dictionary rows, one row per row and problem.

    Problems: ``unknown_dictionary``, ``null_name``, ``blank_name`` (empty or
    only white space), ``padded_name`` (white space at either end),
    ``null_payload``, ``short_payload`` and ``long_payload`` (fewer or more than
    three commas).
    """
    return gazetteer_problems(inputs.gazetteer(spark, folder))


def gazetteer_problems(gaz: DataFrame) -> DataFrame:
    """``dictionary, ord, problem`` for every problem of every raw dictionary row."""
    name, data = F.col("name"), F.col("mapped_data")
    space = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
    blank = name.rlike(f"^{space}*$")
    commas = F.length(data) - F.length(F.replace(data, F.lit(","), F.lit("")))
    problems = F.array(
        F.when(~F.col("dictionary").isin(list(PLACE_DICTIONARIES)), F.lit("unknown_dictionary")),
        F.when(name.isNull(), F.lit("null_name")),
        F.when(blank, F.lit("blank_name")),
        F.when(~blank & name.rlike(f"^{space}|{space}$"), F.lit("padded_name")),
        F.when(data.isNull(), F.lit("null_payload")),
        F.when(commas < 3, F.lit("short_payload")),
        F.when(commas > 3, F.lit("long_payload")),
    )
    return gaz.select("dictionary", "ord", F.explode(F.array_compact(problems)).alias("problem"))

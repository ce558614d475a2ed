"""Place dictionaries held as one long table and the steps that prepare them.

The gazetteer table has one row per dictionary entry:
``(dictionary string, ord bigint, name string, mapped_data string)``, where
``ord`` is the row's position in its dictionary's source file. Row order
matters (folding keeps the first row of a key, loading keeps the last), so
every "first" and "last" here is decided by ``ord``, never by file or
partition order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.place import country_field
from geoweave.functions.text import NONWORD, strip_space
from geoweave.operators.sizing import broadcast_if_small

GAZETTEER_COLUMNS = ("dictionary", "ord", "name", "mapped_data")

# The eleven place dictionaries.
PLACE_DICTIONARIES = (
    "country_mapping",
    "state_mapping",
    "city_mapping_overall",
    "state_country_mapping",
    "district_country_mapping",
    "district_state_mapping",
    "city_country_mapping",
    "city_state_mapping",
    "city_admin2_mapping",
    "district_state_country_mapping",
    "city_state_country_mapping",
)

# Hierarchical resolver: a key of k comma parts is probed in tier k; within a
# tier the first dictionary (in this order) holding the key answers.
TIERS: Mapping[int, Sequence[str]] = {
    1: ("country_mapping", "state_mapping", "city_mapping_overall"),
    2: (
        "state_country_mapping",
        "district_country_mapping",
        "district_state_mapping",
        "city_country_mapping",
        "city_state_mapping",
        "city_admin2_mapping",
    ),
    3: ("district_state_country_mapping", "city_state_country_mapping"),
}

# Span resolver: dictionaries from finest (rank 1) to coarsest (rank 11).
SPAN_RANKS: Sequence[str] = (
    "city_admin2_mapping",
    "city_state_mapping",
    "city_state_country_mapping",
    "city_country_mapping",
    "city_mapping_overall",
    "district_state_mapping",
    "district_state_country_mapping",
    "district_country_mapping",
    "state_mapping",
    "state_country_mapping",
    "country_mapping",
)

# Dictionaries made from the alias list: raw alias to city, clean alias to city.
ALIAS_RAW = "cityAlias2city"
ALIAS_CLEAN = "cityAlias2city_clean"
ALIAS_DICTIONARIES: Sequence[str] = (ALIAS_RAW, ALIAS_CLEAN)

# City dictionary the alias chain looks canonical city names up in.
CITY_DICTIONARY = "city_mapping_overall"

WORD = r"[\p{L}\p{N}_]"


def position_in(col: Column | str, names: Sequence[str]) -> Column:
    """1-based position of the column's value in ``names``; 0 when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(n) for n in names]), c).cast("int")


def exclude_dictionaries(gaz: DataFrame, text: str = "Alias") -> DataFrame:
    """Leave out dictionaries whose name contains ``text`` (case-sensitive)."""
    return gaz.where(~F.col("dictionary").contains(text))


def allowlist_terms(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct allow-list terms: lines stripped of white space, blank lines dropped, case kept."""
    term = strip_space(F.col(col))
    return lines.select(term.alias("term")).where(F.col("term") != "").distinct()


def _term_pattern(terms: DataFrame) -> Column:
    """One regex matching any term as a whole word, as a scalar subquery over the terms.

    Each term is quoted literally. With no terms the pattern matches nothing.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("term"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alternatives = F.array_join(F.sort_array(F.collect_set(quoted)), "|")
    pattern = F.when(
        F.count("term") > 0,
        F.concat(F.lit(f"(?<!{WORD})(?:"), alternatives, F.lit(f")(?!{WORD})")),
    ).otherwise(F.lit("(?!)"))
    return terms.agg(pattern.alias("pattern")).scalar()


def filter_gazetteer(gaz: DataFrame, terms: DataFrame, exact: bool = False) -> DataFrame:
    """Keep dictionary rows that belong to allow-listed countries.

    ``exact=False`` keeps a row when any term occurs as a whole word anywhere
    in its key or payload (literal, case-sensitive), so a term also keeps
    places whose names contain it as a word. ``exact=True`` keeps a row only
    when its payload's country field equals a term.
    """
    if exact:
        keyed = gaz.withColumn("_gw_country", country_field(F.col("mapped_data"), keep_commas=True))
        small = broadcast_if_small(terms.select(F.col("term").alias("_gw_country")).distinct())
        return keyed.join(small, "_gw_country", "left_semi").drop("_gw_country")
    pattern = _term_pattern(terms)
    hit = F.coalesce(F.regexp_like(F.col("name"), pattern), F.lit(False)) | F.coalesce(
        F.regexp_like(F.col("mapped_data"), pattern), F.lit(False)
    )
    return gaz.where(hit)


def fold_keys(gaz: DataFrame) -> DataFrame:
    """Lowercase keys; keep the least-``ord`` row of each lowercase key in each dictionary."""
    first = F.min(F.struct(F.col("ord"), F.col("mapped_data"))).alias("_gw_first")
    return (
        gaz.groupBy("dictionary", F.lower(F.col("name")).alias("name"))
        .agg(first)
        .select("dictionary", F.col("_gw_first.ord").alias("ord"), "name", F.col("_gw_first.mapped_data").alias("mapped_data"))
    )


def unique_keys(gaz: DataFrame) -> DataFrame:
    """One row per dictionary and exact key: the greatest-``ord`` row wins, case kept."""
    last = F.max(F.struct(F.col("ord"), F.col("mapped_data"))).alias("_gw_last")
    return (
        gaz.groupBy("dictionary", "name")
        .agg(last)
        .select("dictionary", F.col("_gw_last.ord").alias("ord"), "name", F.col("_gw_last.mapped_data").alias("mapped_data"))
    )


def alias_dictionaries(aliases: DataFrame) -> DataFrame:
    """The alias list as two gazetteer dictionaries whose payload is the canonical city.

    A null alias gives no row.
    """
    entries = F.array(
        F.struct(F.lit(ALIAS_RAW).alias("dictionary"), F.col("ord"), F.col("city_alias").alias("name"), F.col("city").alias("mapped_data")),
        F.struct(F.lit(ALIAS_CLEAN).alias("dictionary"), F.col("ord"), F.col("city_alias_clean").alias("name"), F.col("city").alias("mapped_data")),
    )
    return aliases.select(F.inline(entries)).where(F.col("name").isNotNull())


def prepare_gazetteer(gaz: DataFrame, terms: DataFrame, exclude: str = "Alias") -> DataFrame:
    """Allow-list filter (word level), alias lists left out, keys folded keeping the first row."""
    return fold_keys(exclude_dictionaries(filter_gazetteer(gaz, terms), exclude))


#: Column of the table of places for each level that a dictionary's name lists.
_LEVELS = {"city": "city", "district": "admin2", "admin2": "admin2", "state": "admin1", "country": "country"}
_NUMBERED_TOGETHER = 64


def _numbered(rows: DataFrame, by: str, key: str) -> DataFrame:
    """Add ``ord``, from 0 without gaps for each value of ``by``; many tasks number a large value's rows."""
    dealt = rows.withColumn("_gw_deal", F.pmod(F.xxhash64(key), F.lit(_NUMBERED_TOGETHER)))
    before = Window.partitionBy(by).orderBy("_gw_deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(by, "_gw_deal").count().withColumn("_gw_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(by, "_gw_deal").orderBy(key))
    numbered = dealt.withColumn("_gw_place", place).join(F.broadcast(starts.drop("count")), [by, "_gw_deal"])
    return numbered.withColumn("ord", F.col("_gw_start") + F.col("_gw_place") - 1).drop("_gw_deal", "_gw_start", "_gw_place")


def gazetteer_from_places(places: DataFrame) -> DataFrame:
    """The eleven dictionaries made from ``(place_id, city, admin2, admin1, country, country_code, population)``.

    A dictionary's name lists the levels of its keys. Keys are in lower case, payloads
    as written, without levels finer than the key's. The most populous place of a key
    gives the payload, then the least ``place_id``. States also get keys with the
    country's code. Keys with a null or blank level are not made.
    """
    columns = ("city", "admin2", "admin1", "country")
    entries = []
    for dictionary in PLACE_DICTIONARIES:
        levels = [_LEVELS[word] for word in dictionary.split("_mapping")[0].split("_")]
        finest = min(map(columns.index, levels))
        payload = F.concat_ws(",", *[F.coalesce(c, F.lit("")) if i >= finest else F.lit("") for i, c in enumerate(columns)])
        for key in [levels, ["admin1", "country_code"]] if dictionary == "state_country_mapping" else [levels]:
            whole = F.lit(True)
            for level in key:
                whole &= F.coalesce(strip_space(level) != "", F.lit(False))
            name = F.when(whole, F.lower(F.concat_ws(" ", *key)))
            entries.append(F.struct(F.lit(dictionary).alias("dictionary"), name.alias("name"), payload.alias("mapped_data")))
    keys = places.select("population", "place_id", F.inline(F.array(*entries))).where("name is not null")
    rank = F.struct(F.col("population").isNull(), -F.col("population"), "place_id", "mapped_data")
    best = keys.groupBy("dictionary", "name").agg(F.min_by("mapped_data", rank).alias("mapped_data"))
    return _numbered(best, "dictionary", "name").select(*GAZETTEER_COLUMNS)


def named_dictionaries(gaz: DataFrame, names: Sequence[str]) -> DataFrame:
    return gaz.where(F.col("dictionary").isin(list(names)))


def _tiered(gaz: DataFrame, name: Column, tiers: Mapping[int, Sequence[str]]) -> DataFrame:
    tier_of = None
    rank_of = None
    for tier, names in tiers.items():
        cond = F.col("dictionary").isin(list(names))
        tier_of = F.when(cond, F.lit(tier)) if tier_of is None else tier_of.when(cond, F.lit(tier))
        rank = position_in("dictionary", names)
        rank_of = F.when(cond, rank) if rank_of is None else rank_of.when(cond, rank)
    return (
        gaz.where(F.col("name").isNotNull())
        .select(tier_of.alias("tier"), rank_of.alias("_gw_rank"), "dictionary", "ord", name.alias("name"), "mapped_data")
        .where(F.col("tier").isNotNull())
    )


def _pick(tiered: DataFrame, order: Column) -> DataFrame:
    winner = F.min_by(F.struct(F.col("dictionary"), F.col("mapped_data").alias("payload")), order).alias("_gw_win")
    return tiered.groupBy("tier", "name").agg(winner).select(
        F.col("tier").cast("int"), "name", "_gw_win.dictionary", "_gw_win.payload"
    )


def tier_table(gaz: DataFrame, tiers: Mapping[int, Sequence[str]] = TIERS) -> DataFrame:
    """One row per tier and key: the first dictionary of the tier holding it, and its payload.

    Within one dictionary a repeated key keeps its greatest-``ord`` row, as a
    key-to-payload map loaded in file order would.
    """
    return _pick(_tiered(gaz, F.col("name"), tiers), F.struct(F.col("_gw_rank"), -F.col("ord")))


def folded_tier_table(gaz: DataFrame, tiers: Mapping[int, Sequence[str]] = TIERS) -> DataFrame:
    """``tier_table(fold_keys(gaz))`` in one aggregation.

    Folding keeps the least-``ord`` row of each lowercase key per dictionary
    and the tier then keeps the best-ranked dictionary; ordering all rows of a
    lowercase key in a tier by (rank, ``ord``) picks that same row directly.
    """
    return _pick(_tiered(gaz, F.lower(F.col("name")), tiers), F.struct(F.col("_gw_rank"), F.col("ord")))


def prepared_tier_table(gaz: DataFrame, terms: DataFrame, exclude: str = "Alias") -> DataFrame:
    """The tier table of ``prepare_gazetteer(gaz, terms, exclude)``, built with one aggregation."""
    return folded_tier_table(exclude_dictionaries(filter_gazetteer(gaz, terms), exclude))


def span_lexicon(gaz: DataFrame, ranks: Sequence[str] = SPAN_RANKS) -> DataFrame:
    """One row per key any span could equal: its best rank and that dictionary's payload.

    Spans are word tokens joined by single spaces, so keys of any other shape
    can never match and are left out. A repeated key within a dictionary
    keeps its greatest-``ord`` row; across dictionaries the lowest rank wins.
    """
    matchable = F.col("name").rlike(f"^{WORD}+( {WORD}+)*$")
    winner = F.min_by(
        F.struct(F.col("_gw_rank").alias("rank"), F.col("mapped_data").alias("payload")),
        F.struct(F.col("_gw_rank"), -F.col("ord")),
    ).alias("_gw_win")
    return (
        gaz.select(position_in("dictionary", ranks).alias("_gw_rank"), "ord", "name", "mapped_data")
        .where((F.col("_gw_rank") > 0) & matchable)
        .groupBy("name")
        .agg(winner)
        .select("name", "_gw_win.rank", "_gw_win.payload", F.size(F.split("name", " ")).alias("words"))
    )


def key_words(name: Column | str) -> Column:
    """Number of word tokens in a key (non-word runs count as separators)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.size(F.array_remove(F.split(F.regexp_replace(c, NONWORD + "+", " "), " "), ""))

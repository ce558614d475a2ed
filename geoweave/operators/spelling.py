"""Pairs of texts that are one typing mistake apart, found by a join on shortened texts.

Two texts that differ by one character become equal when that character is left out
of the longer one, or of both. So every text is listed as it is and without each
single character, and equal entries are joined. Which character is missing, and where,
then tells exactly whether the two texts are one mistake apart, so that nothing is
compared twice and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(df: DataFrame, text: str) -> DataFrame:
    """Each row as it is (``gap`` 0) and without each single character, ``gone``, at place ``gap``."""
    gap = F.explode(F.sequence(F.lit(0), F.length(text))).alias("gap")

    def rest(at: Column) -> Column:
        before = F.substr(text, F.lit(1), at - 1)
        return F.when(at == 0, F.col(text)).otherwise(F.concat(before, F.substr(text, at + 1)))

    rows = df.select("*", gap)
    return rows.select("*", rest(F.col("gap")).alias("rest"), F.substr(text, F.col("gap"), F.lit(1)).alias("gone"))


def one_mistake_apart(texts: DataFrame, text: str, names: DataFrame, name: str, on: list[str]) -> DataFrame:
    """Rows of ``texts`` and ``names`` that agree in ``on`` and whose texts are one typing mistake apart.

    A mistake is a character added, left out or replaced, or two neighbouring ones
    swapped; a character is one code point. Equal texts are no match. Nulls match
    nothing. The column names of both tables must differ but for ``on``.
    """
    # A text more than one character longer than every name can't match; its many entries would be wasted.
    longest = names.agg(F.coalesce(F.max(F.length(name)), F.lit(-1)) + 1).scalar()
    left = _shortened(texts.where(F.length(text) <= longest), text).withColumnsRenamed({"gap": "_gw_a", "gone": "_gw_x"})
    right = _shortened(names.where(F.col(name).isNotNull()), name).withColumnsRenamed({"gap": "_gw_b", "gone": "_gw_y"})
    a, b = F.col("_gw_a"), F.col("_gw_b")
    added = (a == 0) != (b == 0)
    replaced = (a > 0) & (a == b)
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & (F.col("_gw_x") == F.col("_gw_y"))
    pairs = left.join(right, [*on, "rest"]).where((F.col(text) != F.col(name)) & (added | replaced | swapped))
    # Doubled letters give the same pair at several places.
    return pairs.drop("rest", "_gw_a", "_gw_b", "_gw_x", "_gw_y").distinct()

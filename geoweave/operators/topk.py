"""Top-k rows per group without sending a whole group to one task.

A group (say, all cities of one country) may be far larger than one task
should sort. Rows are first ranked within salted sub-groups (the group key
plus a hash bucket of a tie-free column); only the ``k`` best of each
sub-group survive, and the final ranking runs over at most
``k * buckets`` rows per group. The global top ``k`` of a group always lies in
the union of its sub-groups' top ``k``, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_cols: Sequence[str],
    rank_col: str = "rank",
    buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be tie-free), rank in ``rank_col``."""
    salt = (F.abs(F.xxhash64(*[F.col(c) for c in salt_cols])) % buckets).alias("_gw_salt")
    salted = df.withColumn("_gw_salt", salt)
    local = Window.partitionBy(*group_cols, "_gw_salt").orderBy(*order)
    survivors = salted.withColumn("_gw_local", F.row_number().over(local)).where(F.col("_gw_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k).drop("_gw_salt", "_gw_local")

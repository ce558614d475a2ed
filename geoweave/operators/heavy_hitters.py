"""Frequent values and their shares from one aggregate over one scan, with bounded memory and shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float, error: float = 0.001) -> DataFrame:
    """Values of ``col`` with share at least ``min_share``: ``(col, share_estimate)``.

    Guarantees: every value with share ``>= min_share`` is returned, none with
    share below ``min_share - error``, and ``share_estimate`` is at most
    ``error`` above the true share. Null values are not counted.

    Each task keeps a frequent-items sketch and a count. A sketch of ``n``
    counters overestimates by at most ``3.5 / n`` of all rows.
    """
    tracked = math.ceil(3.5 / error)
    listed = math.ceil(1 / (min_share - error)) if min_share > error else tracked
    summary = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col(col), F.lit(min(listed, tracked)), F.lit(tracked)).alias("top"),
    )
    found = summary.select("total", F.inline("top"))
    shares = found.select(F.col("item").alias(col), (F.col("count") / F.col("total")).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)

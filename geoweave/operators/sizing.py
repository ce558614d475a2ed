"""Broadcast a join side only after its size has been checked.

``F.broadcast`` on a table that grows with the data is how a job dies at
scale: every executor must hold the whole side. ``broadcast_if_small`` counts
at most ``max_rows + 1`` rows of the side (each partition stops early) and
hints the broadcast only below the bound; above it the join stays a shuffle
join, where adaptive execution may still split skewed partitions.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import broadcast_rows, scratch_path


def fits(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (session bound by default)."""
    bound = broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it passes ``fits``, unchanged otherwise."""
    return F.broadcast(df) if fits(df, max_rows) else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor never forces recomputation of
    ``df``), computes ``df`` exactly once however often the result is
    scanned, and gives the planner the true size of the table.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    _STORED[stored] = path
    return stored


#: Tables written by ``materialize`` in this process, with their folders.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a small dictionary-derived table (memory, spilling to disk) for repeated scans.

    Used for tables built from the dictionaries alone: they are cheap to
    rebuild from their lineage if an executor is lost, unlike per-location
    results derived from the message table, which ``materialize`` writes out.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)

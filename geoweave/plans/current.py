"""The current mapped table: one row per message, its latest exported version.

The store keeps the latest version of every message seen so far, resolved or
not, in buckets of neighbouring message ids. Merging a month (resolved on the
prepared dictionaries) adds a piece to each bucket it touches. Once a bucket's newer
pieces hold several times the rows of an older one, they are merged into one piece, with
the greatest ``ingested_at`` per ``message_id``. So a row is written again only a few
times, however many months follow and however their ids are spread, and a bucket has
few pieces, which readers merge in the same way. A manifest, the small file
``manifest/<n>.json``, names the folders that hold each bucket's pieces; it is written
last, so a failed merge changes nothing, and readers of an older manifest still find
their files.

Because "latest" is a maximum, merging periods in any order, or the same period
twice, gives the same table. Unresolved latest versions stay in the store (so an
older resolved version can never come back) and are left out of the mapped view,
which is how a message whose new version is unresolved is deleted from the mapped
table.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators.attach import PAYLOAD, attach_match, expand_place
from geoweave.plans import inputs
from geoweave.sources.csv_io import MESSAGE_SCHEMA

#: Messages in a bucket, about and at most a first merge's: that merge chooses the width of all buckets by it.
BUCKET_ROWS = 1_000_000
#: Pieces of a bucket are merged once they hold this many times the rows of the piece before them.
GROWTH = 3
#: Number of the merge that brought a row: of equal versions, the one merged last holds.
_MERGE = "_gw_merge"

#: The pieces of a bucket, oldest first: their folders and numbers of rows.
Pieces = list[tuple[str, int]]


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _version(spark: SparkSession, store: str) -> int:
    """Number of the latest manifest, 0 if there is none."""
    path = _path(spark, f"{store}/manifest/*.json")
    found = path.getFileSystem(_conf(spark)).globStatus(path) or []
    return max((int(status.getPath().getName().removesuffix(".json")) for status in found), default=0)


def _manifest(spark: SparkSession, store: str, version: int) -> tuple[int, dict[int, Pieces]]:
    """How many low bits of an id its bucket leaves out, and the pieces of each bucket."""
    path = _path(spark, f"{store}/manifest/{version:06d}.json")
    source = path.getFileSystem(_conf(spark)).open(path)
    found = json.loads(bytes(source.readAllBytes()))
    source.close()
    # Older stores name one folder for each bucket; without a number of rows, the next merge rewrites it.
    held = {int(bucket): [(f, 0)] if isinstance(f, str) else [tuple(piece) for piece in f] for bucket, f in found["folders"].items()}
    return found["shift"], held


def _write_manifest(spark: SparkSession, store: str, version: int, shift: int, held: dict[int, Pieces]) -> None:
    """Written under another name first: a manifest appears whole or not at all."""
    path, hidden = _path(spark, f"{store}/manifest/{version:06d}.json"), _path(spark, f"{store}/manifest/.{uuid.uuid4().hex}")
    files = path.getFileSystem(_conf(spark))
    out = files.create(hidden)
    out.write(json.dumps({"shift": shift, "folders": held}).encode())
    out.close()
    if not files.rename(hidden, path):
        raise FileExistsError(f"{path}: another merge has written this manifest")


def _read_pieces(spark: SparkSession, store: str, held: dict[int, Pieces]) -> DataFrame:
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(PAYLOAD, T.StringType()), T.StructField(_MERGE, T.LongType())])
    paths = [f"{store}/data/{folder}/bucket={bucket}" for bucket, pieces in sorted(held.items()) for folder, _ in pieces]
    return spark.read.schema(schema).parquet(*paths)


def _latest(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """The latest version of every message; one shuffle deals the rows by columns that depend on the id alone."""
    newest = Window.partitionBy(*dict.fromkeys([*dealt_by, "message_id"])).orderBy(F.desc("ingested_at"), F.desc(_MERGE))
    ranked = rows.repartition(*dealt_by).withColumn("_gw_rank", F.row_number().over(newest))
    return ranked.where("_gw_rank = 1").drop("_gw_rank")


def current_state(spark: SparkSession, store: str) -> DataFrame | None:
    """The latest version of every message, ``state_abbreviation`` null if unresolved; None before the first merge."""
    version = _version(spark, store)
    if not version:
        return None
    held = _manifest(spark, store, version)[1]
    whole = {bucket: pieces for bucket, pieces in held.items() if len(pieces) == 1}
    several = {bucket: pieces for bucket, pieces in held.items() if len(pieces) > 1}
    parts = [_read_pieces(spark, store, whole)] if whole else []
    if several:
        parts.append(_latest(_read_pieces(spark, store, several), "message_id"))
    return reduce(DataFrame.unionByName, parts).drop(_MERGE)


def _shift(rows: DataFrame) -> int:
    """Bits to leave out so that buckets of equal width split ``rows`` into parts of about ``BUCKET_ROWS``.

    Fewer rows make one bucket, so that later months still get buckets of their own.
    """
    low, high, n = rows.agg(F.min("message_id"), F.max("message_id"), F.count("*")).first()
    width = (high - low + 1) * BUCKET_ROWS // max(n, BUCKET_ROWS) if n else 1
    return min(62, max(0, width.bit_length() - 1))


def _bucket(shift: int) -> Column:
    return F.shiftright("message_id", shift)


def _outgrown(pieces: Pieces, rows: int) -> int:
    """From which piece on a bucket is written anew when ``rows`` rows join it; the number of pieces if none is."""
    newer = rows + sum(n for _, n in pieces)
    for i, (_, n) in enumerate(pieces):
        newer -= n
        if newer >= GROWTH * n:
            return i
    return len(pieces)


def merge_resolved(spark: SparkSession, store: str, rows: DataFrame) -> int:
    """Merge message rows that have their place already; returns the number of the manifest that holds.

    Without rows, nothing is written. One merge runs at a time; a second one that
    ends later fails instead of undoing the first.
    """
    version = _version(spark, store)
    shift, held = _manifest(spark, store, version) if version else (_shift(rows), {})
    touched = {r[0]: r[1] for r in rows.groupBy(_bucket(shift)).count().collect()}
    if not touched:
        return version
    kept, joined = {}, {}
    for bucket, n in touched.items():
        pieces = held.get(bucket, [])
        cut = _outgrown(pieces, n)
        kept[bucket], joined[bucket] = pieces[:cut], pieces[cut:]
    latest = rows.select(*inputs.MESSAGE_COLUMNS, PAYLOAD, F.lit(version + 1).cast("long").alias(_MERGE))
    if any(joined.values()):
        latest = latest.unionByName(_read_pieces(spark, store, joined))
    # Large buckets are cut into slices, so that many tasks share one; each slice becomes one file.
    largest = max(n + sum(m for _, m in joined[bucket]) for bucket, n in touched.items())
    slices = 1 + largest * 5 // BUCKET_ROWS
    dealt = latest.withColumns({"bucket": _bucket(shift), "_gw_slice": F.pmod(F.xxhash64("message_id"), F.lit(slices))})
    folder = uuid.uuid4().hex
    _latest(dealt, "bucket", "_gw_slice").drop("_gw_slice").write.partitionBy("bucket").parquet(f"{store}/data/{folder}")
    written = spark.read.parquet(f"{store}/data/{folder}").groupBy("bucket").count().collect()
    added = {int(r[0]): [*kept[int(r[0])], (folder, r[1])] for r in written}
    _write_manifest(spark, store, version + 1, shift, held | added)
    return version + 1


def merge_rows(
    spark: SparkSession, store: str, rows: DataFrame, prepared: DataFrame | None, tiers: DataFrame | None = None
) -> int:
    """Resolve message rows on ``prepared`` (or a ready tier table ``tiers``) and merge them into the store.

    Merging a version again replaces its place, so a rerun after a dictionary change
    takes effect.
    """
    return merge_resolved(spark, store, attach_match(rows, prepared, "hierarchical", tiers=tiers))


def merge_period(spark: SparkSession, store: str, msgs: DataFrame, period: str, prepared: DataFrame) -> int:
    """Merge one export period's rows into the store."""
    return merge_rows(spark, store, msgs.where(F.col("period") == period), prepared)


def mapped_view(state: DataFrame) -> DataFrame:
    """Messages whose latest version resolves, with the four place columns."""
    return expand_place(state.where(F.col(PAYLOAD).isNotNull()))

"""Near-duplicate documents by the Jaccard similarity of their word shingles, found exactly.

Sets are grouped into size bands. Within a band two similar sets differ in at
most ``d`` shingles, so when the shingle space is cut into more than ``d``
parts, at least one part holds the same shingles in both. Each set therefore
enters one tile per part, keyed by the part's content, and only sets that meet
in a tile are compared. A parity bitmap of each set bounds the overlap
from above; the pairs it lets through are settled by intersecting the sorted
shingle arrays of the whole texts.

Documents with equal sets are linked by a grouped minimum. Members of a tile are
then compared with its first document only, which joins a large group of near
copies in linear work. Pairs between tile members that are
still in different components are compared afterwards, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.components import components
from geoweave.llm.words import binary, hashed_texts, mix, shingles
from geoweave.operators.sizing import discard, materialize
from geoweave.sources.tables import read_table

#: A band's largest set over its smallest.
BAND_RATIO = 1.35
#: Bits of a set's parity bitmap. It can tell sets apart that differ in up to about half as many shingles.
BITMAP = 1024
_SIGNATURES = (
    "id long, n_shingles long, shared long, set_a long, set_b long, "
    + ", ".join(f"m{i} long" for i in range(BITMAP // 64))
)


@cache
def _spare_parts(differ: int, least: int) -> int:
    """Parts beyond ``differ + 1`` so that a set of ``least`` shingles hardly ever leaves more than these empty."""
    spare = 0
    while spare <= 2 * differ:
        parts = differ + 1 + spare
        load = least / parts
        empty = np.exp(-load)
        # Five standard deviations above the expected number of empty parts.
        need = int(parts * empty + 5 * np.sqrt(parts * empty * (1 - (1 + load) * empty)) + 1)
        if need <= spare:
            break
        spare = need
    return spare


class Bands:
    """Size bands for a threshold in percent, with the number of parts that each needs."""

    def __init__(self, percent: int):
        self.percent = percent
        self.low = [1]

    def _reach(self, size: int) -> None:
        while self.low[-1] <= size:
            self.low.append(max(self.low[-1] + 1, int(self.low[-1] * BAND_RATIO)))

    def of(self, size: int) -> list[tuple[int, int, int]]:
        """Bands in which a set of ``size`` may meet a set at least as large: (band, parts, spare parts)."""
        self._reach(size * 100 // self.percent + 1)
        found = []
        for band in range(int(np.searchsorted(self.low, size, side="right")) - 1, len(self.low) - 1):
            if size * 100 < self.percent * self.low[band]:
                break
            most = self.low[band + 1] - 1
            differ = (100 - self.percent) * 2 * most // (100 + self.percent)
            # Parts left empty by a set say nothing about it; spare parts make up for that many.
            spare = _spare_parts(differ, -(-self.percent * self.low[band] // 100)) if differ else 0
            found.append((band, differ + 1 + spare, spare))
        return found


def tiles_of(ordered: np.ndarray, bands: Bands) -> tuple[np.ndarray, int]:
    """Tile keys of a sorted shingle set, and in how many of them a similar set must be found as well."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(ordered + np.uint64(7)), dtype=np.uint64)))
    keys, shared = [], []
    for band, parts, spare in bands.of(len(ordered)):
        part = ((ordered >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        at = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(at))
        content = sums[at[full + 1]] - sums[at[full]]
        keys.append(mix(content + mix(full.astype(np.uint64) * np.uint64(4096) + np.uint64(band))))
        shared.append(max(1, 1 + spare - (parts - len(full))))
        if parts - len(full) > spare:
            keys.append(mix(np.array([band], dtype=np.uint64)))
    return np.concatenate(keys), min(shared)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    bands = Bands(percent)
    for batch in batches:
        rows = []
        for words in hashed_texts(binary(batch.column(1))):
            found = np.unique(shingles(words, size))
            bits = np.bincount((found & np.uint64(BITMAP - 1)).astype(np.int64), minlength=BITMAP).astype(np.uint8) & 1
            mask = np.packbits(bits).view(np.int64)
            sums = np.array([mix(found).sum(dtype=np.uint64), mix(~found).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((len(found), tiles_of(found, bands)[1] if len(found) else 0, *sums, *mask))
        table = np.array(rows, dtype=np.int64).reshape(-1, 4 + BITMAP // 64)
        names = ["id", "n_shingles", "shared", "set_a", "set_b", *(f"m{i}" for i in range(BITMAP // 64))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)], names=names)


def _tiles(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row (tile, id) for every tile that a text enters."""
    bands = Bands(percent)
    for batch in batches:
        for at, words in enumerate(hashed_texts(binary(batch.column(1)))):
            if len(words):
                keys, _ = tiles_of(np.unique(shingles(words, size)), bands)
                ids = pa.repeat(batch.column(0)[at], len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), ids], names=["tile", "id"])


def _overlaps(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text of a, text of b), the pairs whose shingle sets reach the threshold."""
    known: tuple[bytes | None, np.ndarray] = (None, np.zeros(0, np.uint64))
    for batch in batches:
        lefts, kept = binary(batch.column(2)), []
        for left, words in zip(lefts, hashed_texts(binary(batch.column(3))), strict=True):
            if left != known[0]:
                known = left, np.unique(shingles(next(hashed_texts([left])), size))
            other = np.unique(shingles(words, size))
            common = len(np.intersect1d(known[1], other, assume_unique=True))
            kept.append(100 * common >= percent * (len(known[1]) + len(other) - common))
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def _may_reach(percent: int) -> Column:
    """Whether sizes and bitmaps of ``x`` and ``y`` leave room for the threshold."""
    differ = sum((F.bit_count(F.col(f"x.m{i}").bitwiseXOR(F.col(f"y.m{i}"))) for i in range(BITMAP // 64)), F.lit(0))
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    overlap = F.least((both - differ) / 2, F.least("x.n_shingles", "y.n_shingles"))
    return overlap * (100 + percent) >= both * percent


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold on whole texts; only texts in a pair are moved."""
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right")).join(pairs, "b", "left_semi")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left")).join(pairs, "a", "left_semi")
    rows = pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
    return rows.mapInArrow(partial(_overlaps, size=size, percent=percent), "a long, b long")


def jaccard_groups(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """``id, n_shingles, component`` for every row: the smallest id reachable over similar sets.

    Two texts link when ``100 * |A and B| >= percent * |A or B|`` for their sets
    of ``size``-word shingles (lower-cased A-Z; words are runs of anything but
    ASCII white space; a shorter text is one shingle). Null and empty texts have
    no shingles and link with nothing. Ids should be unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    thin = materialize(texts.mapInArrow(partial(_signatures, size=size, percent=percent), _SIGNATURES))
    # All tiles together take more room than the texts: they go straight into their shuffle and are not stored first.
    tiles = texts.mapInArrow(partial(_tiles, size=size, percent=percent), "tile long, id long")
    by_tile = Window.partitionBy("tile").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = materialize(tiles.select("tile", "id", F.first("id").over(by_tile).alias("lead")).where("id <> lead"))

    # Equal sets link to the smallest id among them: their tiles may all be led by documents below the threshold.
    equal = thin.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    equal = materialize(equal.where("a < b").drop("b"))
    copies = thin.join(equal, ["set_a", "set_b"]).where("id <> a").select("a", F.col("id").alias("b"))

    first = members.select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    joined = first.join(thin.alias("y"), F.col("b") == F.col("y.id")).join(thin.alias("x"), F.col("a") == F.col("x.id"))
    differ = (F.col("x.set_a") != F.col("y.set_a")) | (F.col("x.set_b") != F.col("y.set_b"))
    pairs = materialize(joined.where(differ & _may_reach(percent)).select("a", "b"))
    links = materialize(copies.union(_links(pairs, texts, size, percent)))
    known = components(links)

    # Tile members that the first documents left apart.
    places = members.select("tile", "id").union(members.select("tile", "lead").distinct())
    placed = places.join(known, F.col("id") == F.col("node"), "left").select(
        "tile", "id", F.coalesce("component", "id").alias("component")
    )
    open_tiles = (
        placed.groupBy("tile")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("n > 2 and low < high")
        .select("tile")
    )
    apart = materialize(placed.join(open_tiles, "tile").join(thin, "id"))
    if not apart.isEmpty():
        # Equal sets are in one component already; the smallest id of each stands for it.
        apart = apart.join(apart.groupBy("set_a", "set_b").agg(F.min("id").alias("id")).select("id"), "id", "left_semi")
        more = (
            apart.alias("x")
            .join(apart.alias("y"), F.col("x.tile") == F.col("y.tile"))
            .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")))
            .where(_may_reach(percent))
            .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
            .agg(F.count("*").alias("n"), F.max(F.greatest("x.shared", "y.shared")).alias("shared"))
            .where("n >= shared")
            .select("a", "b")
            .join(pairs, ["a", "b"], "left_anti")
        )
        more = materialize(_links(materialize(more), texts, size, percent))
        if not more.isEmpty():
            known = components(links.union(more))
    discard(members, equal, pairs)
    return thin.join(known, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and the group of near copies it belongs to.

    Three-word shingles, similarity of at least 0.9.
    """
    groups = jaccard_groups(read_table(spark, folder, "documents"), "doc_id", "text", size=3, percent=90)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))

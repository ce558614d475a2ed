"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted on all vectors by integer k-means, so the result is the
same on any cluster. Between rounds every part keeps its closest entries with
lower bounds on their distances, and one outer bound for all other entries
(Drake and Hamerly). When the codebooks have moved a little, most bounds still
prove that the old entry is the nearest; only the other parts are compared again,
in exact integers. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.sizing import broadcast_if_small, discard, materialize
from geoweave.sources.tables import read_table

#: Components become whole numbers in this many steps per unit.
SCALE = 256
#: Larger components would not keep squared distances exact in 64 bits.
LARGEST = float(1 << 16)
#: Of a codebook's entries, this share is kept with bounds at first.
KEPT_SHARE = 8
_PACKED = "id long, group string, vector binary"
_STATE = _PACKED + ", code binary, error long, entries binary, bounds binary, needed int"


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Vectors of ``width`` usable components as packed whole numbers; others are left out."""
    for batch in batches:
        column = batch.column(2)
        whole = np.diff(column.offsets.to_numpy()) == width
        rows = np.flatnonzero(whole & column.is_valid().to_numpy(zero_copy_only=False))
        taken = batch.take(pa.array(rows))
        values = taken.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
        usable = (np.abs(values) < LARGEST).all(axis=1)  # false for null and non-finite components too
        numbers = np.floor(values[usable] * SCALE).astype(np.int32)
        taken = taken.filter(pa.array(usable))
        packed = pa.array([row.tobytes() for row in numbers], pa.binary())
        yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), packed], names=["id", "group", "vector"])


def _stacked(column: pa.Array, dtype: type, parts: int) -> np.ndarray:
    """A column of packed numbers as rows of ``parts`` equal runs."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values.reshape(len(column), parts, -1) if len(column) else np.zeros((0, parts, 1), dtype)


def _ranked(values: np.ndarray, book: np.ndarray, entries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest of each row's ``entries`` and their squared distances; ties go to the lower entry."""
    squares = ((values[:, None, :] - book[entries]) ** 2).sum(axis=2)
    order = np.lexsort((entries, squares), axis=1)[:, :count]
    return np.take_along_axis(entries, order, axis=1), np.take_along_axis(squares, order, axis=1)


def _below(squares: np.ndarray) -> np.ndarray:
    """Distances as 32-bit numbers that are never above the true ones."""
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(-np.inf))


def compare_all(values: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``kept`` nearest entries of each row, bounds for these and for all others, and the least squared distance."""
    every = np.broadcast_to(np.arange(len(book)), (len(values), len(book)))
    entries, squares = _ranked(values, book, every, kept + 1)
    bounds = np.full((len(values), kept + 1), np.inf, np.float32)
    bounds[:, : squares.shape[1]] = _below(squares)
    return entries[:, :kept], bounds, squares[:, 0]


def compare_unsure(
    values: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``compare_all`` after the entries have ``moved``, and how many entries each row had to look at."""
    kept = entries.shape[1]
    entries, bounds = entries.astype(np.int64), bounds - np.append(moved[entries], np.full((len(values), 1), moved.max()), axis=1)
    bounds = np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))
    squares = ((values - book[entries[:, 0]]) ** 2).sum(axis=1)
    reach = np.sqrt(squares) * (1 + 1e-9)
    needed = 1 + (bounds[:, 1:] <= reach[:, None]).sum(axis=1)
    outside = bounds[:, -1] <= reach
    rows = np.flatnonzero((needed > 1) & ~outside)
    if len(rows):
        entries[rows], found = _ranked(values[rows], book, entries[rows], kept)
        bounds[rows, :-1], squares[rows] = _below(found), found[:, 0]
    rows = np.flatnonzero(outside)
    if len(rows):
        entries[rows], bounds[rows], squares[rows] = compare_all(values[rows], book, kept)
        needed[rows] = len(book)
    return entries, bounds, squares, needed


def _assign(
    batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, kept: int
) -> Iterator[pa.RecordBatch]:
    """Give every part its nearest entry of ``books`` (part, entry, position)."""
    parts = len(books)
    for batch in batches:
        vectors = _stacked(batch.column("vector"), np.int32, parts).astype(np.int64)
        found = []
        if moved is None:
            found = [(*compare_all(vectors[:, p], books[p], kept), np.ones(len(vectors), np.int64)) for p in range(parts)]
        else:
            entries = _stacked(batch.column("entries"), np.uint8, parts)
            bounds = _stacked(batch.column("bounds"), np.float32, parts)
            if kept < entries.shape[2]:  # what is no longer kept falls under the outer bound
                bounds = np.append(bounds[:, :, :kept], bounds[:, :, kept:].min(axis=2, keepdims=True), axis=2)
                entries = entries[:, :, :kept]
            for p in range(parts):
                found.append(compare_unsure(vectors[:, p], books[p], moved[p], entries[:, p], bounds[:, p]))
        entries, bounds, squares, needed = (np.stack(x, axis=1) for x in zip(*found, strict=True))
        entries = entries.astype(np.uint8)

        def packed(rows: np.ndarray) -> pa.Array:
            return pa.array([row.tobytes() for row in rows], pa.binary())

        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(name) for name in ("id", "group", "vector")),
                packed(entries[:, :, 0]),
                pa.array(squares.sum(axis=1), pa.int64()),
                packed(entries),
                packed(bounds.astype(np.float32)),
                pa.array(needed.max(axis=1), pa.int32()),
            ],
            names=["id", "group", "vector", "code", "error", "entries", "bounds", "needed"],
        )


def _sums(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """Per part and entry the sum and number of its rows, once per task."""
    parts, size, width = shape
    totals, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
    for batch in batches:
        vectors, codes = _stacked(batch.column(0), np.int32, parts), _stacked(batch.column(1), np.uint8, parts)
        at = (codes[:, :, 0] + np.arange(parts) * size).ravel()
        np.add.at(totals, at, vectors.reshape(-1, width))
        counts += np.bincount(at, minlength=parts * size)
    used = np.flatnonzero(counts)
    columns = [pa.array(used, pa.int64()), pa.array(counts[used], pa.int64()), pa.array(totals[used].tolist(), pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays(columns, names=["entry", "n", "total"])


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of its parts; unused ones stay."""
    sums = state.select("vector", "code").mapInArrow(partial(_sums, shape=books.shape), "entry long, n long, total array<long>")
    width = books.shape[2]
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    flat = books.reshape(-1, width).copy()
    for row in sums.groupBy("entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        flat[row["entry"]] = np.array(row["total"]) // row["n"]
    return flat.reshape(books.shape)


def vector_codes(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    group_col: str | None = None,
    parts: int = 16,
    size: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``id, group, code, error`` of every usable vector, and the codebooks (part, entry, position).

    ``code`` has one byte per part, ``error`` is the squared distance to what the
    code stands for, in steps of 1/256. The codebooks (``size`` entries, at most
    256) start as the vectors with the smallest ids and move ``rounds`` times.
    Vectors take part if all components are finite and below 65,536 in size, and if
    they have the most frequent length among those that ``parts`` divides.
    Rows that share an id each get their own code. Without any vector the result
    and the codebooks are empty.
    """
    group = F.lit(None) if group_col is None else F.col(group_col)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), group.cast("string").alias("group"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where("id is not null and vector is not null")
    widths = rows.groupBy(F.size("vector").alias("width")).count().where((F.col("width") > 0) & (F.col("width") % parts == 0))
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else parts
    packed = materialize(rows.mapInArrow(partial(_pack, width=width), _PACKED))
    first = [np.frombuffer(row["vector"], np.int32) for row in packed.orderBy("id", "vector").limit(size).collect()]
    books = np.array(first, np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    if not first:
        return packed.selectExpr("id", "group", "vector as code", "0L as error"), books

    kept, moved, state = max(1, len(first) // KEPT_SHARE), None, packed
    for turn in range(rounds + 1):
        state, before = state.mapInArrow(partial(_assign, books=books, moved=moved, kept=kept), _STATE), state
        if turn == rounds:
            state = materialize(state.select("id", "group", "code", "error"))
        else:
            state = materialize(state)
            old, books = books, _moved_books(state, books)
            moved = np.sqrt(((books - old) ** 2).sum(axis=2)) * (1 + 1e-9)
        discard(before)
        if 0 < turn < rounds:
            most = state.agg(F.percentile_approx("needed", 0.9)).first()[0]
            kept = min(kept, max(1, most))
    return state, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries as decimal numbers, by part, entry and position."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with the error that compression leaves in it and in all of its label."""
    codes, books = vector_codes(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    by_label = codes.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(by_label), F.col("group").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"),
    )

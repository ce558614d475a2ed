"""Nearest vectors by cosine with an inverted multi-index.

Both halves of the vectors are quantised separately, so a pair of small
codebooks makes many cells. A query visits cells in the order of their summed
distances, kept in a heap, until they hold a given share of all vectors, and the
vectors found are ranked by their exact cosine. Every vector is indexed; only
the codebooks come from a bounded sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.operators.sizing import materialize
from geoweave.sources.tables import read_table

#: Vectors the codebooks are fitted on, at most.
SAMPLE_ROWS = 10_000
#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 4096


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``rows`` by Lloyd's method, from evenly spread starting rows."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(size, len(centres))).astype(int)].copy()
    for _ in range(rounds):
        nearest = distances(rows, centres).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = rows[nearest == i].mean(axis=0)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, without the rows' own constant part."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many vectors each cell holds."""

    left: np.ndarray
    right: np.ndarray
    held: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        first, second = distances(rows[:, :half], self.left), distances(rows[:, half:], self.right)
        return first.argmin(axis=1) * len(self.right) + second.argmin(axis=1)

    def visit(self, row: np.ndarray, wanted: int) -> np.ndarray:
        """Whether each cell is visited: nearest pairs of centroids first, until they hold ``wanted`` vectors."""
        half = self.left.shape[1]
        first, second = distances(row[None, :half], self.left)[0], distances(row[None, half:], self.right)[0]
        by_first, by_second = first.argsort(), second.argsort()
        heap = [(first[by_first[0]] + second[by_second[0]], 0, 0)]
        visited, found = np.zeros(len(self.held), dtype=bool), 0
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            cell = by_first[i] * len(second) + by_second[j]
            visited[cell] = True
            found += self.held[cell]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
        return visited

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each cell its first block and number of blocks: large cells are split, small ones share a block."""
        shares = np.maximum(1, -(-self.held // BLOCK_ROWS))
        first, block, filled = np.zeros(len(self.held), np.int64), 0, 0
        for cell, held in enumerate(self.held.tolist()):
            if filled and filled + held > BLOCK_ROWS:
                block, filled = block + 1, 0
            first[cell] = block
            filled += held
            if shares[cell] > 1:
                block, filled = block + int(shares[cell]), 0
        return first, shares


def unit_rows(column: list[bytes]) -> np.ndarray:
    """Packed vectors as rows of length one."""
    rows = np.frombuffer(b"".join(column), dtype=np.float64).reshape(len(column), -1)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.array(v, dtype=np.float64).tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "vector"])


def _place(batches: Iterator[pa.RecordBatch], index: MultiIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1).to_pylist()
        cells = index.cells(unit_rows(vectors)) if vectors else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["id", "vector", "cell"])


def _visits(batches: Iterator[pa.RecordBatch], index: MultiIndex, wanted: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1).to_pylist()
        visited = [np.packbits(index.visit(row, wanted)).tobytes() for row in unit_rows(vectors)] if vectors else []
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visited, pa.binary())], names=["id", "vector", "cells"])


def _nearest(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of each query in a pair of blocks, among the cells that it visits."""
    found = []
    if len(queries) and len(entries):
        entries = entries.sort_values("id")
        ids, cells = entries["id"].to_numpy(), entries["cell"].to_numpy()
        scores = unit_rows(list(queries["vector"])) @ unit_rows(list(entries["vector"])).T
        for query, visited, row in zip(queries["id"], queries["cells"], scores, strict=True):
            seen = np.unpackbits(np.frombuffer(visited, np.uint8))[cells] == 1
            at = np.flatnonzero(seen)
            if len(at) > k:
                at = at[row[at] >= np.partition(row[at], -k)[-k]]
            at = at[np.lexsort((ids[at], -row[at]))][:k]
            found.append(pd.DataFrame({"query": query, "found": ids[at], "score": row[at]}))
    return pd.concat(found) if found else pd.DataFrame({"query": [], "found": [], "score": []})


def nearest_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, is_query: str, k: int = 5, codes: int = 32, share: float = 0.6
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows nearest to each query row by cosine, itself excluded.

    ``is_query`` is an SQL condition that marks the query rows. Each query looks
    at the cells that hold the nearest ``share`` of all distinct vectors; with
    well-separated vectors a few hundredths find nearly all neighbours, while
    almost random ones need half. Equal scores rank by smaller id. Vectors that
    are null, zero or hold null or non-finite components take no part. Equal
    vectors are compared once, and only as many of them as can be in a result.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.where("id is not null and vector is not null").where(~odd & F.exists("vector", lambda x: x != 0))

    # Of equal vectors, the k + 1 smallest ids can be in a result; the smallest stands for all.
    by_vector = Window.partitionBy("vector").orderBy("id")
    few = rows.select("id", "vector").withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
    copies = materialize(few.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")))
    packed = materialize(copies.select("id", "vector").mapInArrow(_pack, "id long, vector binary"))
    sample = unit_rows([r.vector for r in packed.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()] or [b""])
    half = sample.shape[1] // 2
    index = MultiIndex(fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes))
    placed = materialize(packed.mapInArrow(partial(_place, index=index), "id long, vector binary, cell long"))
    index.held = np.zeros(len(index.left) * len(index.right), np.int64)
    for row in placed.groupBy("cell").count().collect():
        index.held[row["cell"]] = row["count"]
    wanted = max(k + 1, int(np.ceil(share * index.held.sum())))

    first, shares = index.blocks()
    by_cell = spark.createDataFrame(
        [(i, int(a), int(b)) for i, (a, b) in enumerate(zip(first, shares, strict=True))], "cell long, first long, shares long"
    )
    asking = materialize(
        rows.where("asks").join(copies.select("vector", F.col("id").alias("same")), "vector").select("id", "same")
    )
    questions = packed.join(asking.select(F.col("same").alias("id")).distinct(), "id")
    questions = materialize(questions.select("id", "vector").mapInArrow(
        partial(_visits, index=index, wanted=wanted), "id long, vector binary, cells binary"
    ))
    sets = max(1, -(-questions.count() // BLOCK_ROWS))
    n_blocks = int((first + shares).max())
    entries = placed.join(F.broadcast(by_cell), "cell").select(
        "id", "vector", "cell",
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("shares"))).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("asked"),
    )
    questions = questions.select(
        "id", "vector", "cells",
        F.pmod(F.xxhash64("id"), F.lit(sets)).cast("int").alias("asked"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"),
    )
    scored = (
        questions.groupBy("asked", "block")
        .cogroup(entries.groupBy("asked", "block"))
        .applyInPandas(lambda q, e: _nearest(q, e, k + 1), "query long, found long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    scored = materialize(scored.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n"))

    each = scored.join(copies.select(F.col("id").alias("found"), F.explode("ids").alias("vec_id")), "found")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asking.select(F.col("id").alias("query_id"), F.col("same").alias("query"))
        .join(each, "query")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "vec_id % 50 = 0")

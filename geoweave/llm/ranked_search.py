"""The best matching texts for each query text, found with bit-sliced Bloom signatures.

Every block of texts is stored as bit slices: one row of bits per hash place, one
column per text. The slices of a query word, combined by "and", mark all texts
that may hold the word, and a few that don't. A word that a text repeats is also
entered for two, four and more occurrences. Adding up the words' weights over the
marked texts therefore gives an upper bound on each text's score, without reading
the text. The exact scores of the few texts with the highest bounds set a limit
for each query; all texts whose bound reaches it are then scored exactly, so that
no better text can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoweave.llm.words import LETTERS, binary, hash_words, hashed_texts, mix
from geoweave.operators.sizing import broadcast_if_small, discard, materialize
from geoweave.sources.tables import read_table

#: A word is entered into a text's signature once for each of these numbers of occurrences that it reaches.
TIMES = np.array([1, 2, 4, 8, 16])
#: Bits set for each entry, and slices per entry of a block's fullest text: at most about one word in 400 is marked wrongly.
PROBES, SLICES = 5, 14
#: Texts whose signatures are sliced together, and bits of such a block, at most.
BLOCK_TEXTS, BLOCK_BITS = 1024, 1 << 25
#: For each text wanted, so many with the highest bounds are scored to find a query's limit.
TRIED = 5
#: Queries that one pass over the signatures answers.
QUERIES_AT_ONCE = 1000
_INDEX = "ids array<long>, sizes array<long>, n_slices long, slices binary"


def _places(words: np.ndarray, level: int, n_slices: int) -> np.ndarray:
    """The slices of each word (rows) for the given number of occurrences."""
    spread = mix(words + np.uint64(level))
    start, step = spread & np.uint64(0xFFFFFFFF), (spread >> np.uint64(32)) | np.uint64(1)
    return ((start[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(n_slices)).astype(np.int64)


def _block(texts: list[tuple]) -> dict:
    """The signatures of some texts (entries, id, size, words, counts) as bit slices."""
    n_slices = max(64, SLICES * max(text[0] for text in texts))
    bits = np.zeros((n_slices, len(texts)), dtype=bool)
    for column, (_, _, _, words, counts) in enumerate(texts):
        for level, times in enumerate(TIMES):
            bits[_places(words[counts >= times], level, n_slices), column] = True
    packed = np.packbits(bits, axis=1).tobytes()
    return {"ids": [t[1] for t in texts], "sizes": [t[2] for t in texts], "n_slices": n_slices, "slices": packed}


def _blocks(texts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts with about as many entries each, so that no signature is mostly empty."""
    texts.sort(key=lambda text: text[:2], reverse=True)
    while texts:
        count = min(BLOCK_TEXTS, max(1, BLOCK_BITS // (SLICES * max(7, texts[0][0]))))
        block, texts = _block(texts[:count]), texts[count:]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(block.values(), kinds, strict=True)], names=list(block))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, texts = 0, []
    for batch in batches:
        for number, hashes in zip(batch.column(0).to_pylist(), hashed_texts(binary(batch.column(1)), LETTERS), strict=True):
            if not len(hashes):
                continue
            words, counts = np.unique(hashes, return_counts=True)
            entries = int((counts[:, None] >= TIMES).sum())
            texts.append((entries, number, len(hashes), words, counts))
            held += entries
            if held > 1 << 21:
                yield from _blocks(texts)
                held, texts = 0, []
    yield from _blocks(texts)


def _holders(batches: Iterator[pa.RecordBatch], words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each of the sorted ``words``, how many of a task's texts hold it."""
    counts = np.zeros(len(words) + 1, np.int64)
    for batch in batches:
        for hashes in hashed_texts(binary(batch.column(0)), LETTERS):
            at = np.searchsorted(words, hashes)
            at[at == len(words)] = 0
            counts[np.unique(at[words[at] == hashes])] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], names=["word", "n"])


@dataclass
class Queries:
    """The words of some queries with their weights, and the average text's length as texts and words."""

    words: np.ndarray
    weights: np.ndarray
    #: For each query its words, as places in ``words``, and how often it has each.
    asked: list[tuple[np.ndarray, np.ndarray]]
    n_texts: int
    n_words: int

    def worth(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a word adds for each unit of weight if a text of so many words has it so many times."""
        longer = 25 + 75 * sizes * self.n_texts // self.n_words
        return 1_000_000_000 * times // (1000 * times + 8 * longer)

    def bounds(self, sizes: np.ndarray, n_slices: int, slices: bytes) -> Iterator[np.ndarray]:
        """For each query an upper bound on the score of every text of a block."""
        rows = np.frombuffer(slices, np.uint8).reshape(n_slices, -1)
        worth = np.zeros((len(self.words), len(sizes)), np.float32)
        left, packed = np.arange(len(self.words)), np.uint8(255)
        for level, times in enumerate(TIMES):
            packed = packed & np.bitwise_and.reduce(rows[_places(self.words[left], level, n_slices)], axis=1)
            some = packed.any(axis=1)
            left, packed = left[some], packed[some]
            marked = np.unpackbits(packed, axis=1, count=len(sizes)).astype(bool)
            # It occurs less often than the next number, for which it is entered separately.
            most = 2 * times - 1 if level + 1 < len(TIMES) else int(sizes.max())
            worth[left] = np.where(marked, self.worth(np.int64(most), sizes).astype(np.float32), worth[left])
        for places, counts in self.asked:
            # The margin covers rounding.
            yield (self.weights[places] * counts).astype(np.float32) @ worth[places] * np.float32(1.00001)

    def score(self, query: int, size: int, words: np.ndarray, counts: np.ndarray) -> int:
        """The exact score of a text with the given distinct words."""
        places, asked = self.asked[query]
        at = np.searchsorted(words, self.words[places])
        at[at == len(words)] = 0
        found = words[at] == self.words[places]
        worth = self.worth(counts[at[found]], np.int64(size))
        return int((self.weights[places[found]] * asked[found] * worth).sum())


def _highest(batches: Iterator[pa.RecordBatch], queries: Queries, k: int, limits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``query, id, bound`` of the texts that may reach a query's limit; without limits, each block's ``k`` highest bounds."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = np.array(row["ids"]), np.array(row["sizes"])
            found = []
            for query, bounds in enumerate(queries.bounds(sizes, row["n_slices"], row["slices"])):
                if limits is None:
                    at = np.argpartition(-bounds, k - 1)[:k] if len(bounds) > k else np.arange(len(bounds))
                    at = at[bounds[at] > 0]
                else:
                    at = np.flatnonzero((bounds >= limits[query]) & (bounds > 0))
                found.append((np.full(len(at), query), ids[at], bounds[at].astype(np.float64)))
            columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "bound"])


def _score(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        texts = hashed_texts(binary(batch.column("text")), LETTERS)
        for number, asked, hashes in zip(batch.column("id").to_pylist(), batch.column("asked").to_pylist(), texts, strict=True):
            words, counts = np.unique(hashes, return_counts=True)
            if len(words):
                found += [(query, number, queries.score(query, len(hashes), words, counts)) for query in asked]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])


def _best(scored: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact(texts: DataFrame, wanted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, id, score, rank``: the ``k`` best of the ``wanted`` pairs of query and text by exact score."""
    by_text = materialize(wanted.groupBy("id").agg(F.collect_set("query").alias("asked")))
    rows = texts.join(broadcast_if_small(by_text), "id").select("id", "text", "asked")
    scored = rows.mapInArrow(partial(_score, queries=queries), "query long, id long, score long").where("score > 0")
    best = materialize(_best(scored, "score", k))
    discard(by_text)
    return best


def _weighted(texts: DataFrame, queries: list[bytes], n_texts: int, n_words: int) -> Queries:
    """Weights follow from how many texts hold each word of the queries."""
    hashed = [np.unique(hash_words(query, LETTERS)[2], return_counts=True) for query in queries]
    words = np.unique(np.concatenate([words for words, _ in hashed]))
    counts = np.zeros(len(words), np.int64)
    if len(words):
        holders = texts.select("text").mapInArrow(partial(_holders, words=words), "word long, n long")
        for row in holders.groupBy("word").agg(F.sum("n").alias("n")).collect():
            counts[row["word"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
    return Queries(words, weights, [(np.searchsorted(words, w), n) for w, n in hashed], n_texts, n_words)


def best_texts(
    texts: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id: str, query_text: str, k: int = 10
) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` texts that score highest, above 0, ties by smaller id.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    A text scores for each word of the query, repeats included, by how rare the word
    is, how often the text has it and how long the text is (BM25 in whole numbers).
    Null and empty texts count for nothing, queries without words have no rows.
    Rows without an id are left out; rows that share one are ranked as texts of
    their own, and so are repeated queries.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text <> ''")
    index = materialize(texts.mapInArrow(_index, _INDEX))
    total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    kind = queries.select(F.col(query_id).alias("query_id")).schema[0].dataType.simpleString()
    found = spark.createDataFrame([], f"query_id {kind}, rank int, id long, score long")
    rows = queries.select(query_id, F.coalesce(F.col(query_text), F.lit(""))).toLocalIterator()
    for some in batched(rows if total[0] else (), QUERIES_AT_ONCE):
        asked = _weighted(texts, [text.encode() for _, text in some], *total)
        pairs = "query long, id long, bound double"
        first = _best(index.mapInArrow(partial(_highest, queries=asked, k=TRIED * k, limits=None), pairs), "bound", TRIED * k)
        limits = np.zeros(len(some))
        for row in _exact(texts, first, asked, k).where(F.col("rank") == k).collect():
            limits[row["query"]] = row["score"]
        reach = index.mapInArrow(partial(_highest, queries=asked, k=k, limits=limits), pairs)
        names = spark.createDataFrame([(i, number) for i, (number, _) in enumerate(some)], f"query long, query_id {kind}")
        best = _exact(texts, reach, asked, k).join(F.broadcast(names), "query")
        found = found.union(best.select("query_id", "rank", "id", "score"))
    return found


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    best = best_texts(docs, "doc_id", "text", items, "item_id", "text")
    return best.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

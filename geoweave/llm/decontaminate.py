"""Find passages of benchmark items in whole texts, exact or slightly changed.

Each text is read in windows as long as the item. A window's SimHash fingerprint
is compared with the item's in four blocks: fingerprints within the radius agree
in at least one block up to a quarter of it. Windows that pass are settled by
the exact weighted similarity of their word shingles. A window without a single
shingle of the item has similarity 0, so only windows around shared shingles are
fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.words import LETTERS, binary, hashed_texts, shingles
from geoweave.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Windows at the similarity threshold differ from their item in about 10 of 64 bits; 24 is five deviations more.
RADIUS = 24
#: Items sent to the executors at a time. More items take more passes over the texts.
BLOCK_ITEMS = 20_000


def fingerprint(found: np.ndarray) -> np.ndarray:
    """64-bit SimHash of shingle hashes, as four 16-bit blocks; repeated shingles weigh more."""
    bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(found)).view(np.uint16)


def within_radius(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two fingerprints differ in at most ``RADIUS`` bits."""
    apart = np.bitwise_count(x ^ y)
    return bool(apart.min() <= RADIUS // len(x) and apart.sum() <= RADIUS)


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists: shared over total occurrences."""
    keys, places = np.unique(np.concatenate((x, y)), return_inverse=True)
    a, b = np.bincount(places[: len(x)], minlength=len(keys)), np.bincount(places[len(x) :], minlength=len(keys))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class Items:
    """Benchmark items by their shingles."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids = ids
        self.words = [len(w) for w in hashed_texts(texts, LETTERS)]
        self.shingles = [shingles(w, SHINGLE_WORDS) for w in hashed_texts(texts, LETTERS)]
        self.prints = [fingerprint(s) if len(s) else None for s in self.shingles]
        sizes = [len(s) for s in self.shingles]
        keys = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(ids)), sizes)[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])[order]

    def find(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``item id, first word, words, similarity`` of the best window of each item in a text."""
        found = shingles(words, SHINGLE_WORDS)
        low = np.searchsorted(self.keys, found)
        hits = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == found) if len(self.keys) else []
        windows = set()
        for at in hits:
            high = np.searchsorted(self.keys, found[at], side="right")
            windows.update(
                (int(self.item[i]), max(0, int(at - self.offset[i]))) for i in range(low[at], high)
            )
        best: dict[int, tuple[float, int]] = {}
        for item, start in windows:
            window = found[start : start + len(self.shingles[item])]
            if within_radius(fingerprint(window), self.prints[item]):
                score = similarity(window, self.shingles[item])
                if score >= SIMILARITY:
                    best[item] = max(best.get(item, (0.0, 0)), (score, -start))
        return [(self.ids[i], -start, self.words[i], score) for i, (score, start) in sorted(best.items())]


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Broadcast]:
    """The benchmark in blocks of at most ``BLOCK_ITEMS``, each sent to the executors."""
    send = benchmark.sparkSession.sparkContext.broadcast
    ids, texts = [], []
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        ids.append(item)
        texts.append(text.encode())
        if len(ids) == BLOCK_ITEMS:
            yield send(Items(ids, texts))
            ids, texts = [], []
    yield send(Items(ids, texts))


def _passages(batches: Iterator[pa.RecordBatch], items: Broadcast) -> Iterator[pa.RecordBatch]:
    names = ["id", "item_id", "first_word", "n_words", "similarity"]
    kinds = [pa.int64()] * 4 + [pa.float64()]
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = hashed_texts(binary(batch.column(1)), LETTERS)
        rows = [(i, *found) for i, words in zip(ids, texts, strict=True) for found in items.value.find(words)]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def benchmark_passages(
    docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str
) -> DataFrame:
    """``id, item_id, first_word, n_words, similarity`` for every item that a text holds, at its best place.

    Words are letters, digits and non-ASCII characters, compared without case
    and punctuation. An item of under five words is found only in texts that
    consist of it; null and empty items and texts match nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    schema = "id long, item_id long, first_word long, n_words long, similarity double"
    found = [
        rows.mapInArrow(partial(_passages, items=items), schema)
        for items in item_blocks(benchmark, item_col, item_text_col)
    ]
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole


def _clean(batches: Iterator[pa.RecordBatch], items: Broadcast, at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = hashed_texts(binary(batch.column(at)), LETTERS)
        yield batch.filter(pa.array([not items.value.find(words) for words in texts], pa.bool_()))


def without_benchmark(
    docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str
) -> DataFrame:
    """The rows of ``docs`` whose texts hold no passage of the benchmark, unchanged."""
    for items in item_blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(partial(_clean, items=items, at=docs.columns.index(text_col)), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and similarity of each."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return benchmark_passages(docs, "doc_id", "text", benchmark, "item_id", "text").withColumnRenamed("id", "doc_id")

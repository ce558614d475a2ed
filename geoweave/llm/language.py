"""Tell the language of whole texts with a sparse logistic regression on character n-grams.

Texts become hashed runs of one to three letters, weighted by inverse document
frequency over all labelled documents. The model is multinomial, trained with
follow-the-regularised-leader steps under an elastic-net penalty on a bounded
sample of them, and its probabilities are calibrated with a temperature on rows
held back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.sources.tables import read_table

BUCKETS = 1 << 15
#: Labelled documents the weights are fitted on, at most; document frequencies count all of them.
TRAINING_ROWS = 3000
UNKNOWN = "und"
_PIECE = 1 << 17


def _letter(code: int) -> int:
    """A character's lower-case form, or a space where it is no letter."""
    return ord(chr(code).lower()[0]) if chr(code).isalpha() else 32


#: The letters of the basic plane.
_TABLE = np.array([_letter(code) for code in range(1 << 16)], dtype=np.uint32)


def _codes(text: str) -> np.ndarray:
    """Lower-case letters of a text as numbers, other characters as spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    beyond = codes >= len(_TABLE)
    letters = _TABLE[np.minimum(codes, len(_TABLE) - 1)]
    if beyond.any():
        found, places = np.unique(codes[beyond], return_inverse=True)
        letters[beyond] = np.array([_letter(int(code)) for code in found], dtype=np.uint32)[places]
    return letters


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's runs of one to three letters, and their counts.

    Runs of other characters count as one space. Long texts are counted in
    pieces that overlap by two characters. A text without letters has none.
    """
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _PIECE):
        codes = np.concatenate(([np.uint32(32)], _codes(text[start : start + _PIECE + 2]), [np.uint32(32)]))
        spaces = codes == 32
        codes = codes[~(spaces & np.concatenate(([False], spaces[:-1])))]
        if len(codes) < 2:
            continue
        run, hashed = np.zeros(len(codes), dtype=np.uint32), []
        for n in range(1, 4):
            run = run[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :] + np.uint32(n)
            hashed.append(run)
        spread = np.concatenate(hashed) * np.uint32(0x85EBCA6B)
        counts += np.bincount((spread ^ (spread >> np.uint32(13))) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(BUCKETS, dtype=np.int64)
    rows = 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held[ngrams(text or "")[0]] += 1
            rows += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(-1, BUCKETS), pa.int64()), pa.array([rows, *held.tolist()], pa.int64())], names=["bucket", "n"]
    )


@dataclass
class LanguageModel:
    """Labels, weights by bucket and label, inverse document frequencies and the temperature."""

    labels: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = ngrams(text)
        values = counts * self.idf[found]
        return found, values / max(np.sqrt((values**2).sum()), 1e-12)

    def probabilities(self, found: np.ndarray, values: np.ndarray) -> np.ndarray:
        raw = values @ self.weights[found] / self.temperature
        raw = np.exp(raw - raw.max())
        return raw / raw.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely label and its probability; ``UNKNOWN`` and 0 without a letter."""
        found, values = self.features(text or "")
        if not len(found) or not self.labels:
            return UNKNOWN, 0.0
        chances = self.probabilities(found, values)
        best = int(chances.argmax())
        return self.labels[best], float(chances[best])


def fit(
    texts: list[str],
    labels: list[str],
    idf: np.ndarray,
    epochs: int = 4,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Fit the weights on four fifths of the rows and the temperature on the rest."""
    names = sorted(set(labels))
    model = LanguageModel(names, np.zeros((BUCKETS, len(names))), idf)
    rows = [(*model.features(text), names.index(label)) for text, label in zip(texts, labels, strict=True)]
    rows = [row for row in rows if len(row[0])]
    held, used = rows[::5], [row for i, row in enumerate(rows) if i % 5]
    pull, seen = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(used)):
            found, values, label = used[i]
            error = model.probabilities(found, values)
            error[label] -= 1
            step = values[:, None] * error
            total = seen[found] + step**2
            pull[found] += step - (np.sqrt(total) - np.sqrt(seen[found])) / alpha * model.weights[found]
            seen[found] = total
            shrunk = np.sign(pull[found]) * np.maximum(np.abs(pull[found]) - l1, 0)
            model.weights[found] = -shrunk / ((beta + np.sqrt(total)) / alpha + l2)
    losses = {}
    for temperature in np.geomspace(0.1, 4, 40):
        model.temperature = float(temperature)
        losses[model.temperature] = -sum(np.log(max(model.probabilities(f, v)[y], 1e-12)) for f, v, y in held)
    model.temperature = min(losses, key=losses.get) if held else 1.0
    return model


def train(labelled: DataFrame, id_col: str, text_col: str, label_col: str, limit: int = TRAINING_ROWS) -> LanguageModel:
    """Train on rows with a label and a text; the ``limit`` rows with the smallest hashed ids give the weights."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.where("label is not null and text is not null")
    counts = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long")
    held = {row.bucket: row.n for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    total = held.get(-1, 0)
    idf = np.array([np.log((1 + total) / (1 + held.get(i, 0))) + 1 for i in range(BUCKETS)])
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(limit)
    sample = rows.join(F.broadcast(chosen.distinct()), "id", "left_semi").withColumn("at", F.xxhash64("id"))
    found = sorted(sample.toLocalIterator(), key=lambda row: (row.at, row.label, row.text))[:limit]
    return fit([row.text for row in found], [row.label for row in found], idf)


def predicted(text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang, score>`` for a text column; null and letterless texts are ``UNKNOWN`` with score 0."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(text) for text in texts], columns=["lang", "score"])

    # Spark would copy a deterministic function into every filter on its result and predict each text again there.
    return predict.asNondeterministic()(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with a calibrated probability."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()), "doc_id", "text", "lang")
    found = docs.select("doc_id", predicted("text", model).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")

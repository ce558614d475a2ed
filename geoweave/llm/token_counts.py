"""Count greedy longest-match tokens of whole texts in linear time, without building the tokens.

The vocabulary is a trie with failure links. When no token continues with the
next byte, the link of the current node says where matching goes on after the
longest tokens have been cut off, and how many those were. Words are walked
through it together, each distinct word of a chunk once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.shared_arrays import SharedArrays, share
from geoweave.llm.words import binary, byte_table, chunks, hash_words, text_bounds
from geoweave.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
_AS_WRITTEN = byte_table(b" \t\n\x0b\x0c\r", lower=False)


def vocabulary_tokens(path: str) -> list[bytes]:
    """The tokens of a byte-level vocabulary file as raw bytes, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    value = {chr(b) if b in printable else chr(next(others)): b for b in range(256)}
    special = {t["content"] for t in described["added_tokens"]}
    return [bytes(map(value.__getitem__, token)) for token in described["model"]["vocab"] if token not in special]


def build_automaton(tokens: list[bytes]) -> dict[str, np.ndarray]:
    """Trie of ``tokens`` with failure links and the number of tokens each link cuts off.

    Every single byte must be a token, so any text can be matched. The root is
    node 0 and links to itself.
    """
    children: list[dict[int, int]] = [{}]
    is_token = [False]
    for token in tokens:
        node = 0
        for byte in token:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_token.append(False)
            node = children[node][byte]
        is_token[node] = True
    if len(children[0]) < 256:
        raise ValueError("the vocabulary must hold every single byte")
    link, cut = [0] * len(children), [0] * len(children)
    level = [0]
    while level:
        following = []
        for parent in level:
            for byte, node in children[parent].items():
                following.append(node)
                if is_token[node]:
                    cut[node] = 1
                    continue
                # The node's text without its longest leading tokens: go on from the parent's rest.
                rest, count = link[parent], cut[parent]
                while byte not in children[rest]:
                    rest, count = link[rest], count + cut[rest]
                link[node], cut[node] = children[rest][byte], count
        level = following
    edges = sorted((node * 256 + byte, child) for node, by in enumerate(children) for byte, child in by.items())
    keys, targets = np.array(edges, dtype=np.uint32).T
    return {"keys": keys, "targets": targets, "link": np.array(link), "cut": np.array(cut)}


def count_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: dict[str, np.ndarray]) -> np.ndarray:
    """Tokens of each word ``data[start:end]`` with a space before it, all words advancing together."""
    keys, targets, link, cut = (automaton[k] for k in ("keys", "targets", "link", "cut"))
    counts = np.zeros(len(starts), dtype=np.int64)
    space = targets[np.searchsorted(keys, np.uint32(32))]
    node, at, active = np.full(len(starts), space, dtype=np.uint32), starts.copy(), np.arange(len(starts))
    while len(active):
        over = at == ends[active]
        wanted = node * np.uint32(256) + data[np.minimum(at, len(data) - 1)]
        edge = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        forward = ~over & (keys[edge] == wanted)
        counts[active[~forward]] += cut[node[~forward]]
        node = np.where(forward, targets[edge], link[node])
        at = at + forward
        going = ~(over & (node == 0))
        node, at, active = node[going], at[going], active[going]
    return counts


def _counts(batches: Iterator[pa.RecordBatch], shared: SharedArrays) -> Iterator[pa.RecordBatch]:
    automaton = shared.open()
    for batch in batches:
        rows = []
        for chunk in chunks(binary(batch.column(1))):
            joined = b"\n".join(chunk)
            starts, ends, hashes = hash_words(joined, _AS_WRITTEN)
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            distinct = count_tokens(np.frombuffer(joined, np.uint8), starts[first], ends[first], automaton)
            total = np.concatenate(([0], np.cumsum(distinct[which])))
            bounds = np.concatenate(([0], text_bounds(chunk, starts)))
            rows.append(np.stack((np.diff(bounds), np.diff(total[bounds]))))
        words, tokens = np.concatenate([np.zeros((2, 0), np.int64), *rows], axis=1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(tokens)], ["id", "words", "tokens"])


def text_lengths(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``id, words, tokens`` for every row: words between ASCII white space, and their greedy token count.

    Each word is matched with a space before it, always taking the longest token
    next. Null and empty texts have no words and no tokens.
    """
    shared = share(docs.sparkSession, build_automaton(vocabulary_tokens(vocabulary)))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return rows.mapInArrow(partial(_counts, shared=shared), "id long, words long, tokens long")


def document_lengths(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document, to plan token budgets without encoding the corpus.

    ``vocabulary`` is the tokenizer file; by default the one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    lengths = text_lengths(read_table(spark, folder, "documents"), "doc_id", "text", path)
    return lengths.select(F.col("id").alias("doc_id"), F.col("words").alias("n_words"), F.col("tokens").alias("n_tokens"))

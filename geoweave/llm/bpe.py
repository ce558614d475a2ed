"""Encode whole texts with a public byte-pair vocabulary, and decode them again.

The most frequent words of the corpus are compiled into a minimal acyclic
automaton: words share prefixes and suffixes, and the numbers on its edges add
up to the word's row in a table of token ids. The arrays are memory-mapped on
the executors. Words outside it are merged by the vocabulary's merge ranks, many
words at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoweave.llm.shared_arrays import SharedArrays, share
from geoweave.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words compiled into the automaton. More of them cost driver memory, fewer cost merging; results are the same.
FREQUENT_WORDS = 60_000
_KNOWN_WORDS = 200_000
_GROUP_CHARS = 500_000

# Lower-cased text below U+0300 splits by this pattern as by the vocabulary's own; other text goes through the library.
_LETTERS = "a-zªµºß-öø-ˁˆ-ˑˠ-ˤˬˮ"
_DIGITS = "0-9²³¹¼-¾"
_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\x09-\x0d \x85\xa0{_LETTERS}{_DIGITS}]+"
)
_BEYOND = re.compile("[ȺȾ̀-\U0010ffff]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        described = json.loads(self.source)
        ids = dict(described["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        end, n = described["model"]["end_of_word_suffix"], len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        pairs = np.array([ids[a] * n + ids[b] for a, b in merges], dtype=np.uint32)
        order = np.argsort(pairs)
        characters = _byte_characters()
        self.arrays = {
            "pairs": pairs[order],
            "ranks": order.astype(np.uint32),
            "merged": np.array([ids[a + b] for a, b in merges], dtype=np.uint32)[order],
            "inner": np.array([ids[c] for c in characters], dtype=np.uint32),
            "final": np.array([ids[c + end] for c in characters], dtype=np.uint32),
        }


def merge_words(words: list[bytes], tables: dict[str, np.ndarray], n_tokens: int) -> list[bytes]:
    """Token ids of each word, as little-endian 32-bit numbers.

    In every word the neighbours of lowest rank merge first; each pass does one
    such merge in all words at once and looks up only the pairs it has changed.
    """
    if not words:
        return []
    known, ranks, merged = tables["pairs"], tables["ranks"], tables["merged"]
    none = np.uint32(np.iinfo(np.uint32).max)
    sizes = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    symbols = tables["inner"][data]
    last = np.cumsum(sizes) - 1
    symbols[last] = tables["final"][data[last]]
    owner = np.repeat(np.arange(len(words)), sizes)

    def look_up(at: np.ndarray) -> None:
        """Set rank and outcome of the pairs that start at the given places."""
        pairs = symbols[at].astype(np.uint32) * np.uint32(n_tokens) + symbols[at + 1]
        found = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        rank[at] = np.where((known[found] == pairs) & (owner[at] == owner[at + 1]), ranks[found], none)
        outcome[at] = merged[found]

    rank, outcome = np.full(len(symbols), none), np.zeros(len(symbols), np.uint32)
    look_up(np.arange(len(symbols) - 1))
    done_symbols, done_owners = [], []
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
        ended = best == none
        if ended.any():
            done_symbols.append(symbols[ended])
            done_owners.append(owner[ended])
            symbols, owner, rank, outcome, best = (x[~ended] for x in (symbols, owner, rank, outcome, best))
        chosen = np.flatnonzero(rank == best)
        if len(chosen) > 1 and (np.diff(chosen) == 1).any():
            # In a run of one repeated symbol, every second pair merges, from the left.
            run = np.cumsum(np.diff(chosen, prepend=-2) != 1)
            chosen = chosen[(np.arange(len(chosen)) - np.searchsorted(run, run)) % 2 == 0]
        symbols[chosen] = outcome[chosen]
        keep = np.ones(len(symbols), dtype=bool)
        keep[chosen + 1] = False
        symbols, owner, rank, outcome = symbols[keep], owner[keep], rank[keep], outcome[keep]
        new = chosen - np.arange(len(chosen))
        rank[new[new == len(symbols) - 1]] = none
        changed = np.concatenate((new[new > 0] - 1, new[new < len(symbols) - 1]))
        look_up(changed)
    owners = np.concatenate(done_owners)
    order = np.argsort(owners, kind="stable")
    ids = np.concatenate(done_symbols)[order].astype("<u4").tobytes()
    ends = (4 * np.cumsum(np.bincount(owners, minlength=len(words)))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def compile_lexicon(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton of sorted, distinct, non-empty words, as flat arrays.

    Edges are sorted by state and byte. ``skip`` is the number of words that
    sort before those behind the edge, so a word's skips add up to its row.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple] = []

    def register(edges: list, final: bool) -> int:
        key = (final, tuple(edges))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
        return registry[key]

    path: list[list] = [[[], False]]  # states on the path of the last word: edges, final
    last = b""
    for word in [*words, b""]:
        shared = len(os.path.commonprefix([word, last]))
        while len(path) > shared + 1:
            edges, final = path.pop()
            path[-1][0].append((last[len(path) - 1], register(edges, final)))
        path.extend([[], False] for _ in word[shared:])
        if word:
            path[-1][1] = True
        last = word
    start = register(*path[0])
    behind = np.zeros(len(states), dtype=np.int64)
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):  # targets come before the states that lead to them
        count = int(final)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(count)
            count += behind[target]
        behind[state] = count
    return {
        "edges": np.array(keys, dtype=np.uint32),
        "targets": np.array(targets, dtype=np.uint32),
        "skips": np.array(skips, dtype=np.uint32),
        "accepts": np.array([final for final, _ in states], dtype=np.uint32),
        "start": np.array([start], dtype=np.uint32),
    }


def find_words(words: list[bytes], lexicon: dict[str, np.ndarray]) -> np.ndarray:
    """Row of each word in the automaton's sorted word list, or -1; all words advance together."""
    rows = np.full(len(words), -1, dtype=np.int64)
    edges = lexicon["edges"]
    if not len(edges) or not words:
        return rows
    sizes = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    starts = np.cumsum(sizes) - sizes
    active, step = np.arange(len(words)), 0
    state, row = np.full(len(words), lexicon["start"][0], dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    while len(active):
        ended = sizes[active] == step
        whole = ended & (lexicon["accepts"][state] == 1)
        rows[active[whole]] = row[whole]
        active, state, row = active[~ended], state[~ended], row[~ended]
        wanted = state * 256 + data[starts[active] + step]
        at = np.minimum(np.searchsorted(edges, wanted.astype(np.uint32)), len(edges) - 1)
        found = edges[at] == wanted
        active, at = active[found], at[found]
        state, row = lexicon["targets"][at].astype(np.int64), row[found] + lexicon["skips"][at]
        step += 1
    return rows


class Encoder:
    """Turns texts into token ids and back, inside a task."""

    def __init__(self, shared: SharedArrays, tokens: list[str], special: dict[str, int], source: str):
        self.tables, self.tokens = shared.open(), tokens
        self.ids = self.tables["ids"].astype("<u4").tobytes()
        self.special = {k: np.array([i], dtype="<u4").tobytes() for k, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.library = Tokenizer.from_str(source)
        self.characters = {c: b for b, c in enumerate(_byte_characters())}
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words (and special tokens) of a text as the vocabulary's own rules make them."""
        words: list[str] = []
        for part in self.marks.split(text) if "<|" in text else [text]:
            if part in self.special:
                words.append(part)
            elif _BEYOND.search(part):
                normal = self.library.normalizer.normalize_str(part)
                pieces = self.library.pre_tokenizer.pre_tokenize_str(normal)
                words.extend(bytes(map(self.characters.__getitem__, piece)).decode() for piece, _ in pieces)
            else:
                words.extend(_WORD.findall(part.lower()))
        return words

    def learn(self, words: set[str]) -> None:
        """Look the words up in the automaton, and merge those that it lacks."""
        new = [w for w in words if w not in self.known]
        raw = [w.encode() for w in new]
        rows = find_words(raw, self.tables)
        hits = np.flatnonzero(rows >= 0)
        ends = self.tables["id_ends"].astype(np.int64) * 4
        places = zip(hits.tolist(), ends[rows[hits]].tolist(), ends[rows[hits] + 1].tolist(), strict=True)
        self.known.update((new[i], self.ids[start:end]) for i, start, end in places)
        missing = np.flatnonzero(rows < 0).tolist()
        merged = merge_words([raw[i] for i in missing], self.tables, len(self.tokens))
        self.known.update(zip([new[i] for i in missing], merged, strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for null."""
        group: list[list[str]] = []
        held = 0
        for i, text in enumerate(texts):
            group.append(self.split(text or ""))
            held += len(text or "")
            if held >= _GROUP_CHARS or i == len(texts) - 1:
                if len(self.known) > _KNOWN_WORDS:
                    self.known.clear()
                self.known.update(self.special)
                self.learn(set().union(*group))
                for words in group:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4")
                group, held = [], 0

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as written in the vocabulary, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(_WORD.findall((text or "").lower()))
            if len(counts) > _KNOWN_WORDS:
                yield flush()
                counts.clear()
    yield flush()


def frequent_words(docs: DataFrame, text_col: str, limit: int = FREQUENT_WORDS) -> list[bytes]:
    """The most frequent words over all texts, at most ``limit``, sorted."""
    counts = docs.select(text_col).mapInArrow(_count_words, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return sorted(row.word.encode() for row in top.collect())


def encoder(docs: DataFrame, text_col: str, vocabulary: str, limit: int = FREQUENT_WORDS) -> Callable[[], Encoder]:
    """Compile the corpus's frequent words and return what makes an ``Encoder`` inside a task."""
    spark, vocab = docs.sparkSession, Vocabulary(vocabulary)
    words = frequent_words(docs, text_col, limit)
    ids = merge_words(words, vocab.arrays, len(vocab.tokens))
    outputs = {"id_ends": np.cumsum([0, *map(len, ids)]) // 4, "ids": np.frombuffer(b"".join(ids), "<u4")}
    shared = share(spark, vocab.arrays | compile_lexicon(words) | outputs)
    described = spark.sparkContext.broadcast((vocab.tokens, vocab.special, vocab.source))
    return lambda: Encoder(shared, *described.value)


def _encode(batches: Iterator[pa.RecordBatch], make: Callable[[], Encoder]) -> Iterator[pa.RecordBatch]:
    coder = make()
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            ids = list(coder.encode(part.column(1).to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, values)], names=["id", "ids"]
            )


def encode(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``id, ids``: the token ids of every whole text, in order; none for null and empty texts."""
    make = encoder(docs, text_col, vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return rows.mapInArrow(partial(_encode, make=make), "id long, ids array<int>")


def _round_trip(batches: Iterator[pa.RecordBatch], make: Callable[[], Encoder]) -> Iterator[pa.RecordBatch]:
    coder = make()
    for batch in batches:
        rows = [
            (len(ids), sha256(ids.tobytes()).hexdigest(), sha256(coder.decode(ids).encode()).hexdigest())
            for ids in coder.encode(batch.column(1).to_pylist())
        ]
        columns = [pa.array(c) for c in zip(*rows, strict=True)] or [pa.array([])] * 3
        kinds = [pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(c.cast(k) for c, k in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return token counts and digests of ids and decoded text.

    ``vocabulary`` is the tokenizer file; by default the one in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    make = encoder(docs, "text", vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.mapInArrow(
        partial(_round_trip, make=make), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

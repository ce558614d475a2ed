"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy inside tasks.

Texts arrive in Arrow batches. They are worked through in chunks of about
``CHUNK_BYTES``, so a task's memory depends on its longest text, not on the
number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_ONE = np.uint64(1)


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """For each byte value its lower-case (A-Z) value plus one, or 0 where it separates words."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    return mix((np.arange(n, dtype=np.uint64) + _ONE) * np.uint64(0x9E3779B97F4A7C15)) | _ONE


def hash_words(data: bytes, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in ``data``; equal words have equal hashes anywhere."""
    values = table[np.frombuffer(data, dtype=np.uint8)]
    inside = np.zeros(len(values) + 2, dtype=np.int8)
    inside[1:-1] = values > 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    kept = values[values > 0].astype(np.uint64)
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    kept *= _weights(int(sizes.max()))[place]
    return starts, ends, mix(np.add.reduceat(kept, first) + sizes.astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    factors = _weights(size)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * factors[i]
    return mix(total)


def binary(column: pa.Array) -> Iterator[bytes | None]:
    """The strings of a batch as bytes, copied one at a time."""
    return (value.as_py() for value in column.cast(pa.large_binary()))


def chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in runs of about ``CHUNK_BYTES``; null becomes empty."""
    chunk: list[bytes] = []
    held = 0
    for text in texts:
        chunk.append(text or b"")
        held += len(chunk[-1])
        if held >= CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def text_bounds(chunk: list[bytes], starts: np.ndarray) -> np.ndarray:
    """Index of the first word (by ``starts``) after each text of a chunk joined by one byte."""
    return np.searchsorted(starts, np.cumsum([len(text) + 1 for text in chunk]))


def hashed_texts(texts: Iterable[bytes | None], table: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; none for null."""
    for chunk in chunks(texts):
        starts, _, hashes = hash_words(b"\n".join(chunk), table)
        yield from np.split(hashes, text_bounds(chunk, starts)[:-1])

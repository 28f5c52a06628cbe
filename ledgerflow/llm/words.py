"""Word hashes of many texts at once, as numpy arrays.

Several operators compare documents by runs of words.  They work on 64-bit
word hashes, computed for a whole block of texts with array operations instead
of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The ASCII white space that separates words: tab to carriage return, and space.
WHITE_SPACE = bytes(range(9, 14)) + b" "
#: White space and ASCII punctuation, for comparisons that ignore punctuation.
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK_BYTES = 1 << 19
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors))
        _powers[:] = tables
    return _powers


@dataclass
class Words:
    """The words of a block of texts, in order: byte range in ``data``, hash, and the text each is in."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    #: For text i, its words are ``first[i]`` to ``first[i + 1]``.
    first: np.ndarray


def _hash_block(piece: np.ndarray, separates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.concatenate([[False], ~separates[piece], [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    power, inverse = _power_tables(max(len(piece) + 1, _BLOCK_BYTES))
    total = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[piece] * power[:len(piece)], out=total[1:])
    return start, end, mix((total[end] - total[start]) * inverse[start])


def hash_words(texts: Sequence[str | None], separators: bytes = WHITE_SPACE) -> Words:
    """Split ``texts`` at runs of the separator bytes and hash each word; a null text has no words.

    Long inputs are hashed in blocks cut between words, so that the working
    memory beyond the word arrays stays small however long a text is.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join(encoded) + b"\n"
    array = np.frombuffer(data, np.uint8)
    separates = np.zeros(256, bool)
    separates[np.frombuffer(separators, np.uint8)] = True
    parts, at = [], 0
    while at < len(array):
        stop = min(len(array), at + _BLOCK_BYTES)
        while stop < len(array) and not separates[array[stop - 1]]:
            found = separates[array[stop:stop + _BLOCK_BYTES]]
            stop += int(found.argmax()) + 1 if found.any() else len(found)
        start, end, value = _hash_block(array[at:stop], separates)
        parts.append((start + at, end + at, value))
        at = stop
    start, end, value = (np.concatenate(x) for x in zip(*parts))
    offsets = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, value, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def hash_runs(words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``length`` consecutive words of one text.

    Returns the index of each run's first word and the run's 64-bit hash.
    Different seeds give independent hashes.
    """
    count = len(words.hash) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = words.hash if not seed else mix(words.hash ^ np.uint64(seed * 0x632BE59BD9B4E019 % 2**64))
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += value[k:k + count]
    at = np.flatnonzero(words.text[:count] == words.text[length - 1:])
    return at, mix(total[at])


def text_blocks(column: pa.Array, characters: int = 1 << 20) -> Iterator[tuple[int, list[str | None]]]:
    """The texts of an Arrow column in blocks of about so many bytes, each with the index of its first text.

    A longer text is a block of its own.  Only one block at a time is turned
    into Python strings.
    """
    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        stop = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + characters, "right")))
        yield first, column.slice(first, stop - first).to_pylist()
        first = stop

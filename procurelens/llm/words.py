"""Hashes of the words and word shingles of a text, computed on its raw bytes.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``; A-Z count
as a-z. Hashing a text's bytes with numpy creates no string per word. Hashes
have 64 bits and depend on nothing but the text, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 17

_RANDOM = np.random.default_rng(20240229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
# Everything but ASCII letters and digits and the bytes of other characters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, CHUNK_BYTES), _powers(_BASE_INVERSE, CHUNK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column, without copies."""
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield whole[begin:end]


def _chunks(text: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of about CHUNK_BYTES that end at a space; longer only for a longer word."""
    begin = 0
    while len(text) - begin > CHUNK_BYTES:
        spaces = np.flatnonzero(_SPACE[text[begin : begin + CHUNK_BYTES]])
        if len(spaces):
            end = begin + int(spaces[-1]) + 1
        else:
            end = begin + CHUNK_BYTES
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
        yield text[begin:end]
        begin = end
    if begin < len(text):
        yield text[begin:]


def word_hashes(text: np.ndarray, between: np.ndarray = _SPACE, first_bytes: int | None = None) -> np.ndarray:
    """One 64-bit hash for each word of a text, in order.

    ``between`` marks the bytes that part words. With ``first_bytes``, only the
    beginning of each word counts.
    """
    parts = []
    for chunk in _chunks(text):
        n = len(chunk)
        power, inverse = _POWERS if n <= CHUNK_BYTES else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
        inside = np.zeros(n + 2, dtype=np.int8)
        inside[1:-1] = ~between[chunk]
        turns = np.flatnonzero(np.diff(inside))
        begins, ends = turns[::2], turns[1::2]
        if first_bytes:
            ends = np.minimum(ends, begins + first_bytes)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[chunk] * power[:n], out=sums[1:])
        parts.append(mix((sums[ends] - sums[begins]) * inverse[begins]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; fewer words make one shingle, none make none."""
    size = min(size, len(words))
    if not size:
        return words
    if size > len(_PLACE):
        raise ValueError(f"shingles have at most {len(_PLACE)} words")
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k : len(words) - size + 1 + k] * _PLACE[k]
    return mix(total)

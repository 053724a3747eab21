"""Words of whole Arrow batches, found and hashed with numpy on their UTF-8 bytes.

A word is a run of bytes outside a separator class, so multi-byte characters are never cut. Hashes are 64-bit and
equal for equal words in every process, which makes them safe to shuffle and join on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values lie in the given inclusive ranges."""
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

with np.errstate(over="ignore"):
    _BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * MULTIPLIER)
    _POWERS = np.cumprod(np.full(BLOCK + 1, MULTIPLIER), dtype=np.uint64)
    _INVERSES = np.cumprod(np.full(BLOCK + 1, np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))), dtype=np.uint64)


class Words(NamedTuple):
    """Words of a batch: byte positions in `data`, and for each text the range bounds[i]:bounds[i + 1] of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes on end, and where each begins; a null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: np.ndarray, lower: bool = True) -> Words:
    """Words of each text; `lower` folds A-Z first, and only those."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's end ends a word
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from running polynomial sums over blocks of bytes."""
    out, i, n = np.empty(len(words.starts), np.uint64), 0, len(words.starts)
    with np.errstate(over="ignore"):
        while i < n:
            base = words.starts[i]
            j = max(i + 1, int(np.searchsorted(words.ends, base + BLOCK, side="right")))
            if words.ends[j - 1] - base > BLOCK:  # one word longer than a block: fold its blocks together
                code = np.uint64(0)
                for at in range(base, words.ends[i], BLOCK):
                    part = words.data[at : min(at + BLOCK, words.ends[i])]
                    code = mix(np.array([code + (_BYTE_CODES[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)]))[0]
                out[i] = code
                i += 1
                continue
            span = words.data[base : words.ends[j - 1]]
            sums = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[span] * _POWERS[: len(span)], out=sums[1:])
            first, last = words.starts[i:j] - base, words.ends[i:j] - base
            out[i:j] = mix((sums[last] - sums[first]) * _INVERSES[first])
            i = j
    return out


def hash_windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive word hashes; runs across two texts are for the caller to leave out."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        total = codes[:n].copy()
        for k in range(1, size):
            total = total * MULTIPLIER + codes[k : k + n]
        return mix(total)

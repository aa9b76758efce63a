"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow batch.

Texts are cut into words by their bytes alone, A-Z counting as a-z, and every word gets a 64-bit hash.
Nothing here loops over words in Python, and no text is shortened: a batch is worked off in pieces of
whole texts, so a long text only makes its own piece longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words cut at white space, and of words cut at everything in ASCII but letters and digits.
BY_SPACE = ~SPACE
BY_SYMBOL = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

PIECE_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * len(_powers[kind])), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of consecutive texts: text i has the words from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, one after the other
    texts: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # where each word begins in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def find_words(data: np.ndarray, texts: np.ndarray, kept: np.ndarray = BY_SPACE) -> Words:
    """Cut texts into words of the bytes in ``kept`` and hash each word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts), hashes)


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in runs of whole texts of about ``size`` bytes, each with its bytes and offsets."""
    data, at = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        stop = min(stop, batch.num_rows)
        yield batch.slice(row, stop - row), data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def phrase_hashes(phrase: str) -> np.ndarray:
    """Hashes of the words of a phrase, for comparing with those of texts."""
    data, at = text_bytes(pa.array([phrase]))
    return find_words(data, at, BY_SYMBOL).hashes


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin; a shorter text is one run."""
    n = words.counts
    each = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    first = np.concatenate([[0], np.cumsum(each)])
    at = np.repeat(words.first[:-1] - first[:-1], each) + np.arange(first[-1])
    length = np.repeat(np.minimum(n, width), each)
    out = length.astype(np.uint64)
    for k in range(width):
        there = k < length
        step = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(words.hashes) else out
        out = np.where(there, mix(out * np.uint64(_BASE) + step), out)
    return out, first

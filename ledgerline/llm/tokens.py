"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes whose words are hashed at a time
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where(np.isin(np.arange(256), range(ord("A"), ord("Z") + 1)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(CHUNK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(CHUNK, pow(_BASE, -1, 2**64), np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the number."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, at, data = texts.buffers()
    edges = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, edges - edges[0]


def small_batches(batch: pa.RecordBatch, text: int, most: int = 4 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part have ``most`` bytes, or are one text."""
    _, edges = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _hash_run(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    first = starts[0]
    run = data[first:ends[-1]]
    sums = np.zeros(len(run) + 1, np.uint64)
    np.cumsum(_VALUES[run] * _POWERS[:len(run)], out=sums[1:])
    return mixed((sums[ends - first] - sums[starts - first]) * _INVERSE[starts - first])


def word_hashes(data: np.ndarray, edges: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, where each word starts and ends, and the first word of each text.

    Words are runs of bytes other than space, tab and line breaks. With
    ``lower``, A to Z count as a to z.
    """
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    texts = np.unique(edges[(edges > 0) & (edges < len(data))])
    begins[texts] = inside[1:-1][texts]
    stops[texts - 1] = inside[1:-1][texts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + CHUNK, "right"))
        if j <= i:  # one word longer than a chunk
            hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
            j = i + 1
        else:
            hashes[i:j] = _hash_run(data, starts[i:j], ends[i:j])
        i = j
    return hashes, starts, ends, np.searchsorted(starts, edges)

"""Byte-pair encoding of whole texts, long ones in halves.

Texts up to ``PIECE`` characters are encoded as they are. Longer ones are cut
in two again and again and the pieces encoded in one batch. Where the cut
stands before a single space between two other characters, no token can span
it and the codes are simply joined. Elsewhere, a window around the join is
encoded anew, and grows until it ends in the same tokens as both sides.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 13
SEARCH = 256  # characters around the middle in which to look for a safe cut
WINDOW = 8  # tokens on each side of a join to begin with
AGREE = 3  # tokens that must come out the same at both ends of a window
# A space between other characters that is no part of a longer run of spaces.
SAFE = re.compile(r"(?<=[^\s]) (?=[^\s])")
# How the vocabulary's texts are split before encoding, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


class Vocabulary:
    """Encodes with the byte-level ranks of a file; the special token takes the next free id."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._coder = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.lengths = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.lengths[-1] = len(SPECIAL)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._coder.encode(text, allowed_special="all"), np.uint32)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.uint32) for x in self._coder.encode_batch(texts, num_threads=2, allowed_special="all")]

    def decode(self, ids: np.ndarray) -> bytes:
        return self._coder.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def load(path: str) -> Vocabulary:
    """Read once in each process."""
    return Vocabulary(path)


def _middle(text: str, start: int, end: int) -> tuple[int, bool]:
    """Where to cut, and whether no token can span the cut."""
    half = (start + end) // 2
    found = SAFE.search(text, max(start + 1, half - SEARCH), min(end - 1, half + SEARCH))
    return (found.start(), True) if found else (half, False)


def _cuts(text: str, start: int, end: int, piece: int) -> list[tuple[int, bool]]:
    if end - start <= max(piece, 2):
        return []
    at, safe = _middle(text, start, end)
    return [*_cuts(text, start, at, piece), (at, safe), *_cuts(text, at, end, piece)]


def _joined(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The codes of two neighbouring stretches of text as the codes of both together."""
    size = WINDOW
    while True:
        a, b = max(0, len(left) - size), min(len(right), size)
        text = vocabulary.decode(np.concatenate([left[a:], right[:b]]))
        size *= 4
        whole = a == 0 and b == len(right)
        try:
            window = vocabulary.encode(text.decode())
        except UnicodeDecodeError:  # an end of the window is inside a character
            continue
        starts_alike = a == 0 or len(window) > AGREE and np.array_equal(window[:AGREE], left[a:a + AGREE])
        ends_alike = b == len(right) or len(window) > AGREE and np.array_equal(window[-AGREE:], right[b - AGREE:b])
        if whole or starts_alike and ends_alike:
            return np.concatenate([left[:a], window, right[b:]])


def encode(vocabulary: Vocabulary, text: str, piece: int = PIECE) -> np.ndarray:
    """The ids that encoding the whole text at once gives."""
    cuts = _cuts(text, 0, len(text), piece)
    if not cuts:
        return vocabulary.encode(text)
    edges = [0, *[at for at, _ in cuts], len(text)]
    parts = vocabulary.encode_batch([text[a:b] for a, b in zip(edges, edges[1:])])
    safe = [is_safe for _, is_safe in cuts]
    while len(parts) > 1:  # neighbours join in pairs, as the branches of a tree
        joined = [np.concatenate([left, right]) if is_safe else _joined(vocabulary, left, right)
                  for left, right, is_safe in zip(parts[::2], parts[1::2], safe[::2])]
        parts, safe = joined + parts[len(joined) * 2:], safe[1::2]
    return parts[0]


def encode_documents(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    With ``keep_ids`` the ids follow as a list. Null counts as an empty text,
    which has no tokens. Rows are encoded one by one, so memory is bounded by
    the longest text of a batch, and repeated rows give repeated results.
    """
    schema = f"{key} bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(vocabulary_file)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for value in batch.column(1):
                ids = encode(vocabulary, value.as_py() or "")
                rows.append((len(ids), digest(ids.astype("<u4").tobytes()), digest(vocabulary.decode(ids)), ids.astype(np.int32)))
            columns = [list(c) for c in zip(*rows)] or [[], [], [], []]
            arrays = [batch.column(0).cast(pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                      pa.array(columns[2], pa.string()), *[pa.array(columns[3], pa.list_(pa.int32()))] * keep_ids]
            yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in schema.split(", ")])

    return docs.select(key, text).mapInArrow(encode_batches, schema)

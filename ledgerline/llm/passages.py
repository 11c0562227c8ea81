"""Passages that stand in more than one place, by backward search in an FM-index.

Each task indexes its share of the collection: a Burrows-Wheeler transform kept
in a wavelet matrix of packed bits. The texts that share the leads of a task are
streamed against it. All windows are searched together, word by word from their
ends, and a window drops out as soon as its match has a single place left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import word_hashes
from ledgerline.llm.windows import Unit, without_repeats

PASSAGE = Unit(words=True, width=35, gram=8)


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` codes or more.

    Ranks of doubled length; the first one packs several codes into a number.
    The codes must end in a unique one.
    """
    bits = int(codes.max()).bit_length()
    rank, size = codes.astype(np.int64), 63 // bits
    for ahead in range(1, size):
        rank <<= bits
        rank[:-ahead] += codes[ahead:]
    while True:
        order = np.argsort(rank)
        ranked = rank[order]
        new = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if size >= depth or new[-1] == len(rank) - 1:
            return order
        following = np.zeros(len(rank), np.int64)
        rank[order] = new
        following[:-size] = rank[size:] + 1
        rank *= len(rank) + 1
        rank += following
        size *= 2


class FMIndex:
    """Counts of any pattern of up to ``longest`` codes in a sequence, found from its end to its start."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.first = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.size = len(codes)
        left = codes[suffix_order(codes, longest) - 1]
        self.levels = []
        for bit in range(int(codes.max()).bit_length() - 1, -1, -1):
            ones = (left >> bit & 1).astype(bool)
            packed = np.packbits(np.concatenate([ones, np.zeros(64 + -len(ones) % 64, bool)]), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed))[:-1]]).astype(np.int64)
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            left = np.concatenate([left[~ones], left[ones]])

    def rank(self, code: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each code stands before each place of the transform."""
        start = np.zeros(len(end), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (code >> bit & 1).astype(bool)
            ends = []
            for at in (start, end):
                word = at >> 6
                ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                ends.append(np.where(one, zeros + ones, at - ones))
            start, end = ends
        return end - start

    def repeated(self, codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Whether the sequence of this length that ends before each place of ``codes`` occurs twice."""
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, length + 1):
            code = codes[ends[alive] - step]
            low, high = self.first[code] + self.rank(code, low), self.first[code] + self.rank(code, high)
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
        found = np.zeros(len(ends), bool)
        found[alive] = True
        return found


def _codes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of all pieces, each followed by 1 and the last by 0, and where each piece starts."""
    edges = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    words, _, _, first = word_hashes(np.frombuffer(b"".join(pieces), np.uint8), edges)
    codes = np.insert(np.unique(words, return_inverse=True)[1] + 2, first[1:], 1)
    codes[-1] = 0
    return codes, first[:-1] + np.arange(len(pieces))


def occurs_twice(pieces: list[bytes], piece: np.ndarray, lead: np.ndarray, doc: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For every window of every stretch, whether it stands in another place as well.

    A piece that occurs twice repeats as a whole; windows of the others are searched.
    """
    copies = np.bincount(piece, minlength=len(pieces))
    count = np.zeros(len(pieces), np.int64)
    count[piece] = windows
    edge = np.concatenate([[0], np.cumsum(count)])
    flags = np.repeat(copies > 1, count)
    searched = np.flatnonzero(copies == 1)
    if len(searched):
        codes, start = _codes(pieces)
        place = np.arange(count[searched].sum()) - np.repeat(np.cumsum(count[searched]) - count[searched], count[searched])
        ends = np.repeat(start[searched], count[searched]) + place + PASSAGE.width
        flags[np.repeat(edge[searched], count[searched]) + place] = FMIndex(codes, PASSAGE.width).repeated(codes, ends, PASSAGE.width)
    within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return flags[np.repeat(edge[piece], windows) + within]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document its words, how many are removed, and the digest of those kept, joined by spaces.

    Every word in a passage of 35 words that also starts anywhere else goes.
    """
    return without_repeats(docs.select("doc_id", "text"), PASSAGE, occurs_twice, later_only=False).selectExpr(
        "id AS doc_id", "n AS n_words", "n_removed", "kept_sha256")

"""Byte strings already seen in an earlier document, by merging Burrows-Wheeler transforms.

A task sorts the suffixes of small shards only. Their transforms are merged by
refining an interleaving: it starts with one shard after the other, and each
pass deals its entries out by the two bytes before them, which orders all
suffixes by two bytes more. Neighbours that no pass has told apart share a
prefix that long. After half as many passes as the string has bytes, equal
strings form intervals, and the smallest document of each is its owner.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.passages import suffix_order
from ledgerline.llm.windows import Unit, without_repeats

STRING = Unit(words=False, width=50, gram=16)
SHARD = 1 << 18  # bytes whose suffixes are sorted together
END = 255  # never part of UTF-8


def merged_intervals(shards: list[np.ndarray], wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the ``wanted`` places whose next ``length`` bytes stand at another one, in the order of these bytes.

    Beside each place stands the number of its interval of equal strings.
    ``length`` is even. Places count through the shards one after the other.
    Every shard ends in END. Passes follow only what leads back to a wanted
    place, and drop a string as soon as no other equals it.
    """
    data = np.concatenate(shards)
    starts = np.cumsum([0, *map(len, shards[:-1])])
    # The last place of a shard counts as one that no other equals.
    places = np.concatenate([suffix_order(np.append(s[:-1].astype(np.int64), END + 1), length) + start for s, start in zip(shards, starts)])
    entry = np.empty(len(data), np.int32)
    entry[places] = np.arange(len(data), dtype=np.int32)
    two_before = places - 2  # passes read the transforms two bytes at a time
    before, pair = entry[two_before], data[two_before].astype(np.uint16) << 8 | data[places - 1]
    merged, interval = np.sort(entry[wanted + length]), np.zeros(len(wanted), np.int32)
    for _ in range(length // 2):
        key = pair[merged]
        order = np.argsort(key, kind="stable")
        key, interval, merged = key[order], interval[order], before[merged[order]]
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])
        interval, merged = np.cumsum(new[:-1], dtype=np.int32)[shared], merged[shared]
        if not len(merged):
            break
    return places[merged], interval


def _owners(pieces: list[bytes], owner: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The smallest owner of each window of each piece."""
    sizes = np.array([len(p) + 1 for p in pieces])
    start = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    cuts = np.flatnonzero(np.diff(start // SHARD)) + 1
    at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    places, interval = merged_intervals(np.split(data, start[cuts]), at, STRING.width)
    least = np.repeat(owner, count)
    if len(places):
        window, begin = np.searchsorted(at, places), np.flatnonzero(np.diff(interval, prepend=-1))
        least[window] = np.repeat(np.minimum.reduceat(least[window], begin), np.diff(begin, append=len(places)))
    return least


def seen_before(pieces: list[bytes], piece: np.ndarray, lead: np.ndarray, doc: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For every window of every stretch, whether a smaller document holds it too.

    Only pieces that share their lead with a different piece are merged.
    """
    owner = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(owner, piece, doc)
    count, holder = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    count[piece], holder[piece] = windows, lead
    edge = np.concatenate([[0], np.cumsum(count)])
    least = np.repeat(owner, count)
    _, group, size = np.unique(holder, return_inverse=True, return_counts=True)
    chosen = np.flatnonzero(size[group] > 1)
    if len(chosen):
        place = np.arange(count[chosen].sum()) - np.repeat(np.cumsum(count[chosen]) - count[chosen], count[chosen])
        least[np.repeat(edge[chosen], count[chosen]) + place] = _owners([pieces[i] for i in chosen], owner[chosen], count[chosen])
    within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return least[np.repeat(edge[piece], windows) + within] < np.repeat(doc, windows)


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document its bytes, how many are removed in how many runs, and the digest of the rest.

    Every byte in a string of 50 bytes that also starts in a document with a
    smaller id goes.
    """
    return without_repeats(docs.select("doc_id", "text"), STRING, seen_before, later_only=True).selectExpr(
        "id AS doc_id", "n AS n_bytes", "n_removed", "n_spans", "kept_sha256")

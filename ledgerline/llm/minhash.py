"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document is its set of five-word shingles. Hash rounds place the shingles
into the coordinates of a sketch: a round drops each shingle into one
coordinate, where the smallest value stays, and coordinates that are still
empty after as many rounds as there are coordinates take the smallest value of
a round of their own. Documents whose sketches agree in a band are candidates;
candidates are linked only if their full sets are similar enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled
from ledgerline.llm.components import connected
from ledgerline.llm.tokens import mixed, small_batches, text_bytes, word_hashes

SHINGLE = 5
PERCENT = 85  # of the union that two linked sets share
BAND = 4  # coordinates
MISSED = 1e-5  # of the pairs at the threshold, at most this share meets in no band
BLOCK = 4000  # sets compared in one task
_PLACES = mixed(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, sorted, and where each text's begin."""
    words, _, _, first = word_hashes(*text_bytes(texts), lower=True)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        width = min(SHINGLE, b - a)
        if width:
            total = sum(words[a + i:b - width + 1 + i] * _PLACES[i] for i in range(width))
            sets.append(np.unique(mixed(total + np.uint64(width))))
        else:
            sets.append(words[:0])
    return np.concatenate([*sets, words[:0]]), np.cumsum([0, *map(len, sets)])


def bands_for(percent: int) -> int:
    """How many bands a sketch needs: the lower the threshold, the more."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** BAND))


def sketches(values: np.ndarray, edges: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """One row of numbers for each set, BAND for every band; all ones for an empty one."""
    count, coordinates = len(edges) - 1, BAND * bands_for(percent)
    rounds = mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.full((count, coordinates), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(count), np.diff(edges))
    for turn in range(2 * coordinates):
        if not len(values):
            break
        hashed = mixed(values ^ rounds[turn])
        place = (hashed % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(out.reshape(-1), owner * coordinates + place, np.uint64(turn << 48) | (hashed >> np.uint64(16)))
        waiting = (out == np.iinfo(np.uint64).max).any(axis=1)[owner]
        values, owner = values[waiting], owner[waiting]
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _node(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A number for each set as a whole."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return mixed(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64))


def _sketch_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, 2):
            values, edges = shingle_sets(part.column(2))
            rows = sketches(values, edges, percent).reshape(-1, bands_for(percent), BAND)
            bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(rows.shape[1], dtype=np.uint64)
            for i in range(BAND):
                bands = mixed(bands ^ rows[:, :, i])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)), _signed(bands.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(np.diff(edges)), _signed(_node(values, edges)), lists],
                                             ["id", "mark", "n_shingles", "node", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_batches(batch, 1):
            values, edges = shingle_sets(part.column(1))
            sets = [values[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first one it is connected with over links between similar sets.

    A search goes from set to set and compares each with all that no search
    has reached yet, so a group of near copies is done after a few of them.
    """
    group = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    own = [codes[a:b] for a, b in zip(edges, edges[1:])]
    held = np.zeros(codes.max() + 1, bool)
    left = np.arange(len(sets))
    while len(left):
        start, queue, left = left[0], [left[0]], left[1:]
        group[start] = start
        rest = np.concatenate([own[i] for i in left]) if len(left) else codes[:0]
        while queue and len(left):
            now = queue.pop()
            held[own[now]] = True
            cuts = np.concatenate([[0], np.cumsum(sizes[left])])
            shared = np.add.reduceat(held[rest].astype(np.int64), cuts[:-1])
            held[own[now]] = False
            near = 100 * shared >= percent * (sizes[left] + sizes[now] - shared)
            if near.any():
                group[left[near]] = start
                queue.extend(left[near])
                rest, left = rest[np.repeat(~near, sizes[left])], left[~near]
    return group


def _link_table(table: pa.Table, percent: int) -> pa.Table:
    """Links from each set of a task to the first of its group; sets of different candidate groups are not compared."""
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    nodes, group = table.column("node").to_numpy(), table.column("candidate").to_numpy()
    order = np.argsort(group, kind="stable")
    a, b = [], []
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        first = linked_groups([sets[i] for i in part], percent)
        a.append(nodes[part])
        b.append(nodes[part[first]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _candidate_tasks(groups: DataFrame) -> DataFrame:
    """Deal candidates out to tasks of bounded size.

    Small groups share a task. A group beyond BLOCK is cut into blocks, and
    each pair of blocks is a task, so every pair of its sets still meets.
    """
    sizes = groups.groupBy("component").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    tasks = max(1, groups.count() * 4 // BLOCK)
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    paired = placed.select("*", partner).withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))))
    # Two blocks that meet in a task of their own need no second one for the pair of a block with itself.
    return paired.where("blocks = 1 or other <> block").select("node", "mark", F.col("component").alias("candidate"), "task")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row its id, the size of its shingle set, and its component.

    Two sets are linked if they share ``percent`` of their union or more. The
    component is the smallest id reachable over links. Texts without words,
    null included, are linked with nothing and are their own component. Rows
    with the same set are linked whatever their ids. Sets are told apart by a
    64-bit number.
    """
    marked = docs.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(key, text).alias("mark"), F.col(text).alias("text"))
    seen = settled(marked.mapInArrow(lambda batches: _sketch_batches(batches, percent), "id bigint, mark bigint, n_shingles bigint, node bigint, bands array<bigint>"), "sketches")
    filled = seen.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("mark").alias("mark"), F.any_value("bands").alias("bands"))
    banded = settled(nodes.select("node", F.explode("bands").alias("band")), "bands")
    firsts = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = connected(banded.join(firsts, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    groups = settled(candidates.join(nodes.select("node", "mark"), "node"), "candidates")
    tasks = settled(_candidate_tasks(groups), "tasks")
    wanted = tasks.select("node", "mark").distinct()
    # Always a merge join: what is wanted grows with the documents.
    texts = marked.join(wanted.hint("merge"), "mark").select("node", "text")
    sets = texts.mapInArrow(_set_batches, "node bigint, shingles binary").dropDuplicates(["node"])
    links = tasks.join(sets, "node").select("task", "candidate", "node", "shingles").groupBy("task").applyInArrow(
        lambda table: _link_table(table, percent), "a bigint, b bigint")
    found = connected(links)
    placed = filled.select("node", "id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = settled(placed.groupBy("component").agg(F.min("id").alias("component_id")), "names")
    of_node = settled(found.join(names, "component").select("node", "component_id"), "nodes")
    alone = names.select(F.col("component").alias("node"), F.col("component_id").alias("own_id"))
    return (seen.join(of_node, "node", "left").join(alone, "node", "left")
            .select("id", "mark", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "own_id")).otherwise(F.col("id")).alias("component_id")))


def duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document its set size, its component, and whether it is the one to keep."""
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents with one row of each component, the smallest id; its columns are kept.

    Rows that repeat both id and text are reduced to one as well. Texts without words stay.
    """
    found = near_duplicates(docs, key, text, percent)
    keep = settled(found.where("id <=> component_id").groupBy("mark").agg(F.max("n_shingles").alias("n")), "keep")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("mark")).join(keep, "mark")
    once = Window.partitionBy("mark").orderBy("mark")
    return rows.withColumn("turn", F.row_number().over(once)).where("turn = 1 or n = 0").select("row.*")

"""Hard negatives: rows of another label that an anchor matches nearly as well as its positives.

The table is dealt into tiles, and each tile packed into an R-tree whose boxes
bound labels and components. For a block of anchors, a box's bounds give an
interval for every inner product with the rows inside. A queue takes the box
with the highest bound first and leaves out boxes outside an anchor's score
window, without a fitting label, or strictly below its last match so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled
from ledgerline.llm.vectors import matrix, products, whole

TILE = 8192  # rows of a tree
BLOCK = 4096  # searches that run through a tree together
LEAF = 256
FAN = 8  # boxes in a box
AXES = 3  # components along which rows are packed, after their labels
NOTHING = -(1 << 62)  # below every score


def packed(points: np.ndarray, leaf: int = LEAF) -> Iterator[np.ndarray]:
    """Rows in leaves: sorted by a coordinate, cut into slabs, and each slab by the next coordinate."""
    def cut(rows: np.ndarray, axes: list[int]) -> Iterator[np.ndarray]:
        if len(rows) <= leaf:
            yield rows
            return
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        slabs = int(np.ceil((len(rows) / leaf) ** (1 / len(axes))))
        for slab in np.array_split(rows, slabs):
            yield from cut(slab, axes[1:] or axes)

    spread = points[:, 1:].astype(float).var(axis=0)
    yield from cut(np.arange(len(points)), [0, *(1 + np.argsort(-spread, kind="stable")[:AXES])])


@dataclass(frozen=True)
class Box:
    low: np.ndarray
    high: np.ndarray
    inside: list[Box] | np.ndarray  # boxes, or the rows of a leaf


def tree(points: np.ndarray, leaf: int = LEAF) -> Box:
    """The boxes around all rows; the first coordinate of a point is its label."""
    boxes = [Box(points[rows].min(0), points[rows].max(0), np.sort(rows)) for rows in packed(points, leaf)]
    while len(boxes) > 1:
        groups = [boxes[i:i + FAN] for i in range(0, len(boxes), FAN)]
        boxes = [Box(np.min([b.low for b in g], 0), np.max([b.high for b in g], 0), g) for g in groups]
    return boxes[0]


@dataclass(frozen=True)
class Searches:
    """One row each: a vector, its label and id, and the scores between which matches lie."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def promising(self, boxes: list[Box], waiting: np.ndarray, last: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which of the waiting searches may find something in which box, and their highest possible scores."""
        low, high = np.array([b.low for b in boxes]), np.array([b.high for b in boxes])
        up, down = np.maximum(self.vectors[waiting], 0), np.minimum(self.vectors[waiting], 0)
        top = products(up, high[:, 1:]) + products(down, low[:, 1:])
        bottom = products(up, low[:, 1:]) + products(down, high[:, 1:])
        label = self.labels[waiting, None]
        fits = (low[:, 0] <= label) & (label <= high[:, 0]) if same else (low[:, 0] != label) | (label != high[:, 0])
        return fits & (top >= np.maximum(self.least[waiting], last[waiting])[:, None]) & (bottom <= self.most[waiting, None]), top


def best(points: np.ndarray, ids: np.ndarray, searches: Searches, same: bool, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each search's first ``count`` matches among rows in the order of their ids.

    Matches have the search's label, or with ``same`` false another one, and
    another id. Higher scores come first, then smaller ids. Places without a
    match have the score ``NOTHING``.
    """
    scores = np.full((len(searches.ids), count), NOTHING)
    found = np.zeros((len(searches.ids), count), np.int64)
    queue = [(0, 0, tree(points), np.arange(len(searches.ids)))]
    pushed = 0
    while queue:
        _, _, box, waiting = heapq.heappop(queue)
        if isinstance(box.inside, list):
            may, top = searches.promising(box.inside, waiting, scores[:, -1], same)
            for i, inner in enumerate(box.inside):
                if may[:, i].any():
                    pushed += 1
                    heapq.heappush(queue, (-int(top[may[:, i], i].max()), pushed, inner, waiting[may[:, i]]))
            continue
        waiting = waiting[searches.promising([box], waiting, scores[:, -1], same)[0][:, 0]]
        rows = box.inside
        score = products(searches.vectors[waiting], points[rows, 1:])
        wanted = (points[rows, 0] == searches.labels[waiting, None]) == same
        wanted &= (score >= searches.least[waiting, None]) & (score <= searches.most[waiting, None])
        wanted &= (ids[rows] != searches.ids[waiting, None]) & (score >= scores[waiting, -1:])
        some = wanted.any(axis=1)
        waiting, score = waiting[some], np.where(wanted, score, NOTHING)[some]
        each = np.arange(len(waiting))
        all_scores, all_found = [scores[waiting]], [found[waiting]]
        for _ in range(min(count, len(rows))):
            at = score.argmax(axis=1)  # of equal scores the first, which has the smallest id
            all_scores.append(score[each, at][:, None])
            all_found.append(ids[rows][at][:, None])
            score[each, at] = NOTHING
        joined_scores, joined_found = np.hstack(all_scores), np.hstack(all_found)
        order = np.lexsort((joined_found, -joined_scores), axis=1)[:, :count]
        scores[waiting] = np.take_along_axis(joined_scores, order, 1)
        found[waiting] = np.take_along_axis(joined_found, order, 1)
    return found, scores


def matches(rows: DataFrame, searches: DataFrame, same: bool, count: int) -> DataFrame:
    """Per search its first ``count`` rows: anchor, positive, rank, id and score.

    Tiles of rows meet blocks of searches, so that a task holds one of each
    however large both tables are. Which tile a row is in depends on its id
    alone, so no label or common vector makes a tile large.
    """
    tiles = max(1, -(-rows.count() // TILE))
    blocks = max(1, -(-searches.count() // BLOCK))
    part = lambda parts, *keys: F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    grid = ["tile", "block", "size"]
    left = rows.select("*", F.size("vector").alias("size"), part(tiles, "id").alias("tile"), every(blocks).alias("block"))
    right = searches.select("*", F.size("vector").alias("size"), part(blocks, "anchor", "positive").alias("block"), every(tiles).alias("tile"))

    def search(rows: pa.Table, searches: pa.Table) -> pa.Table:
        names = ["anchor", "positive", "id", "score"]
        if not len(rows) or not len(searches):
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        rows = rows.sort_by("id")
        number = lambda table, name: table[name].to_numpy().astype(np.int64)
        points = np.column_stack([number(rows, "label"), matrix(rows["vector"])])
        wanted = Searches(matrix(searches["vector"]), *[number(searches, x) for x in ("label", "anchor", "least", "most")])
        found, scores = best(points, number(rows, "id"), wanted, same, count)
        search, place = np.nonzero(scores > NOTHING)
        return pa.table([number(searches, "anchor")[search], number(searches, "positive")[search], found[search, place], scores[search, place]], names=names)

    near = left.groupBy(*grid).cogroup(right.groupBy(*grid)).applyInArrow(search, "anchor bigint, positive bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """Per anchor and positive the hardest negatives, with both scores.

    A score is the inner product with the anchor, over components in steps of
    1/256. Positives are the ``positives`` other rows of the anchor's label with
    the highest scores; negatives the ``negatives`` best rows of other labels
    whose scores lie between both percentages of the positive's. Equal scores
    go by smaller ids. Labels are whole numbers.

    Rows take no part if id, label or vector is null, or if the vector is empty
    or has a component that is null, not finite or as large as 2**19; nor do
    vectors of another length than the anchor's. An anchor that is stored twice
    counts once; other repeated rows are found as often as they are stored. An
    empty table, or one without anchors, gives no rows. Other columns are not read.
    """
    table = settled(rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole(F.col(vector)).alias("vector"),
                                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(), "vectors")
    anchors = table.where("is_anchor").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor", "row.*")
    table = table.drop("is_anchor")
    anywhere = anchors.select("*", F.col("anchor").alias("positive"), F.lit(NOTHING + 1).alias("least"), F.lit(-NOTHING).alias("most"))
    near = settled(matches(table, anywhere, same=True, count=positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    bound = lambda percent: F.col("positive_score") * percent
    hundredth = lambda whole_hundreds: F.call_function("div", whole_hundreds, F.lit(100))
    least = hundredth(bound(least_percent) + F.pmod(-bound(least_percent), F.lit(100)))
    most = hundredth(bound(most_percent) - F.pmod(bound(most_percent), F.lit(100)))
    windows = near.distinct().join(anchors, "anchor").select("anchor", "positive", "label", "vector", least.alias("least"), most.alias("most"))
    hard = matches(table, windows, same=False, count=negatives)
    return near.join(hard, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

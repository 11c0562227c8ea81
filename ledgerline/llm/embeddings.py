"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are scaled to length one and projected on the directions
in which a sample varies most. Sorted by the cells of a grid over these
coordinates, they form sequences that are cut into blocks. Two blocks are
joined only where their bounds are close enough for a link, and within a task
the halves of their sequences are compared in the same way before any
similarity is computed. Projection never increases a distance, so nothing that
is skipped can hold a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled
from ledgerline.llm.components import connected

LEAST_COSINE = 0.93
DIRECTIONS = 6
SAMPLE = 10_000  # vectors that the directions are fitted on
BLOCK = 1024
LEAF = 256
SLACK = 1e-6  # for rounding, when bounds are compared


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def directions(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length the leading principal directions of a bounded sample.

    Lengths that the sample lacks use the first components as they are.
    """
    sample: dict[int, list] = {}
    for row in nodes.orderBy("node").select("vector").limit(SAMPLE).collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    return {size: np.linalg.eigh(np.cov(_unit(np.array(x, float)), rowvar=False).reshape(size, size))[1][:, ::-1][:, :DIRECTIONS]
            for size, x in sample.items() if len(x) > 1}


def _within(low: np.ndarray, high: np.ndarray, low2: np.ndarray, high2: np.ndarray, reach: float) -> bool:
    gap = np.maximum(0, np.maximum(low - high2, low2 - high))
    return float((gap * gap).sum()) <= reach * reach


def close_pairs(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, least: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in both sequences whose cosine reaches ``least``; distant stretches are skipped."""
    if not len(x) or not len(y) or not _within(px.min(0), px.max(0), py.min(0), py.max(0), reach):
        return
    if max(len(x), len(y)) <= LEAF:
        yield np.nonzero(x @ y.T >= least)
    elif len(x) >= len(y):
        half = len(x) // 2
        yield from close_pairs(x[:half], y, px[:half], py, least, reach)
        yield from ((i + half, j) for i, j in close_pairs(x[half:], y, px[half:], py, least, reach))
    else:
        yield from ((i, j) for j, i in close_pairs(y, x, py, px, least, reach))


def _group_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = LEAST_COSINE) -> DataFrame:
    """Per row its id, the number of other rows linked with it, and its component.

    Rows are compared only if their labels are equal and not null and their
    vectors have as many components. Vectors that are null, empty, zero or hold
    null, NaN or infinity are linked with nothing and are their own component.
    Equal vectors of a label are compared once, and count as often as they occur.
    """
    good = F.coalesce(usable(F.col(vector)) & F.col(label).isNotNull(), F.lit(False))
    found = rows.select(F.col(key).alias("id"), F.when(good, F.xxhash64(label, vector)).alias("node"), F.col(label).alias("label"),
                        F.when(good, F.col(vector)).alias("vector"))
    nodes = settled(found.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("vector").cast("array<double>").alias("vector"), F.count("*").alias("copies")), "vectors")
    bases, reach = directions(nodes), float(np.sqrt(max(0.0, 2 - 2 * least))) + SLACK

    def projected(unit: np.ndarray) -> np.ndarray:
        basis = bases.get(unit.shape[1])
        return unit @ basis if basis is not None else unit[:, :DIRECTIONS]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.floor(projected(_unit(np.array(v, float)[None]))[0] / reach).astype(np.int32) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    ordered = nodes.mapInArrow(cells, "node bigint, label string, vector array<double>, copies bigint, cell array<int>".replace(
        "label string", f"label {nodes.schema['label'].dataType.simpleString()}"))
    size = F.size("vector")
    spread = ordered.select("*", size.alias("size")).repartitionByRange("label", "size", "cell", "node").sortWithinPartitions("label", "size", "cell", "node")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def packed() -> pa.RecordBatch:
            unit = _unit(np.array([r["vector"] for r in held], float))
            place = projected(unit)
            return pa.RecordBatch.from_pylist([{
                "block": held[0]["node"], "label": held[0]["label"], "size": held[0]["size"], "low": place.min(0).tolist(), "high": place.max(0).tolist(),
                "nodes": np.array([r["node"] for r in held], np.int64).tobytes(), "copies": np.array([r["copies"] for r in held], np.int64).tobytes(),
                "unit": unit.tobytes()}], schema=layout)

        layout = None
        for batch in batches:
            layout = layout or pa.schema([("block", pa.int64()), ("label", batch.schema.field("label").type), ("size", pa.int32()), ("low", pa.list_(pa.float64())),
                                          ("high", pa.list_(pa.float64())), ("nodes", pa.binary()), ("copies", pa.binary()), ("unit", pa.binary())])
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK or (row["label"], row["size"]) != (held[0]["label"], held[0]["size"])):
                    yield packed()
                    held.clear()
                held.append(row)
        if held:
            yield packed()

    label_type = nodes.schema["label"].dataType.simpleString()
    packed_blocks = settled(spread.mapInArrow(blocks, f"block bigint, label {label_type}, size int, low array<double>, high array<double>, nodes binary, copies binary, unit binary"), "blocks")
    return _linked_rows(found, nodes, packed_blocks, least, reach, projected)


def _block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks whose bounds are within reach, each pair once.

    Blocks meet over the grid cells of their first coordinate.
    """
    bounds = blocks.select("block", "label", "size", "low", "high")
    cell = lambda x: F.floor(x / reach).cast("int")
    first, last = cell(F.get("low", F.lit(0))), cell(F.get("high", F.lit(0)))
    left = bounds.select("*", F.explode(F.sequence(first - 1, last + 1)).alias("cell")).alias("l")
    right = bounds.select("*", F.explode(F.sequence(first, last)).alias("cell")).alias("r")
    gaps = F.zip_with(F.zip_with("l.low", "r.high", lambda a, b: a - b), F.zip_with("r.low", "l.high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= reach * reach
    same = (F.col("l.label") == F.col("r.label")) & (F.col("l.size") == F.col("r.size")) & (F.col("l.cell") == F.col("r.cell"))
    return left.join(right, same & (F.col("l.block") <= F.col("r.block")) & near).select(F.col("l.block").alias("a"), F.col("r.block").alias("b")).distinct()


def _linked_rows(found: DataFrame, nodes: DataFrame, blocks: DataFrame, least: float, reach: float, projected) -> DataFrame:
    def links(table: pa.Table) -> pa.Table:
        parts = []
        for row in table.to_pylist():
            read = lambda side: (np.frombuffer(row[f"nodes_{side}"], np.int64), np.frombuffer(row[f"copies_{side}"], np.int64),
                                 np.frombuffer(row[f"unit_{side}"], float).reshape(-1, row["size"]))
            (n1, c1, x), (n2, c2, y) = read("a"), read("b")
            alone = row["a"] == row["b"]
            pairs = [*close_pairs(x, y, projected(x), projected(y), least, reach)]
            i = np.concatenate([p[0] for p in pairs]) if pairs else np.zeros(0, int)
            j = np.concatenate([p[1] for p in pairs]) if pairs else np.zeros(0, int)
            if alone:
                i, j = i[i != j], j[i != j]
                counts, names = np.bincount(i, c2[j], len(n1)), n1
                roots = _group_roots(len(n1), i, j)
            else:
                counts = np.concatenate([np.bincount(i, c2[j], len(n1)), np.bincount(j, c1[i], len(n2))])
                names = np.concatenate([n1, n2])
                roots = _group_roots(len(names), i, j + len(n1))
            linked = counts > 0
            parts.append(pa.table({"node": names[linked], "links": counts[linked].astype(np.int64), "root": names[roots][linked]}))
        return pa.concat_tables(parts)

    side = lambda s: blocks.select(F.col("block").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("nodes", "copies", "unit")], *["size"] * (s == "a"))
    pairs = _block_pairs(blocks, reach).join(side("a"), "a").join(side("b"), "b")
    linked = settled(pairs.groupBy("a", "b").applyInArrow(links, "node bigint, links bigint, root bigint"), "linked")
    others = linked.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.select("node", "copies").join(others, "node", "left").join(groups, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    ids = found.where("node is not null").groupBy("node").agg(F.min("id").alias("least_id"))
    placed = settled(known.join(ids, "node"), "placed")
    names = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = settled(placed.join(names, "component").select("node", "n_links", "component_id"), "found")
    return found.select("id", "node").join(result, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def similarity_report(rows: DataFrame) -> DataFrame:
    """Per vector the number of its links, its component, and whether it is the one to keep."""
    return similar_vectors(rows).select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

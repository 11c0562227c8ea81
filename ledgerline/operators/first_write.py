"""First write wins: picking, inserting and numbering stored rows.

Loading runs one after another where a stored key never changes is the same
as keeping, per key, the row that arrived first among all loaded runs. That
turns a sequential loop over runs into one aggregation keyed by the natural
key, with a map-side partial step before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one smallest in ``order``, with its ``payload``.

    ``min`` over a struct compares fields left to right, so the struct of the
    ordering columns followed by the payload selects the first row whole. The
    aggregation has a partial step on each map task, so repeated keys are
    collapsed before they are shuffled. Keys include the date, so no single
    key holds a large share of rows even when one ticker is hot.
    """
    packed = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                            *[F.col(c).alias(f"p_{c}") for c in payload])).alias("w")
    return (rows.groupBy(*key).agg(packed)
            .select(*key,
                    *[F.col(f"w.o{i}").alias(c) for i, c in enumerate(order)],
                    *[F.col(f"w.p_{c}").alias(c) for c in payload]))


def insert_if_absent(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet: the rows to append.

    An anti join on the key; the batch must already hold one row per key.
    Repeated stored keys do not change an anti join, so no ``distinct`` (and
    no extra shuffle) is needed. Applying the same batch again yields
    nothing, so a rerun is harmless.
    """
    return batch.join(stored.select(*key), list(key), "left_anti")


def with_new_ids(rows: DataFrame, base) -> DataFrame:
    """Number rows uniquely from ``base`` upward without a global window.

    ``monotonically_increasing_id`` is unique across partitions (partition
    index in the high bits), so no single task sees every row. ``base`` is
    one more than the largest stored id, so later loads never reuse an id.
    Ids are written once and never recomputed.
    """
    return rows.withColumn("id", F.lit(base).cast("bigint") + F.monotonically_increasing_id())


def global_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``: the 1-based rank of each row in ``order`` (a total order).

    Distributed like ``zipWithIndex``: a range shuffle sorts rows across many
    tasks, each task numbers its rows locally, and a table with one row per
    partition supplies the offsets. No task ever holds more than its range.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_seq"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
            .drop("_part", "_seq", "_first", "_offset"))

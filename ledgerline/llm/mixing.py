"""Mixing sources to target weights without sorting documents.

Every source gets a target number of words. Documents draw a fixed 64-bit
ticket from their content; a source takes its documents whole as often as the
target allows, and once more those whose ticket lies below a threshold. The
threshold is found from sums by source and ticket digit: the bucket in which
the budget runs out is opened into finer ones, three times in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled, words

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
TOTAL = 1.5  # words of the mix for each word there is
MOST = 2.0  # times a source, and with it each document, may be used
DIGIT_BITS = 12
DIGITS = 3


def ticket() -> Column:
    """The same document always draws the same number."""
    return F.xxhash64("doc_id", "text")


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), ticket().alias("ticket"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Per source its size, its target, and how often all of it is taken.

    Weights go by the order of the sources' code points, the null source last.
    Shares above ``most`` times a source's size are cut there and the rest is
    shared out again by weight. Filling sources up in the order of size for
    each unit of weight finds the final shares in one pass. The windows run
    over one row per source.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = by_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)).withColumn(
        "limit", most * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    here_on = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = total * F.sum("source_size").over(everyone)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(here_on)
    filled = weighed.withColumn("budget", budget).withColumn("full", F.col("limit") <= F.col("weight") * level)
    spare = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everyone), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    target = F.when(F.col("full"), F.col("limit")).otherwise(spare * F.col("weight") / open_weight)
    share = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    return (filled.withColumn("target", target).withColumn("whole", share)
            .select("source", "source_size", "target", "whole",
                    F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)).alias("left")))


def _digits(number: Column, count: int) -> Column:
    """The leading digits of a ticket as one number."""
    return F.shiftrightunsigned(number, 64 - DIGIT_BITS * count)


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add per source the ``edge`` up to which tickets are taken once more.

    Documents before the edge are taken; those on it only if ``with_edge``
    holds, which is when this comes closer to the target.
    """
    state = settled(targets.withColumn("edge", F.lit(0).cast("bigint")), "mix")
    for count in range(1, DIGITS + 1):
        s, t = sized.alias("s"), state.alias("t")
        inside = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")) & (
            F.lit(True) if count == 1 else _digits(F.col("s.ticket"), count - 1) == F.col("t.edge")))
        sums = inside.groupBy("t.source", "t.left", _digits(F.col("s.ticket"), count).alias("digit")).agg(F.sum("s.size").alias("bucket"))
        earlier = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        edges = (sums.withColumn("taken", F.coalesce(F.sum("bucket").over(earlier), F.lit(0)))
                 .where((F.col("taken") <= F.col("left")) & (F.col("left") < F.col("taken") + F.col("bucket")))
                 .select("source", "digit", (F.col("left") - F.col("taken")).alias("rest"), "bucket"))
        e = edges.alias("e")
        state = settled(t.join(e, F.col("t.source").eqNullSafe(F.col("e.source")), "left").select(
            "t.source", "t.source_size", "t.target", "t.whole", F.coalesce("e.rest", F.lit(0.0)).alias("left"),
            F.coalesce("e.digit", F.lit(0)).alias("edge"), (2 * F.col("e.rest") > F.col("e.bucket")).alias("with_edge")), "mix")
    return state


def _copies(number: Column) -> Column:
    place = _digits(number, DIGITS)
    once_more = (place < F.col("t.edge")) | ((place == F.col("t.edge")) & F.coalesce("t.with_edge", F.lit(False)))
    return F.col("t.whole") + F.when(once_more, 1).otherwise(0)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it.

    A null text has size 0. Sources differ from their target by less than the
    size of one document. Rows that repeat id and text share a ticket and are
    taken alike.
    """
    sized = settled(_sizes(docs), "sizes")
    state = thresholds(sized, source_targets(sized))
    return sized.alias("s").join(state.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.doc_id", "s.size", "t.source_size", "t.target", (_copies(F.col("s.ticket")) * F.col("s.size")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed collection: each document as often as the mix takes it, with its columns."""
    sized = settled(_sizes(docs), "sizes")
    state = thresholds(sized, source_targets(sized))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("source"), ticket().alias("ticket")).alias("s")
    taken = rows.join(state.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("s.ticket")).cast("int"))))
    return taken.select("row.*")

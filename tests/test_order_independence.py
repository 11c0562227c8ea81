"""Stored tables and statuses do not depend on row order, column order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import load
from ledgerline.sources.landing import Landing, read_landing
from tests.compare import diff_rows


def _shuffled(landing: Landing, partitions: int) -> Landing:
    def mix(df):
        cols = list(reversed(df.columns))
        return df.select(*cols).repartition(partitions, F.rand(seed=7)).select(*df.columns)
    return Landing(firms=mix(landing.firms), runs=mix(landing.runs),
                   price_bars=mix(landing.price_bars), statement_cells=mix(landing.statement_cells))


def test_shuffled_landing_gives_the_same_load(spark, data_dir):
    landing = read_landing(spark, f"{data_dir}/odd")
    base = load.plan_load(landing)
    mixed = load.plan_load(_shuffled(landing, 13))
    assert not diff_rows(base.audit().collect(), mixed.audit().collect())
    for table in load.LOAD_ORDER:
        assert not diff_rows(base.stored_table(table).collect(), mixed.stored_table(table).collect())


def test_shuffled_landing_gives_the_same_first_rows(spark, data_dir):
    from ledgerline.plans import jobs
    landing_dir = f"{data_dir}/sf0.01"
    landing = read_landing(spark, landing_dir)
    unchained = load.plan_load(_shuffled(landing, 5), chained=False)
    for table in load.LOAD_ORDER:
        want = load.stored_table(landing, table, chained=False)
        assert not diff_rows(want.collect(), unchained.stored_table(table).collect())
    assert jobs.dedup_first_wins(spark, landing_dir).count() > 0

"""The landing area: what collector runs fetched from the market-data vendor.

A landing folder holds four Parquet tables:

* ``firms``           - company register (may repeat tickers)
* ``landing_runs``    - one row per collector run with ``landed_at``
* ``price_bars``      - one row per line of a landed price CSV
* ``statement_cells`` - one row per cell of a landed statement matrix

Only the columns a plan uses are read; Parquet pruning and filter pushdown
do the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

LANDING_TABLES = ("firms", "landing_runs", "price_bars", "statement_cells")
# The run register may arrive as several files (one per delivery).
REGISTER_GLOB = "landing_runs*.parquet"


def _columns(**types) -> StructType:
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, kind())
    return schema


# Streams need the columns of the fact tables before any file is read.
FACT_SCHEMAS = {
    "price_bars": _columns(
        run_id=LongType, source_file=StringType, row_pos=IntegerType, ticker=StringType, bar_time=StringType,
        open=DoubleType, high=DoubleType, low=DoubleType, close=DoubleType, volume=LongType),
    "statement_cells": _columns(
        run_id=LongType, source_file=StringType, ticker=StringType, feed=StringType, period_type=StringType,
        period_end=StringType, period_pos=IntegerType, item_pos=IntegerType, line_item=StringType, cell=StringType),
}


@dataclass(frozen=True)
class Landing:
    firms: DataFrame
    runs: DataFrame
    price_bars: DataFrame
    statement_cells: DataFrame


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, root: str) -> Landing:
    """Lazily open the four landing tables below ``root``."""
    return Landing(
        firms=read_table(spark, root, "firms"),
        runs=spark.read.parquet(f"{root.rstrip('/')}/{REGISTER_GLOB}"),
        price_bars=read_table(spark, root, "price_bars"),
        statement_cells=read_table(spark, root, "statement_cells"),
    )


def run_order(runs: DataFrame) -> DataFrame:
    """``run_id`` with its landing instant, the first key of arrival order.

    Arrival order is (landed_at, run_id); rows of one run are then ordered
    by file name and position. Joining this narrow frame (one row per run)
    onto fact rows lets every first-write-wins decision be one aggregation.
    """
    return runs.select("run_id", "landed_at")


def known_tickers(firms: DataFrame) -> DataFrame:
    """Distinct tickers of the company register."""
    return firms.select("ticker").where(F.col("ticker").isNotNull()).distinct()



def only_runs(landing: Landing, run_ids: DataFrame) -> Landing:
    """The landing tables restricted to some runs (a semi join on ``run_id``)."""
    def keep(df: DataFrame) -> DataFrame:
        return df.join(run_ids.select("run_id"), "run_id", "left_semi")
    return Landing(firms=landing.firms, runs=keep(landing.runs),
                   price_bars=keep(landing.price_bars), statement_cells=keep(landing.statement_cells))

"""Landed files: routing by name, provenance and offered-row audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import file_dataset, file_period_type, file_ticker


def landed_files(bars: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct (run_id, source_file) of both landing tables."""
    return (bars.select("run_id", "source_file")
            .unionByName(cells.select("run_id", "source_file")).distinct())


def route_files(files: DataFrame) -> DataFrame:
    """Keep files whose name ends in a known suffix, with their dataset.

    Matching is by suffix only and case-sensitive, so a name that merely
    contains ``balance`` elsewhere is not routed.
    """
    return (files.select("run_id", "source_file", file_dataset(F.col("source_file")).alias("dataset"))
            .where(F.col("dataset").isNotNull()))


def tag_provenance(bars: DataFrame, cells: DataFrame) -> DataFrame:
    """Ticker, dataset and frequency named by each landed file, beside its ticker column.

    ``column_ticker`` is the ticker written on the file's first line. The two
    tickers may differ; loads use the column.
    """
    price_files = (bars.groupBy("run_id", "source_file")
                   .agg(F.min_by("ticker", "row_pos").alias("column_ticker")))
    statement_files = (cells.groupBy("run_id", "source_file")
                       .agg(F.min(F.struct("period_pos", "item_pos", "ticker")).alias("first"))
                       .select("run_id", "source_file", F.col("first.ticker").alias("column_ticker")))
    name = F.col("source_file")
    return (price_files.unionByName(statement_files)
            .select("run_id", "source_file", file_ticker(name).alias("file_ticker"),
                    file_dataset(name).alias("dataset"), file_period_type(name).alias("period_type"),
                    "column_ticker"))


def load_audit(bars: DataFrame, cells: DataFrame) -> DataFrame:
    """Data lines offered by every landed file, whatever was inserted.

    Price files count their bars; statement files count distinct periods.
    """
    price_files = (bars.groupBy("run_id", "source_file")
                   .agg(F.count(F.lit(1)).alias("rows_offered"))
                   .withColumn("dataset", F.lit("stock_prices")))
    statement_files = (cells.groupBy("run_id", "source_file")
                       .agg(F.min(F.struct("period_pos", "item_pos", "feed")).alias("first"),
                            F.count_distinct("period_pos").alias("rows_offered"))
                       .select("run_id", "source_file", F.col("first.feed").alias("dataset"),
                               "rows_offered"))
    return price_files.unionByName(statement_files).select(
        "run_id", "source_file", "dataset", F.col("rows_offered").cast("bigint"))

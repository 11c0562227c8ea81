"""Build small landing folders from rows written in the test itself.

Companies, tickers, prices and statement figures made here are made up for
the tests; they only need to exercise the rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

FIRMS = StructType([
    StructField("ticker", StringType()), StructField("name", StringType()),
    StructField("headquarters", StringType()), StructField("founded", IntegerType()),
    StructField("business_model", StringType()), StructField("recorded_at", TimestampType()),
])
RUNS = StructType([
    StructField("run_id", LongType()), StructField("landed_at", TimestampType()),
    StructField("collector_version", StringType()), StructField("tickers", ArrayType(StringType())),
])
BARS = StructType([
    StructField("run_id", LongType()), StructField("source_file", StringType()),
    StructField("row_pos", IntegerType()), StructField("ticker", StringType()),
    StructField("bar_time", StringType()), StructField("open", DoubleType()),
    StructField("high", DoubleType()), StructField("low", DoubleType()),
    StructField("close", DoubleType()), StructField("volume", LongType()),
    StructField("dividends", DoubleType()), StructField("stock_splits", DoubleType()),
])
CELLS = StructType([
    StructField("run_id", LongType()), StructField("source_file", StringType()),
    StructField("ticker", StringType()), StructField("feed", StringType()),
    StructField("period_type", StringType()), StructField("period_end", StringType()),
    StructField("period_pos", IntegerType()), StructField("item_pos", IntegerType()),
    StructField("line_item", StringType()), StructField("cell", StringType()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def firm(ticker, name="Example Co.", recorded="2018-01-01 00:00:00", hq="Springfield, XX",
         founded=2000, model="TPO"):
    return (ticker, name, hq, founded, model, ts(recorded))


def bars(run_id, ticker, days, source_file=None):
    """``days``: list of (bar_time, close) or (bar_time, open, high, low, close, volume)."""
    name = source_file or f"{ticker}_stock_prices.csv"
    rows = []
    for pos, day in enumerate(days):
        if len(day) == 2:
            bar_time, close = day
            values = (close, close, close, close, 1000)
        else:
            bar_time, *values = day
        rows.append((run_id, name, pos, ticker, bar_time, *values, 0.0, 0.0))
    return rows


def statement(run_id, ticker, feed, period_type, periods, labels=None, source_file=None):
    """Cells of one landed statement file.

    ``periods``: list of (period_end, {label: cell text or None}). ``labels``
    fixes the item order of the file (default: order of first appearance).
    """
    name = source_file or f"{ticker}_{feed}_{period_type}.csv"
    if labels is None:
        labels = []
        for _, cells in periods:
            for label in cells:
                if label not in labels:
                    labels.append(label)
    rows = []
    for period_pos, (period_end, cells) in enumerate(periods):
        for item_pos, label in enumerate(labels):
            rows.append((run_id, name, ticker, feed, period_type, period_end, period_pos,
                         item_pos, label, cells.get(label)))
    return rows


def write_landing(spark, root, firms, runs, price_rows, cell_rows) -> str:
    for name, schema, rows in (("firms", FIRMS, firms), ("landing_runs", RUNS, runs),
                               ("price_bars", BARS, price_rows),
                               ("statement_cells", CELLS, cell_rows)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root

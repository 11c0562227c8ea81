"""Load integrity: the rules a batch must pass before anything is written.

Parquet enforces no keys, lengths or references, so these checks carry the
constraints of the stored tables. Every check is a narrow expression or a
join against the (distinct, small) ticker register; results are rows, never
driver-side lists, so they scale with the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import leading_date
from ledgerline.functions.numeric import price_out_of_range
from ledgerline.schemas import FEED_TABLE, LOAD_ORDER, PERIOD_TYPE_MAX, TICKER_MAX

RULE_COLUMNS = ("table_name", "run_id", "source_file", "row_pos", "rule")


def table_of_feed(feed: Column) -> Column:
    """Stored table a statement feed loads into."""
    expr = None
    for f, table in FEED_TABLE.items():
        expr = F.when(feed == f, F.lit(table)) if expr is None else expr.when(feed == f, F.lit(table))
    return expr


def price_rule_flags(bars: DataFrame) -> list[tuple[str, Column]]:
    """(rule, broken?) for landed price bars; prices are checked before rounding."""
    date_ok = leading_date(F.col("bar_time")).isNotNull()
    return [
        ("ticker_missing", F.col("ticker").isNull()),
        ("ticker_too_long", F.length("ticker") > TICKER_MAX),
        ("date_missing", ~date_ok),
        ("amount_out_of_range", price_out_of_range(F.col("open")) | price_out_of_range(F.col("high"))
         | price_out_of_range(F.col("low")) | price_out_of_range(F.col("close"))),
    ]


def line_rule_flags() -> list[tuple[str, Column]]:
    """(rule, broken?) for conformed statement lines (see ``conform_lines``)."""
    return [
        ("ticker_missing", F.col("ticker").isNull()),
        ("ticker_too_long", F.length("ticker") > TICKER_MAX),
        ("date_missing", F.col("period_date").isNull()),
        ("period_type_missing", F.col("period_type").isNull()
         | (F.length("period_type") > PERIOD_TYPE_MAX)),
        ("amount_out_of_range", F.col("amount_overflow")),
    ]


def any_rule(flags: list[tuple[str, Column]]) -> Column:
    out = F.lit(False)
    for _, cond in flags:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def _explode_rules(df: DataFrame, flags: list[tuple[str, Column]]) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flags]))
    return (df.select("table_name", "run_id", "source_file", "row_pos", F.explode(broken).alias("rule")))


def check_column_rules(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed row and broken rule, for prices and statement lines.

    ``lines`` are conformed statement lines with ``amount_overflow``; their
    ``row_pos`` is the line's period_pos. Rows breaking no rule give nothing.
    """
    price_rows = bars.select(F.lit("stock_prices").alias("table_name"), "run_id", "source_file",
                             "row_pos", "ticker", "bar_time", "open", "high", "low", "close")
    line_rows = lines.select(table_of_feed(F.col("feed")).alias("table_name"), "run_id",
                             "source_file", F.col("period_pos").alias("row_pos"), "ticker",
                             "period_date", "period_type", "amount_overflow")
    return _explode_rules(price_rows, price_rule_flags(bars)).unionByName(
        _explode_rules(line_rows, line_rule_flags()))


def unknown_ticker_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose non-NULL ticker equals no known ticker exactly."""
    return rows.where(F.col("ticker").isNotNull()).join(known, "ticker", "left_anti")


def check_foreign_key(bars: DataFrame, lines: DataFrame, known: DataFrame) -> DataFrame:
    """Landed price rows and statement lines whose ticker is not a known company."""
    price_rows = bars.select(F.lit("stock_prices").alias("table_name"), "run_id", "source_file",
                             "row_pos", "ticker")
    line_rows = lines.select(table_of_feed(F.col("feed")).alias("table_name"), "run_id",
                             "source_file", F.col("period_pos").alias("row_pos"), "ticker")
    return unknown_ticker_rows(price_rows.unionByName(line_rows), known).select(
        "table_name", "run_id", "source_file", "row_pos", "ticker")


def broken_rows(bars: DataFrame, lines: DataFrame, known: DataFrame) -> DataFrame:
    """Landed rows that may not be stored: one row each, with all rules it breaks and its content as JSON.

    A ticker that is not a known company counts as the rule ``ticker_unknown``.
    """
    out = None
    for rows, table, position, flags in ((bars, F.lit("stock_prices"), "row_pos", price_rule_flags(bars)),
                                         (lines, table_of_feed(F.col("feed")), "period_pos", line_rule_flags())):
        content = F.to_json(F.struct(*rows.columns)).alias("content")
        unknown = ("ticker_unknown", F.col("ticker").isNotNull() & ~F.col("known_ticker"))
        rules = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in (*flags, unknown)]))
        part = flag_known(rows, known).select(table.alias("table_name"), "run_id", "source_file", F.col(position).alias("row_pos"),
                                              rules.alias("rules"), content).where(F.size("rules") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def flag_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``known_ticker``: whether the row's ticker is in the register.

    A left join against the distinct register adds one boolean and never
    multiplies rows; Spark broadcasts the register only while it is small.
    """
    marked = known.select("ticker", F.lit(True).alias("known_ticker"))
    return (rows.join(marked, "ticker", "left")
            .withColumn("known_ticker", F.coalesce(F.col("known_ticker"), F.lit(False))))


def run_tables(runs: DataFrame) -> DataFrame:
    """Every run paired with the four target tables (no join needed)."""
    return runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in LOAD_ORDER]))
                       .alias("table_name"))


def validate_runs(runs: DataFrame, batch_summary: DataFrame) -> DataFrame:
    """Per run and target table: number of breaking rows and validity.

    ``batch_summary`` has run_id, table_name and violations for the pairs
    that had rows; pairs without rows are valid with 0.
    """
    return (run_tables(runs)
            .join(batch_summary.select("run_id", "table_name", "violations"),
                  ["run_id", "table_name"], "left")
            .select("run_id", "table_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("valid", F.col("violations") == 0))


# The seven feeds a collector run asks for per ticker: prices, then each
# statement at both frequencies.
EXPECTED_FEEDS = (("stock_prices", "daily"),) + tuple(
    (feed, period_type) for feed in ("income", "balance", "cashflow")
    for period_type in ("annual", "quarterly"))


def expected_file(ticker: Column, dataset: Column, period_type: Column) -> Column:
    return F.when(dataset == "stock_prices", F.concat(ticker, F.lit("_stock_prices.csv"))) \
        .otherwise(F.concat(ticker, F.lit("_"), dataset, F.lit("_"), period_type, F.lit(".csv")))


def missing_feeds(runs: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Requested (ticker, feed) combinations of each run for which nothing landed.

    ``landed_files`` has run_id and source_file. The expected file names are
    generated per run with ``explode`` (no cross join) and matched with an
    anti join, so the check is distributed over runs and tickers.
    """
    feeds = F.array(*[F.struct(F.lit(d).alias("dataset"), F.lit(p).alias("period_type"))
                      for d, p in EXPECTED_FEEDS])
    expected = (runs.select("run_id", F.explode(F.array_distinct("tickers")).alias("ticker"))
                .where(F.col("ticker").isNotNull())
                .select("run_id", "ticker", F.explode(feeds).alias("f"))
                .select("run_id", "ticker", F.col("f.dataset").alias("dataset"),
                        F.col("f.period_type").alias("period_type"))
                .withColumn("source_file",
                            expected_file(F.col("ticker"), F.col("dataset"), F.col("period_type"))))
    return (expected.join(landed_files.select("run_id", "source_file").distinct(),
                          ["run_id", "source_file"], "left_anti")
            .select("run_id", "ticker", "dataset", "period_type"))


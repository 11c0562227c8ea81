"""Daily price bars: from landed vendor rows to typed price rows.

All operators but ``rebased_closes`` are narrow projections; they keep one output row per
landed bar, so they fuse into the Parquet scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import leading_date
from ledgerline.functions.numeric import finite_or_null, price_amount
from ledgerline.operators.first_write import first_per_key

BAR_ID = ("run_id", "source_file", "row_pos")
PRICE_COLUMNS = ("open", "high", "low", "close")


def to_local_date(bars: DataFrame) -> DataFrame:
    """Trading date of each bar from the first 10 characters of ``bar_time``."""
    return bars.select(*BAR_ID, "bar_time", leading_date(F.col("bar_time")).alias("date"))


def nan_to_null(bars: DataFrame) -> DataFrame:
    """Prices with NaN and infinities turned into NULL; other values unchanged."""
    return bars.select(*BAR_ID, *[finite_or_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
                       "volume")


def cast_fixed_scale(bars: DataFrame) -> DataFrame:
    """Prices as ``decimal(10,2)`` (half away from zero) and volume as bigint."""
    return bars.select(*BAR_ID, *[price_amount(F.col(c)).alias(c) for c in PRICE_COLUMNS],
                       F.col("volume").cast("bigint").alias("volume"))


def normalize_prices(bars: DataFrame) -> DataFrame:
    """Typed daily price rows, one per landed bar, vendor extras dropped.

    Columns: run_id, source_file, row_pos, ticker, date, open, high, low,
    close (decimal(10,2)), volume (bigint). Repeated days are all kept; the
    loader decides which one is stored.
    """
    return bars.select(
        *BAR_ID,
        "ticker",
        leading_date(F.col("bar_time")).alias("date"),
        *[price_amount(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def price_history(bars: DataFrame, tickers: DataFrame, start: str = "2019-01-01",
                  end: str = "2027-01-01") -> DataFrame:
    """Normalised bars of the given tickers with ``start <= date < end``.

    ``tickers`` is a one-column frame of wanted tickers (exact match). It is
    joined as a semi join, so the list may be any size; Spark broadcasts it
    only when its measured size is under the broadcast threshold.
    """
    norm = normalize_prices(bars)
    wanted = tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct()
    in_range = (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    return (norm.where(F.col("ticker").isNotNull() & in_range)
            .join(wanted, "ticker", "left_semi")
            .select(*BAR_ID, "ticker", "date", *PRICE_COLUMNS, "volume"))


def rebased_closes(loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored closes on the basis of each company's newest run.

    The vendor re-adjusts past prices at every fetch, so days stored from
    different runs differ in basis. ``loaded`` are the rows of all loaded runs,
    ``stored`` the first row of each day; both have the ``landed_close``. Two
    successive runs of a company are linked by the ratio of their closes on the
    latest day for which both have one above 0, and by 1 without such a day. A
    day's factor is the product of the links from its run on.
    """
    first = first_per_key(loaded, ("ticker", "landed_at", "run_id", "date"), ("source_file", "row_pos"), ("landed_close",))
    in_order = Window.partitionBy("ticker").orderBy("landed_at", "run_id")
    runs = loaded.select("ticker", "landed_at", "run_id").distinct().withColumn("turn", F.row_number().over(in_order))
    # NaN is larger than any number.
    usable = first.where("landed_close > 0 and landed_close < double('infinity')").join(runs.drop("landed_at"), ["ticker", "run_id"])
    following = F.lead(F.struct("turn", "landed_close")).over(Window.partitionBy("ticker", "date").orderBy("turn"))
    links = (usable.withColumn("next", following).where("next.turn = turn + 1").groupBy("ticker", "turn")
             .agg(F.max_by(F.col("next.landed_close") / F.col("landed_close"), "date").alias("link")))
    onwards = Window.partitionBy("ticker").orderBy(F.desc("turn")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = runs.join(links, ["ticker", "turn"], "left").select(
        "ticker", "run_id", F.product(F.coalesce("link", F.lit(1.0))).over(onwards).alias("factor"))
    return stored.where("close is not null").join(factors, ["ticker", "run_id"]).select(
        "ticker", "date", "close", "factor", (F.col("landed_close") * F.col("factor")).alias("rebased_close"))

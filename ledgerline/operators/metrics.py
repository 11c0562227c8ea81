"""Operating metrics that companies disclose beside their statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import leading_date
from ledgerline.functions.numeric import NUMBER_PATTERN, percent, rounded_ratio_double
from ledgerline.functions.text import strip_space
from ledgerline.operators.integrity import flag_known
from ledgerline.operators.reports import filter_annual
from ledgerline.schemas import MONEY, PERIOD_TYPE_MAX, PRICE, TICKER_MAX

_WHOLE = "decimal(20,0)"


def _number(name: str, kind) -> Column:
    text = strip_space(F.col(name))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(kind))


def _too_large(name: str, kind) -> Column:
    return F.coalesce(strip_space(F.col(name)).rlike(NUMBER_PATTERN), F.lit(False)) & _number(name, kind).isNull()


def conform_metrics(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Typed metric rows with ``bad``: whether the row breaks a rule and so fails its run.

    Text that is no finite number is NULL. Numbers of customers are rounded
    straight to whole ones. ``known`` holds the registered tickers.
    """
    customers = _number("customers", _WHOLE)
    date = leading_date(F.col("period_end"))
    broken = (F.col("ticker").isNull() | ~F.col("known_ticker") | (F.length("ticker") > TICKER_MAX)
              | (F.length("period_type") > PERIOD_TYPE_MAX) | date.isNull()
              | _too_large("installed_mw", PRICE) | _too_large("customers", _WHOLE) | _too_large("recurring_revenue", MONEY)
              | F.coalesce(F.abs(customers) >= 2 ** 31, F.lit(False)))
    return flag_known(lines, known).select(
        "run_id", "source_file", "row_pos", "ticker", date.alias("period_date"), "period_type",
        _number("installed_mw", PRICE).alias("installed_mw"), customers.try_cast("int").alias("customers"),
        _number("recurring_revenue", MONEY).alias("recurring_revenue"), F.coalesce(broken, F.lit(False)).alias("bad"))


def unit_economics(metrics: DataFrame, income: DataFrame, balance: DataFrame) -> DataFrame:
    """Recurring share of revenue, revenue per customer and debt per megawatt, per annual metrics row."""
    key = ["ticker", "period_date"]
    rows = (filter_annual(metrics).join(filter_annual(income).select(*key, "revenue"), key, "left")
            .join(filter_annual(balance).select(*key, "total_debt"), key, "left"))
    return rows.select(
        *key, "installed_mw", "customers", "recurring_revenue", "revenue", "total_debt",
        percent(F.col("recurring_revenue"), F.col("revenue"), 2).alias("recurring_share_pct"),
        rounded_ratio_double(F.col("revenue"), F.col("customers").cast("decimal(10,0)"), 2).alias("revenue_per_customer"),
        rounded_ratio_double(F.col("total_debt"), F.col("installed_mw"), 2).alias("debt_per_mw"))

"""Text helpers: label trimming, landed file names, display labels, CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind; inner spaces and case stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


# Landed file names: {ticker}_stock_prices.csv and {ticker}_{feed}_{period_type}.csv.
PRICE_SUFFIX = "_stock_prices.csv"
STATEMENT_SUFFIXES = {
    f"_{feed}_{period_type}.csv": (feed, period_type)
    for feed in ("income", "balance", "cashflow")
    for period_type in ("annual", "quarterly")
}


def file_ticker(source_file: Column) -> Column:
    """The ticker a landed file name starts with: text before the first underscore."""
    return F.substring_index(source_file, "_", 1)


def file_dataset(source_file: Column) -> Column:
    """stock_prices, income, balance or cashflow from the name's suffix; NULL otherwise."""
    expr = F.when(source_file.endswith(PRICE_SUFFIX), F.lit("stock_prices"))
    for suffix, (feed, _) in STATEMENT_SUFFIXES.items():
        expr = expr.when(source_file.endswith(suffix), F.lit(feed))
    return expr


def file_period_type(source_file: Column) -> Column:
    """annual or quarterly from a statement file's suffix; NULL otherwise."""
    expr = None
    for suffix, (_, period_type) in STATEMENT_SUFFIXES.items():
        cond = source_file.endswith(suffix)
        expr = F.when(cond, F.lit(period_type)) if expr is None else expr.when(cond, F.lit(period_type))
    return expr


def _format(value: Column, pattern: str) -> Column:
    """SQL ``format_number`` with a decimal pattern (half-even on the binary value)."""
    return F.call_function("format_number", value, F.lit(pattern))


def billions_label(amount: Column) -> Column:
    """'$2.96B': the amount in billions as a double printed with 2 decimals.

    ``format_number`` rounds the double's exact binary value, ties to even,
    and prints no thousands separator with this pattern.
    """
    return F.concat(F.lit("$"), _format(amount.cast("double") / F.lit(1e9), "0.00"), F.lit("B"))


def margin_label(pct: Column) -> Column:
    """'11.2% net margin' from a percentage double, 1 decimal."""
    return F.concat(_format(pct.cast("double"), "0.0"), F.lit("% net margin"))


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when it holds a comma, quote, line break or edge space."""
    needs_quotes = c.rlike('[",\\r\\n]') | (c != F.regexp_replace(c, _EDGE_SPACE, "")) | (c == "")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)

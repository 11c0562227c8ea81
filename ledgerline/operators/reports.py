"""Reports over the stored tables: growth, margins, leverage, cash flow, prices.

Every report is a lazy DataFrame. Window functions partition by ticker and
sort by period within it; a company has a handful of annual rows, so these
windows stay small however many companies there are. Ratios use
:func:`ledgerline.functions.numeric.rounded_ratio`, which rounds the exact
quotient once, half away from zero. Reports are not globally sorted; use
:func:`sort_series` where row order matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_start
from ledgerline.functions.numeric import exact_mean, percent, rounded_ratio, rounded_ratio_double
from ledgerline.functions.text import billions_label, margin_label
from ledgerline.schemas import TABLES


# -- filters -----------------------------------------------------------------

def filter_annual(df: DataFrame, period_type: str = "annual") -> DataFrame:
    """Rows of one frequency (exact match), chosen before any window runs."""
    return df.where(F.col("period_type") == period_type)


def filter_ticker(df: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Rows of the chosen companies (exact, case-sensitive match)."""
    return df.where(F.col("ticker").isin(list(tickers)))


def drop_null_measure(df: DataFrame, *measures: str) -> DataFrame:
    """Rows where every given measure is present; run after windows are computed."""
    return df.dropna(subset=list(measures))


def sort_series(df: DataFrame, time_col: str) -> DataFrame:
    """Order by ticker, then time, ascending, NULLs last."""
    return df.orderBy(F.col("ticker").asc_nulls_last(), F.col(time_col).asc_nulls_last())


# -- windows -----------------------------------------------------------------

def _by_ticker(time_col: str) -> Window:
    return Window.partitionBy("ticker").orderBy(time_col)


def previous_value(measure: str, time_col: str = "period_date") -> Column:
    """The measure of the ticker's previous row in time order (NULLs not skipped)."""
    return F.lag(measure).over(_by_ticker(time_col))


def lag_prev_period(annual: DataFrame, measure: str) -> DataFrame:
    """Each annual row with the previous annual value of ``measure``."""
    return annual.select("ticker", "period_date", measure,
                         previous_value(measure).alias(f"prev_{measure}"))


def growth(current: Column, previous: Column, places: int) -> Column:
    """Change from ``previous`` in percent, rounded once; NULL for a 0 or NULL base."""
    return percent(current - previous, previous, places)


def growth_pct(annual: DataFrame, measure: str) -> DataFrame:
    """Growth of ``measure`` against the previous annual row, at 2 and 1 places.

    Both precisions are rounded from the exact quotient (12.449 gives 12.45
    and 12.4). The previous value is bound to a column once, so the plan has
    a single window.
    """
    with_prev = annual.select("ticker", "period_date", measure,
                              previous_value(measure).alias("_prev"))
    return with_prev.select("ticker", "period_date", measure,
                            growth(F.col(measure), F.col("_prev"), 2).alias("growth_2"),
                            growth(F.col(measure), F.col("_prev"), 1).alias("growth_1"))


def latest_per_ticker(df: DataFrame, measure: str, time_col: str = "period_date",
                      columns: Sequence[str] | None = None) -> DataFrame:
    """The newest row per ticker among rows where ``measure`` is present.

    ``row_number() == 1`` is planned as a group limit that also runs before
    the shuffle, so only one row per ticker and map task is exchanged.
    """
    ranked = (df.where(F.col(measure).isNotNull())
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy("ticker").orderBy(F.col(time_col).desc())))
              .where(F.col("_rank") == 1).drop("_rank"))
    return ranked.select(*columns) if columns else ranked


# -- statement reports -------------------------------------------------------

def revenue_trends(income: DataFrame, period_type: str = "annual") -> DataFrame:
    """Revenue, the previous period's revenue and growth in percent (2 places).

    ``period_type`` picks the frequency before the previous-row lookup:
    annual rows give year-over-year growth, quarterly rows quarter-over-quarter.
    """
    annual = filter_annual(income, period_type)
    with_prev = annual.select("ticker", "period_date", "revenue",
                              previous_value("revenue").alias("prev_revenue"))
    return with_prev.withColumn("yoy_growth_pct",
                                growth(F.col("revenue"), F.col("prev_revenue"), 2))


def profitability(income: DataFrame) -> DataFrame:
    """Annual net income and net margin in percent of revenue (2 places)."""
    return filter_annual(income).select(
        "ticker", "period_date", "net_income",
        percent(F.col("net_income"), F.col("revenue"), 2).alias("net_margin_pct"))


def debt_levels(balance: DataFrame) -> DataFrame:
    """Annual debt, equity and debt-to-equity (plain ratio, 2 places, sign kept)."""
    return filter_annual(balance).select(
        "ticker", "period_date", "total_debt", "total_equity",
        rounded_ratio_double(F.col("total_debt"), F.col("total_equity"), 2).alias("debt_to_equity"))


def free_cash_flow(cash_flows: DataFrame) -> DataFrame:
    """Annual operating cash flow, capital expenditure and free cash flow, as stored."""
    return filter_annual(cash_flows).select(
        "ticker", "period_date", "operating_cash_flow", "capital_expenditure", "free_cash_flow")


def cash_flow_overview(cash_flows: DataFrame) -> DataFrame:
    """The dashboard's narrow cash-flow dataset: operating and free cash flow."""
    return filter_annual(cash_flows).select(
        "ticker", "period_date", "operating_cash_flow", "free_cash_flow")


def income_overview(income: DataFrame) -> DataFrame:
    """Annual revenue, gross profit, net income, margins (2 places), growth (1 place)."""
    annual = filter_annual(income)
    with_prev = annual.select("ticker", "period_date", "revenue", "gross_profit", "net_income",
                              previous_value("revenue").alias("_prev"))
    return with_prev.select(
        "ticker", "period_date", "revenue", "gross_profit", "net_income",
        percent(F.col("gross_profit"), F.col("revenue"), 2).alias("gross_margin_pct"),
        percent(F.col("net_income"), F.col("revenue"), 2).alias("net_margin_pct"),
        growth(F.col("revenue"), F.col("_prev"), 1).alias("yoy_growth_pct"))


def cash_to_assets(balance: DataFrame, places: int = 4) -> DataFrame:
    """Cash over total assets for every stored balance row, both frequencies."""
    return balance.select(
        "ticker", "period_date", "period_type",
        rounded_ratio_double(F.col("cash"), F.col("total_assets"), places).alias("cash_to_assets"))


def gross_margin_roundings(income: DataFrame) -> DataFrame:
    """Annual gross margin rounded once from the exact quotient to 0, 1 and 2 places."""
    annual = filter_annual(income)
    return annual.select(
        "ticker", "period_date",
        *[rounded_ratio(F.col("gross_profit"), F.col("revenue"), p, multiplier=100)
          .cast("double").alias(f"r{p}") for p in (0, 1, 2)])


# -- price reports -----------------------------------------------------------

def close_history(prices: DataFrame) -> DataFrame:
    """Every stored daily close, NULL closes kept."""
    return prices.select("ticker", "date", "close")


def with_year(prices: DataFrame) -> DataFrame:
    """Stored price keys with the first day of their calendar year."""
    return prices.select("ticker", "date", year_start(F.col("date")).alias("year"))


def stock_performance(prices: DataFrame) -> DataFrame:
    """Mean, lowest and highest close per ticker and calendar year.

    The mean is the exact sum of 2-place closes over their count, rounded
    once half away from zero; NULL closes are ignored. A hash aggregation
    with a partial step per map task, so a hot ticker does not pile up in
    one task before the shuffle.
    """
    yearly = (prices.groupBy("ticker", year_start(F.col("date")).alias("year"))
              .agg(F.sum("close").alias("_sum"), F.count("close").alias("_n"),
                   F.min("close").alias("min_price"), F.max("close").alias("max_price")))
    return yearly.select(
        "ticker", "year",
        F.when(F.col("_n") > 0, exact_mean(F.col("_sum"), F.col("_n"), 2)).alias("avg_annual_price"),
        "min_price", "max_price")


# -- dashboard ---------------------------------------------------------------

def format_kpi(overview: DataFrame) -> DataFrame:
    """Display labels for every income overview row."""
    return overview.select(
        "ticker", "period_date",
        billions_label(F.col("revenue")).alias("revenue_label"),
        margin_label(F.col("net_margin_pct")).alias("margin_label"))


def kpi_cards(overview: DataFrame) -> DataFrame:
    """Each company's latest annual revenue and that same row's net margin, with labels."""
    latest = latest_per_ticker(overview, "revenue")
    return latest.select(
        "ticker", "period_date", "revenue", "net_margin_pct",
        billions_label(F.col("revenue")).alias("revenue_label"),
        margin_label(F.col("net_margin_pct")).alias("margin_label"))


def _series(name: str, y: Column, keep: Column) -> Column:
    return F.struct(F.lit(name).alias("series"), y.cast("double").alias("y"), keep.alias("keep"))


def chart_series(overview: DataFrame, closes: DataFrame, debt: DataFrame,
                 cash: DataFrame) -> DataFrame:
    """The eight plotted datasets as long rows (series, ticker, x, y).

    The five income series come from one pass over the overview (an
    ``explode`` of per-row candidates), not five scans.
    """
    income_series = F.array(
        _series("revenue", F.col("revenue"), F.col("revenue").isNotNull()),
        _series("yoy_growth_pct", F.col("yoy_growth_pct"), F.col("yoy_growth_pct").isNotNull()),
        _series("net_income", F.col("net_income"), F.col("net_income").isNotNull()),
        _series("net_margin_pct", F.col("net_margin_pct"),
                F.col("net_income").isNotNull() & F.col("net_margin_pct").isNotNull()),
        _series("gross_margin_pct", F.col("gross_margin_pct"),
                F.col("gross_margin_pct").isNotNull()),
    )
    from_income = (overview.select("ticker", F.col("period_date").alias("x"),
                                   F.explode(income_series).alias("s"))
                   .where(F.col("s.keep"))
                   .select(F.col("s.series").alias("series"), "ticker", "x", F.col("s.y").alias("y")))
    from_close = closes.select(F.lit("close").alias("series"), "ticker", F.col("date").alias("x"),
                               F.col("close").cast("double").alias("y"))
    from_debt = (debt.where(F.col("debt_to_equity").isNotNull())
                 .select(F.lit("debt_to_equity").alias("series"), "ticker",
                         F.col("period_date").alias("x"), F.col("debt_to_equity").cast("double").alias("y")))
    from_cash = (cash.where(F.col("free_cash_flow").isNotNull())
                 .select(F.lit("free_cash_flow").alias("series"), "ticker",
                         F.col("period_date").alias("x"), F.col("free_cash_flow").cast("double").alias("y")))
    return from_income.unionByName(from_close).unionByName(from_debt).unionByName(from_cash)


def restatements(lines: DataFrame, stored: DataFrame, feed_measures: Sequence[str],
                 key: Sequence[str] = ("ticker", "period_date", "period_type")) -> DataFrame:
    """Figures that arrived after a key was stored and differ from the stored ones.

    ``lines`` are the loaded lines of one table (with run_id, source_file,
    period_pos); ``stored`` the first-write-wins rows with their origin. One
    output row per later line and measure whose value differs (NULL-safe):
    first write wins ignores these values, so this report shows what was
    restated and by which run. A shuffle join on the natural key.
    """
    s = stored.select(*key, F.col("run_id").alias("stored_run_id"),
                      F.col("source_file").alias("_sf"), F.col("period_pos").alias("_pp"),
                      *[F.col(m).alias(f"_stored_{m}") for m in feed_measures])
    later = (lines.join(s, list(key))
             .where((F.col("run_id") != F.col("stored_run_id")) | (F.col("source_file") != F.col("_sf"))
                    | (F.col("period_pos") != F.col("_pp"))))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_stored_{m}").alias("stored_value"),
                               F.col(m).alias("restated_value")) for m in feed_measures])
    return (later.select(*key, "stored_run_id", "run_id", F.explode(pairs).alias("m"))
            .where(~F.col("m.stored_value").eqNullSafe(F.col("m.restated_value")))
            .select(*key, F.col("m.measure").alias("measure"), "stored_run_id",
                    F.col("m.stored_value").alias("stored_value"), "run_id",
                    F.col("m.restated_value").alias("restated_value")))


def scorecard(overview: DataFrame, closes: DataFrame, debt: DataFrame, cash: DataFrame) -> DataFrame:
    """Each company's latest close, revenue with margin, leverage and free cash flow, with their dates.

    One row per ticker of any of the four datasets. What a company has never
    reported is NULL, with its date. Every dataset is reduced to one row per
    ticker before they meet.
    """
    def latest(df: DataFrame, time_col: str, date: str, measure: str, *others: str) -> DataFrame:
        row = F.max_by(F.struct(F.col(time_col).alias(date), measure, *others), F.when(F.col(measure).isNotNull(), F.col(time_col)))
        return df.groupBy("ticker").agg(row.alias("row")).select("ticker", "row.*")

    found = latest(closes, "date", "close_date", "close")
    for part in (latest(overview, "period_date", "revenue_date", "revenue", "net_margin_pct"),
                 latest(debt, "period_date", "debt_date", "debt_to_equity"),
                 latest(cash, "period_date", "cash_date", "free_cash_flow")):
        found = found.join(part, "ticker", "full_outer")
    return found


def stored_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value of the stored fact tables as a row of its own, missing ones included."""
    found = None
    for name, rows in tables.items():
        spec = TABLES[name]
        date, *frequency = spec.key[1:]
        value = lambda m: F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(22,2)").alias("value"))
        part = rows.select(F.lit(name).alias("table_name"), "ticker", F.col(date).alias("date"),
                           (F.col(frequency[0]) if frequency else F.lit("daily")).alias("period_type"),
                           F.inline(F.array(*[value(m) for m in spec.measures])))
        found = part if found is None else found.unionAll(part)
    return found

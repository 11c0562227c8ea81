"""Analyses over the stored tables that combine several periods, companies or tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_start
from ledgerline.functions.numeric import percent, rounded_ratio, rounded_ratio_double
from ledgerline.functions.text import strip_space
from ledgerline.operators.first_write import first_per_key
from ledgerline.operators.reports import filter_annual
from ledgerline.operators.statements import one_line_item

BUSINESS_MODELS = ("TPO", "Loan", "Mixed")
UNUSUAL_ITEMS = "Total Unusual Items Excluding Goodwill"
SHARES = "Ordinary Shares Number"


def _latest_of_month(table: DataFrame, *measures: str) -> DataFrame:
    """Quarterly rows by calendar month; of several in one month the latest counts."""
    month = (F.year("period_date") * 12 + F.month("period_date")).alias("month")
    return (filter_annual(table, "quarterly").groupBy("ticker", month)
            .agg(F.max(F.struct("period_date", *measures)).alias("row")).select("ticker", "month", "row.*"))


def trailing_twelve_months(income: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Revenue, net income and free cash flow summed over a quarter and the three before it.

    The quarters are the months 0, 3, 6 and 9 months back. A sum is NULL unless
    all four are there and hold the measure.
    """
    quarters = _latest_of_month(income, "revenue", "net_income").join(
        _latest_of_month(cash_flows, "free_cash_flow").drop("period_date"), ["ticker", "month"], "full")
    year = Window.partitionBy("ticker", F.col("month") % 3).orderBy("month").rangeBetween(-9, 0)

    def total(measure: str):
        return F.when(F.count(measure).over(year) == 4, F.sum(measure).over(year)).cast("decimal(22,2)").alias(f"ttm_{measure}")

    return quarters.select("ticker", "period_date", *map(total, ("revenue", "net_income", "free_cash_flow"))).where("period_date is not null")


def shareholder_returns(prices: DataFrame) -> DataFrame:
    """Year-end close, return since the last earlier close, and deepest fall from a peak of the year."""
    closes = prices.where("close is not null").select("ticker", "date", "close", year_start(F.col("date")).alias("year"))
    peak = F.max("close").over(Window.partitionBy("ticker", "year").orderBy("date"))
    fall = F.when(F.col("peak") > 0, percent(F.col("close") - F.col("peak"), F.col("peak"), 2))
    years = closes.withColumn("peak", peak).groupBy("ticker", "year").agg(
        F.max("date").alias("year_end_date"), F.max_by("close", "date").alias("year_end_close"), F.min(fall).alias("max_drawdown_pct"))
    prior = F.lag("year_end_close").over(Window.partitionBy("ticker").orderBy("year"))
    return years.withColumn("prior", prior).select(
        "ticker", "year", "year_end_date", "year_end_close",
        percent(F.col("year_end_close") - F.col("prior"), F.col("prior"), 2).alias("return_pct"), "max_drawdown_pct")


def margins_by_business_model(income: DataFrame, companies: DataFrame) -> DataFrame:
    """Gross and net margin of all companies of a business model together, per year.

    Spellings differ in case and white space only; what is not one of
    BUSINESS_MODELS counts as Other. A margin covers the rows that have both
    of its measures.
    """
    written = F.lower(strip_space(F.col("business_model")))
    model = F.coalesce(*[F.when(written == name.lower(), name) for name in BUSINESS_MODELS], F.lit("Other"))
    rows = filter_annual(income).join(companies.select("ticker", "business_model"), "ticker", "left")

    def margin(measure: str):
        both = F.col(measure).isNotNull() & F.col("revenue").isNotNull()
        return percent(F.sum(F.when(both, F.col(measure))), F.sum(F.when(both, F.col("revenue"))), 2)

    return rows.groupBy(model.alias("business_model"), year_start(F.col("period_date")).alias("year")).agg(
        F.count_distinct("ticker").alias("companies"), F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        margin("gross_profit").alias("gross_margin_pct"), margin("net_income").alias("net_margin_pct"))


def price_gaps(prices: DataFrame) -> DataFrame:
    """Days with a stored price per company and year, against the days anyone traded.

    A company has a row for every year from its first stored day to the last
    year in the table, so a feed that stopped shows as years without days.
    """
    days = prices.select("ticker", "date", year_start(F.col("date")).alias("year"))
    present = days.groupBy("ticker", "year").agg(F.count("*").alias("days_present"), F.max("date").alias("last_date"), F.min("date").alias("first_date"))
    # One row per calendar day at most, whatever the number of companies.
    traded = days.select("year", "date").distinct().select(
        "year", "date", F.count("*").over(Window.partitionBy("year").orderBy(F.desc("date"))).alias("days_left"))
    whole = traded.groupBy("year").agg(F.max("days_left").alias("days_in_year"))
    firsts = present.groupBy("ticker").agg(F.min("first_date").alias("date")).join(traded, "date")
    last_year = days.agg(F.max("year")).scalar()
    grid = firsts.withColumn("last_year", last_year).select(
        "ticker", F.col("year").alias("first_year"), "days_left", F.explode(F.expr("sequence(year, last_year, interval 1 year)")).alias("year"))
    rows = grid.join(whole, "year", "left").join(present, ["ticker", "year"], "left").select(
        "ticker", "year", F.coalesce("days_present", F.lit(0)).cast("bigint").alias("days_present"),
        F.when(F.col("year") == F.col("first_year"), F.col("days_left")).otherwise(F.coalesce("days_in_year", F.lit(0))).cast("bigint").alias("peer_days"), "last_date")
    by_year = Window.partitionBy("ticker").orderBy("year")
    others = F.greatest(F.max("days_present").over(by_year.rowsBetween(Window.unboundedPreceding, -1)),
                        F.max("days_present").over(by_year.rowsBetween(1, Window.unboundedFollowing)))
    return rows.select("ticker", "year", "days_present", "peer_days", (F.col("peer_days") - F.col("days_present")).alias("missing_days"),
                       others.alias("best_other_year"), "last_date")


def with_landed_item(stored: DataFrame, cells: DataFrame, feed: str, label: str, column: str) -> DataFrame:
    """Annual stored rows with a vendor item that is not stored, from the very line that each row came from.

    ``stored`` holds the ``run_id`` of every row. Within a run the first line of
    a company and period is the one that was stored, which leads back to it.
    """
    line = ["run_id", "ticker", "period_date", "period_type"]
    items = first_per_key(one_line_item(cells, feed, label, column), line, ("source_file", "period_pos"), (column,))
    return filter_annual(stored).join(filter_annual(items).select(*line, column), line, "left")


def underlying_income(income: DataFrame, cells: DataFrame) -> DataFrame:
    """Annual net income without one-off items, and both margins.

    Charges are negative; a line without such items had none.
    """
    rows = with_landed_item(income, cells, "income", UNUSUAL_ITEMS, "unusual_items")
    underlying = (F.col("net_income") - F.coalesce("unusual_items", F.lit(0).cast("decimal(20,2)"))).cast("decimal(21,2)")
    return rows.withColumn("underlying_income", underlying).select(
        "ticker", "period_date", "revenue", "net_income", "unusual_items", "underlying_income",
        percent(F.col("net_income"), F.col("revenue"), 2).alias("net_margin_pct"),
        percent(F.col("underlying_income"), F.col("revenue"), 2).alias("underlying_margin_pct"))


def daily_valuation(prices: DataFrame, income: DataFrame, balance: DataFrame, cells: DataFrame, runs: DataFrame) -> DataFrame:
    """What the market pays each day for a company's sales, profit and equity, by the annual figures known then.

    A row is known from the day after its run landed. Prices and statements are
    laid in one order of days per company, in which the latest period so far is
    carried along, so no price row is ever paired with every statement.
    """
    landed = runs.select("run_id", F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("date"))
    period = F.col("period_date")
    earned = filter_annual(income).join(landed, "run_id").select("ticker", "date", F.struct(period, "revenue", "net_income").alias("earned"))
    shares = F.when(F.col("shares") > 0, F.col("shares")).alias("shares")
    owned = with_landed_item(balance, cells, "balance", SHARES, "shares").join(landed, "run_id").select(
        "ticker", "date", F.struct(period, "total_equity", shares).alias("owned"))
    days = prices.where("close is not null").select("ticker", "date", "close")
    rows = days.unionByName(earned, allowMissingColumns=True).unionByName(owned, allowMissingColumns=True)
    # On the day of landing prices come first, so they do not see the new figures yet.
    so_far = Window.partitionBy("ticker").orderBy("date", F.col("close").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = rows.select("ticker", "date", "close", F.max("earned").over(so_far).alias("earned"), F.max("owned").over(so_far).alias("owned")).where("close is not null")
    value = (F.col("close") * F.col("owned.shares")).cast("decimal(31,4)")
    times = lambda part: rounded_ratio(F.col("market_value"), F.col(part), 2, scale=4).cast("double")
    return known.withColumn("market_value", value).select(
        "ticker", "date", "close", F.col("earned.period_date").alias("income_date"), F.col("owned.period_date").alias("balance_date"), "market_value",
        times("earned.revenue").alias("price_to_sales"), times("earned.net_income").alias("price_to_earnings"), times("owned.total_equity").alias("price_to_book"))


def cash_runway(balance: DataFrame, income: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Net debt against a year's EBITDA, and the months that cash lasts at the year's burn, per quarter."""
    def year_sum(table: DataFrame, measure: str, column: str) -> DataFrame:
        year = Window.partitionBy("ticker", F.col("month") % 3).orderBy("month").rangeBetween(-9, 0)
        total = F.when(F.count(measure).over(year) == 4, F.sum(measure).over(year)).cast("decimal(22,2)")
        return _latest_of_month(table, measure).select("ticker", "month", total.alias(column))

    rows = _latest_of_month(balance, "total_debt", "cash")
    for part in (year_sum(income, "ebitda", "ttm_ebitda"), year_sum(cash_flows, "free_cash_flow", "ttm_free_cash_flow")):
        rows = rows.join(part, ["ticker", "month"], "left")
    burn = F.when(F.col("ttm_free_cash_flow") < 0, -F.col("ttm_free_cash_flow"))
    return rows.withColumn("net_debt", (F.col("total_debt") - F.col("cash")).cast("decimal(21,2)")).select(
        "ticker", "period_date", "cash", "net_debt", "ttm_ebitda", "ttm_free_cash_flow",
        rounded_ratio_double(F.col("net_debt"), F.col("ttm_ebitda"), 2).alias("net_debt_to_ebitda"),
        rounded_ratio_double(F.col("cash"), burn, 2, multiplier=12).alias("runway_months"))


def growth_vs_market(income: DataFrame) -> DataFrame:
    """A company's revenue growth beside that of all others together, with its gross margin of both years.

    The others' sums are the year's totals less the company's own part, so no
    company meets another one's rows.
    """
    year = year_start(F.col("period_date"))
    years = filter_annual(income).groupBy("ticker", year.alias("year")).agg(
        F.max(F.struct("period_date", "revenue", "gross_profit")).alias("row")).select("ticker", "year", "row.revenue", "row.gross_profit").where("revenue is not null")
    before = years.select("ticker", F.add_months("year", 12).alias("year"), F.col("revenue").alias("prev_revenue"), F.col("gross_profit").alias("prev_gross_profit"))
    both = years.join(before, ["ticker", "year"])
    totals = both.groupBy("year").agg(F.count("*").alias("companies"), F.sum("revenue").alias("total"), F.sum("prev_revenue").alias("prev_total"))
    growth = lambda now, then: percent(now - then, then, 2)
    others, prev_others = F.col("total") - F.col("revenue"), F.col("prev_total") - F.col("prev_revenue")
    return both.join(totals, "year").select(
        "ticker", "year", growth(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"), (F.col("companies") - 1).alias("peers"),
        growth(others, prev_others).alias("market_growth_pct"), percent(F.col("gross_profit"), F.col("revenue"), 2).alias("gross_margin_pct"),
        percent(F.col("prev_gross_profit"), F.col("prev_revenue"), 2).alias("prev_gross_margin_pct"))

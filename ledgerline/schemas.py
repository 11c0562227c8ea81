"""Types, vendor label mappings and stored-table specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

# Money in statements: 18 integer digits and cents. Ratios of two such values
# keep at least 13 fractional digits in Spark, unlike precision-38 operands.
MONEY = DecimalType(20, 2)
# Prices per share: 8 integer digits and cents.
PRICE = DecimalType(10, 2)

MONEY_LIMIT = 10 ** 18   # smallest magnitude that does not fit MONEY
PRICE_LIMIT = 10 ** 8    # smallest magnitude that does not fit PRICE

# Length limits of the stored text columns.
TICKER_MAX = 10
PERIOD_TYPE_MAX = 10
NAME_MAX = 100
HEADQUARTERS_MAX = 100
BUSINESS_MODEL_MAX = 50

FEEDS = ("income", "balance", "cashflow")
PERIOD_TYPES = ("annual", "quarterly")

# Vendor line-item labels used by the warehouse, per statement feed, in the
# order of the stored columns: label -> column. Matching is exact after
# surrounding white space is removed; every other line item is dropped.
LINE_ITEM_MAP = {
    "income": {
        "Total Revenue": "revenue",
        "Gross Profit": "gross_profit",
        "Operating Income": "operating_income",
        "Net Income": "net_income",
        "EBITDA": "ebitda",
    },
    "balance": {
        "Total Assets": "total_assets",
        "Total Debt": "total_debt",
        "Cash And Cash Equivalents": "cash",
        "Stockholders Equity": "total_equity",
    },
    "cashflow": {
        "Operating Cash Flow": "operating_cash_flow",
        "Capital Expenditure": "capital_expenditure",
        "Free Cash Flow": "free_cash_flow",
    },
}

# Stored table per statement feed.
FEED_TABLE = {"income": "income_statements", "balance": "balance_sheets", "cashflow": "cash_flows"}
TABLE_FEED = {table: feed for feed, table in FEED_TABLE.items()}

# Order in which one run's tables load; a failed table stops the later ones.
LOAD_ORDER = ("stock_prices", "income_statements", "balance_sheets", "cash_flows")

ALL_MEASURES = tuple(col for feed in FEEDS for col in LINE_ITEM_MAP[feed].values())


def measures_of(feed: str) -> tuple[str, ...]:
    return tuple(LINE_ITEM_MAP[feed].values())


@dataclass(frozen=True)
class TableSpec:
    """A stored fact or dimension table: schema, natural key and measures."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    measures: tuple[str, ...] = ()
    feed: str | None = None


def _period_schema(measures: tuple[str, ...], measure_type=MONEY) -> StructType:
    return StructType(
        [StructField("id", LongType()), StructField("ticker", StringType()),
         StructField("period_date", DateType()), StructField("period_type", StringType())]
        + [StructField(m, measure_type) for m in measures])


COMPANIES = TableSpec(
    "companies",
    StructType([
        StructField("ticker", StringType()), StructField("name", StringType()),
        StructField("headquarters", StringType()), StructField("founded", IntegerType()),
        StructField("business_model", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]),
    key=("ticker",),
)

STOCK_PRICES = TableSpec(
    "stock_prices",
    StructType([
        StructField("id", LongType()), StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("open", PRICE), StructField("high", PRICE),
        StructField("low", PRICE), StructField("close", PRICE),
        StructField("volume", LongType()),
    ]),
    key=("ticker", "date"),
    measures=("open", "high", "low", "close", "volume"),
)

STATEMENT_TABLES = {
    feed: TableSpec(FEED_TABLE[feed], _period_schema(measures_of(feed)),
                    key=("ticker", "period_date", "period_type"),
                    measures=measures_of(feed), feed=feed)
    for feed in FEEDS
}

# Operating metrics that companies disclose; a refresh leaves them to a load of their own.
SOLAR_METRICS = TableSpec(
    "solar_metrics",
    StructType([
        StructField("id", LongType()), StructField("ticker", StringType()),
        StructField("period_date", DateType()), StructField("period_type", StringType()),
        StructField("installed_mw", PRICE), StructField("customers", IntegerType()),
        StructField("recurring_revenue", MONEY),
    ]),
    key=("ticker", "period_date", "period_type"),
)

TABLES = {
    spec.name: spec
    for spec in (COMPANIES, STOCK_PRICES, *STATEMENT_TABLES.values(), SOLAR_METRICS)
}

"""Financial statements: from landed cells to typed period rows.

The vendor publishes a matrix per statement: line items (rows) by period
ends (columns). The landing table stores it in long form, one row per cell.
A *statement line* is one period of one landed file, identified by
(run_id, source_file, period_pos). Transposing cells into lines is a single
aggregation keyed by the line, so files whose line items differ in set and
order never shift a value into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import leading_date
from ledgerline.functions.numeric import amount_out_of_range, parse_amount
from ledgerline.functions.text import strip_space
from ledgerline.schemas import FEEDS, LINE_ITEM_MAP, MONEY, measures_of

LINE_ID = ("run_id", "source_file", "period_pos")
CELL_ID = ("run_id", "source_file", "period_pos", "item_pos")
FILE_ID = ("run_id", "source_file")


def trim_labels(cells: DataFrame) -> DataFrame:
    """Line-item labels without surrounding white space (spaces, tabs, ...)."""
    return cells.select(*CELL_ID, strip_space(F.col("line_item")).alias("line_item"))


def measure_of(feed: Column, label: Column) -> Column:
    """Warehouse column a trimmed label maps to within its feed, else NULL."""
    expr = None
    for feed_name, mapping in LINE_ITEM_MAP.items():
        for vendor_label, column in mapping.items():
            cond = (feed == feed_name) & (label == vendor_label)
            expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return expr


def map_line_items(cells: DataFrame) -> DataFrame:
    """Cells whose trimmed label is a used label of the cell's own feed.

    Matching is case-sensitive; repeated labels all appear. ``measure`` is
    the warehouse column name and ``cell`` the text as landed.
    """
    mapped = cells.select(*CELL_ID, measure_of(F.col("feed"), strip_space(F.col("line_item")))
                          .alias("measure"), "cell")
    return mapped.where(F.col("measure").isNotNull())


def coerce_numeric(cells: DataFrame) -> DataFrame:
    """Each cell parsed as ``decimal(20,2)``; unparsable text becomes NULL."""
    return cells.select(*CELL_ID, parse_amount(F.col("cell")).alias("value"))


def _line_head() -> Column:
    """The line's own attributes, taken from its lowest item_pos."""
    return F.min(F.struct("item_pos", "ticker", "feed", "period_type", "period_end")).alias("head")


def transpose_statement(cells: DataFrame) -> DataFrame:
    """One row per statement line with every line item in a map.

    ``items`` maps each trimmed label (case kept) to its cell text; when a
    label repeats in a line, the lowest item_pos wins.
    """
    entries = F.array_sort(F.collect_list(F.struct(
        "item_pos", strip_space(F.col("line_item")).alias("label"), "cell")))
    lines = (cells.groupBy(*LINE_ID)
             .agg(_line_head(), entries.alias("entries")))
    first_of_label = F.filter(
        "entries",
        lambda x, i: ~F.exists(F.slice("entries", 1, i), lambda y: y["label"] == x["label"]))
    return lines.select(
        *LINE_ID,
        F.col("head.ticker").alias("ticker"), F.col("head.feed").alias("feed"),
        F.col("head.period_type").alias("period_type"),
        F.col("head.period_end").alias("period_end"),
        F.map_from_entries(F.transform(first_of_label, lambda x: F.struct(x["label"], x["cell"])))
        .alias("items"),
    )


def conform_lines(cells: DataFrame) -> DataFrame:
    """Statement lines with all twelve measures and validation flags.

    One aggregation per line picks, for every used label, the parsed value
    at the lowest item_pos holding that label (``min_by`` ignores rows whose
    ordering is NULL, i.e. rows with other labels). Measures of other feeds
    are NULL. ``amount_overflow`` is true when a cell with a used label of
    the line's feed is a finite number too large for ``decimal(20,2)``.
    """
    # Each cell is trimmed and parsed once here; the aggregate below only
    # compares labels and picks values.
    labelled = cells.select(
        *CELL_ID, "ticker", "feed", "period_type", "period_end",
        strip_space(F.col("line_item")).alias("label"),
        parse_amount(F.col("cell")).alias("value"),
        amount_out_of_range(F.col("cell")).alias("too_large"))
    aggs = [_line_head()]
    for feed, mapping in LINE_ITEM_MAP.items():
        for vendor_label, column in mapping.items():
            aggs.append(F.min_by(F.col("value"),
                                 F.when(F.col("label") == vendor_label, F.col("item_pos")))
                        .alias(column))
        used = F.col("label").isin(list(mapping))
        aggs.append(F.max(used & F.col("too_large")).alias(f"overflow_{feed}"))
    lines = labelled.groupBy(*LINE_ID).agg(*aggs)
    feed = F.col("head.feed")
    measure_cols = []
    for f in FEEDS:
        for column in measures_of(f):
            measure_cols.append(F.when(feed == f, F.col(column)).cast(MONEY).alias(column))
    overflow = F.coalesce(
        F.when(feed == "income", F.col("overflow_income"))
        .when(feed == "balance", F.col("overflow_balance"))
        .when(feed == "cashflow", F.col("overflow_cashflow")), F.lit(False))
    return lines.select(
        *LINE_ID,
        F.col("head.ticker").alias("ticker"),
        feed.alias("feed"),
        F.col("head.period_type").alias("period_type"),
        leading_date(F.col("head.period_end")).alias("period_date"),
        *measure_cols,
        overflow.alias("amount_overflow"),
    )


def conform_statements(cells: DataFrame) -> DataFrame:
    """Typed statement lines ready for validation and loading.

    Columns: run_id, source_file, period_pos, ticker, feed, period_type,
    period_date and the twelve measures as ``decimal(20,2)``.
    """
    return conform_lines(cells).drop("amount_overflow")


def one_line_item(cells: DataFrame, feed: str, label: str, column: str) -> DataFrame:
    """One vendor item of every line of a feed, read like the mapped ones; NULL where the line lacks it.

    Columns: run_id, source_file, period_pos, ticker, period_type, period_date
    and ``column``.
    """
    labelled = cells.where(F.col("feed") == feed).select(
        *CELL_ID, "ticker", "feed", "period_type", "period_end",
        F.when(strip_space(F.col("line_item")) == label, F.col("item_pos")).alias("place"), "cell")
    lines = labelled.groupBy(*LINE_ID).agg(_line_head(), F.min_by("cell", "place").alias("cell"))
    return lines.select(*LINE_ID, "head.ticker", "head.period_type", leading_date(F.col("head.period_end")).alias("period_date"),
                        parse_amount(F.col("cell")).alias(column))


def union_feeds(lines: DataFrame, feed: str = "income") -> DataFrame:
    """The lines of one feed over all tickers and both frequencies.

    Lines were bound by label, so columns line up by name whatever order or
    set of items each landed file had; a measure a file lacks is NULL.
    """
    return (lines.where(F.col("feed") == feed)
            .select(*LINE_ID, "ticker", "period_type", "period_date", *measures_of(feed)))


def fill_missing_measures(cells: DataFrame) -> DataFrame:
    """Per landed statement file and measure of its feed: does the file have it?

    A measure is present when some line item of the file maps to it, even if
    every cell of it is missing; absent measures load as NULL columns.
    """
    label = strip_space(F.col("line_item"))
    aggs = [F.min(F.struct("period_pos", "item_pos", "feed")).alias("head")]
    for mapping in LINE_ITEM_MAP.values():
        for vendor_label, column in mapping.items():
            aggs.append(F.max(label == vendor_label).alias(column))
    files = cells.groupBy(*FILE_ID).agg(*aggs)
    feed = F.col("head.feed")
    per_feed = None
    for f in FEEDS:
        entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("present"))
                            for m in measures_of(f)])
        per_feed = F.when(feed == f, entries) if per_feed is None else per_feed.when(feed == f, entries)
    return (files.select(*FILE_ID, F.explode(per_feed).alias("m"))
            .select(*FILE_ID, F.col("m.measure").alias("measure"),
                    F.col("m.present").alias("present")))


def statement_cells_long(cells: DataFrame, tickers: DataFrame) -> DataFrame:
    """Landed cells of known companies in one long form, text as landed.

    ``tickers`` is the one-column frame of known tickers; the semi join keeps
    exact matches only.
    """
    wanted = tickers.select(F.col(tickers.columns[0]).alias("ticker")).distinct()
    return (cells.join(wanted, "ticker", "left_semi")
            .select(*CELL_ID, "ticker", F.col("feed").alias("dataset"), "period_type",
                    leading_date(F.col("period_end")).alias("period_date"),
                    "line_item", F.col("cell").alias("value")))


"""Jobs over a landing folder: each takes ``(spark, landing_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each opens the
landing tables lazily, composes operators and returns the plan unexecuted;
Catalyst prunes columns and pushes filters into the Parquet scans. Reports
run over the tables a full refresh would store, planned from the landing
tables so no intermediate copy is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analysis, files, integrity, metrics, prices, reports, statements
from ledgerline.operators.first_write import first_per_key, global_positions
from ledgerline.plans import arrange, catalog, corrections, load, marts
from ledgerline.plans.metrics import plan_metrics
from ledgerline.plans.warehouse import Warehouse, refresh
from ledgerline.session import new_work_dir
from ledgerline.sources.landing import Landing, known_tickers, only_runs, read_landing, read_table, run_order

DEFAULT_HISTORY_START = "2019-01-01"
DEFAULT_HISTORY_END = "2027-01-01"
# Companies shown by the close-price chart filter unless the caller picks others.
DEFAULT_CHART_TICKERS = ("ZQSL", "XVRA")


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return read_landing(spark, landing_dir)


def _stored(landing: Landing, table: str, chained: bool = True) -> DataFrame:
    return load.stored_table(landing, table, chained=chained)


def _warehouse(spark: SparkSession, warehouse_root: str | None, label: str) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_work_dir(spark, label))


# -- normalising landed rows -------------------------------------------------

def normalize_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed daily price rows: trading date, cent prices, integer volume; every landed bar kept."""
    return prices.normalize_prices(_landing(spark, landing_dir).price_bars)


def to_local_date(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The exchange-local trading date of every landed bar."""
    return prices.to_local_date(_landing(spark, landing_dir).price_bars)


def nan_to_null(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed prices with NaN and infinities turned into NULL."""
    return prices.nan_to_null(_landing(spark, landing_dir).price_bars)


def cast_fixed_scale(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed prices at two decimal places and volume as an integer."""
    return prices.cast_fixed_scale(_landing(spark, landing_dir).price_bars)


def conform_statements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed statement lines with the twelve mapped measures, ready for validation."""
    return statements.conform_statements(_landing(spark, landing_dir).statement_cells)


def transpose_statement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per landed statement line with all of its line items in a map."""
    return statements.transpose_statement(_landing(spark, landing_dir).statement_cells)


def trim_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed line-item labels without surrounding white space."""
    return statements.trim_labels(_landing(spark, landing_dir).statement_cells)


def map_line_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed cells whose label is one of the twelve used labels of their feed, renamed."""
    return statements.map_line_items(_landing(spark, landing_dir).statement_cells)


def coerce_numeric(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed cell parsed as an exact two-place amount (NULL when not a number)."""
    return statements.coerce_numeric(_landing(spark, landing_dir).statement_cells)


def fill_missing_measures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed statement file: which measures of its feed it carries."""
    return statements.fill_missing_measures(_landing(spark, landing_dir).statement_cells)


def union_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Income lines of all tickers and both frequencies in one table, aligned by name."""
    cells = _landing(spark, landing_dir).statement_cells
    return statements.union_feeds(statements.conform_statements(cells), "income")


def tag_provenance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ticker, dataset and frequency named by each landed file, beside its ticker column."""
    landing = _landing(spark, landing_dir)
    return files.tag_provenance(landing.price_bars, landing.statement_cells)


def scan_routed_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed files routed to their dataset by file-name suffix."""
    landing = _landing(spark, landing_dir)
    return files.route_files(files.landed_files(landing.price_bars, landing.statement_cells))


def load_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Data lines offered by every landed file, whatever was inserted."""
    landing = _landing(spark, landing_dir)
    return files.load_audit(landing.price_bars, landing.statement_cells)


def src_price_history(spark: SparkSession, landing_dir: str, tickers: DataFrame | None = None,
                      start: str = DEFAULT_HISTORY_START,
                      end: str = DEFAULT_HISTORY_END) -> DataFrame:
    """Landed bars of ``tickers`` (default: every registered company) in [start, end)."""
    landing = _landing(spark, landing_dir)
    wanted = tickers if tickers is not None else known_tickers(landing.firms)
    return prices.price_history(landing.price_bars, wanted, start, end)


def src_statements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed statement cells of registered companies in one long form."""
    landing = _landing(spark, landing_dir)
    return statements.statement_cells_long(landing.statement_cells, known_tickers(landing.firms))


# -- integrity -----------------------------------------------------------------

def check_column_rules(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rows breaking required-value, length or range rules, one row per rule."""
    landing = _landing(spark, landing_dir)
    return integrity.check_column_rules(landing.price_bars,
                                        statements.conform_lines(landing.statement_cells))


def check_foreign_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed rows whose ticker is not a registered company."""
    landing = _landing(spark, landing_dir)
    return integrity.check_foreign_key(landing.price_bars,
                                       statements.conform_lines(landing.statement_cells),
                                       known_tickers(landing.firms))


def validate_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run and target table: breaking rows and whether the batch may be written."""
    landing = _landing(spark, landing_dir)
    known = known_tickers(landing.firms)
    summary = load.batch_summary(load.price_batch(landing, known), load.statement_batch(landing, known))
    return integrity.validate_runs(landing.runs, summary)


def missing_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per run: requested ticker and feed combinations for which nothing landed."""
    landing = _landing(spark, landing_dir)
    return integrity.missing_feeds(landing.runs,
                                   files.landed_files(landing.price_bars, landing.statement_cells))


# -- first write wins ------------------------------------------------------------

PRICE_OUT = ("ticker", "date", "open", "high", "low", "close", "volume")


def dedup_first_wins(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First arrival per (ticker, date) over all runs, before any validation."""
    landing = _landing(spark, landing_dir)
    rows = (prices.normalize_prices(landing.price_bars)
            .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
            .join(run_order(landing.runs), "run_id"))
    first = load.first_prices(rows)
    return first.select("ticker", "date", "run_id", "source_file", "row_pos",
                        "open", "high", "low", "close", "volume")


def insert_if_absent(spark: SparkSession, landing_dir: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Append a later batch of runs to a stored price table; return the rows appended.

    The runs in arrival order are split in two: the first floor(n/2) runs are
    loaded into the stored table, then the rest are applied as one new batch
    (valid runs only, first row per key). Only keys not stored yet are
    appended; the result is that appended partition.
    """
    landing = _landing(spark, landing_dir)
    ranked = global_positions(landing.runs.select("run_id", "landed_at"), ("landed_at", "run_id"))
    half = F.floor(landing.runs.select(F.count(F.lit(1))).scalar() / 2)
    earlier = ranked.where(F.col("position") <= half).select("run_id")
    later = ranked.where(F.col("position") > half).select("run_id")
    wh = _warehouse(spark, warehouse_root, "insert")
    wh.bootstrap()
    first = wh.last_load_id() + 1
    prices_only = ("stock_prices",)
    wh.apply_load(load.plan_load(only_runs(landing, earlier), chained=False, tables=prices_only),
                  first, tables=prices_only)
    wh.apply_load(load.plan_load(only_runs(landing, later), chained=False, tables=prices_only),
                  first + 1, tables=prices_only)
    return (wh.table("stock_prices").where(F.col("load_id") == first + 1)
            .select("ticker", "date", "run_id", "open", "high", "low", "close", "volume"))


def assign_ids(spark: SparkSession, landing_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Ids of the price rows a full refresh stores (unique, never reused)."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    refresh(spark, _landing(spark, landing_dir), wh, marts=False)
    return wh.committed("stock_prices").select("ticker", "date", "id")


def _load_one(spark: SparkSession, landing_dir: str, table: str, columns,
              warehouse_root: str | None) -> DataFrame:
    """Load one table alone from every landed run; return the stored table."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    wh.bootstrap()
    plan = load.plan_load(_landing(spark, landing_dir), chained=False, tables=(table,))
    wh.apply_load(plan, wh.last_load_id() + 1, tables=(table,))
    return wh.committed(table).select("id", *columns)


def load_stock_prices(spark: SparkSession, landing_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Load every run's price bars alone into a warehouse; return the stored table."""
    return _load_one(spark, landing_dir, "stock_prices", PRICE_OUT, warehouse_root)


def load_income_statements(spark: SparkSession, landing_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Load every run's income lines alone into a warehouse; return the stored table."""
    return _load_one(spark, landing_dir, "income_statements",
                     ("ticker", "period_date", "period_type", "revenue", "gross_profit",
                      "operating_income", "net_income", "ebitda"), warehouse_root)


def load_balance_sheets(spark: SparkSession, landing_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Load every run's balance lines alone into a warehouse; return the stored table."""
    return _load_one(spark, landing_dir, "balance_sheets",
                     ("ticker", "period_date", "period_type", "total_assets", "total_debt",
                      "cash", "total_equity"), warehouse_root)


def load_cash_flows(spark: SparkSession, landing_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Load every run's cash-flow lines alone into a warehouse; return the stored table."""
    return _load_one(spark, landing_dir, "cash_flows",
                     ("ticker", "period_date", "period_type", "operating_cash_flow",
                      "capital_expenditure", "free_cash_flow"), warehouse_root)


def load_solar_metrics(spark: SparkSession, landing_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Load every run's operating metrics into a warehouse; return the stored table."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    wh.bootstrap()
    landing = _landing(spark, landing_dir)
    plan = plan_metrics(read_table(spark, landing_dir, "metric_lines"), landing.firms, landing.runs)
    wh.apply_load(plan, wh.last_load_id() + 1, tables=("solar_metrics",))
    return wh.committed("solar_metrics").select(
        "id", "ticker", "period_date", "period_type", "installed_mw", "customers", "recurring_revenue")


# -- reports over the refreshed tables -------------------------------------------

def _refreshed(spark: SparkSession, landing_dir: str, table: str,
               warehouse_root: str | None) -> DataFrame:
    """A table as a full refresh stores it.

    With ``warehouse_root`` the stored table is read from that warehouse;
    without it, the refresh of ``landing_dir`` is planned in the same query.
    """
    if warehouse_root:
        return Warehouse(spark, warehouse_root).committed(table)
    return _stored(_landing(spark, landing_dir), table)


def _income(spark, landing_dir, warehouse_root=None):
    return _refreshed(spark, landing_dir, "income_statements", warehouse_root)


def _balance(spark, landing_dir, warehouse_root=None):
    return _refreshed(spark, landing_dir, "balance_sheets", warehouse_root)


def _cash(spark, landing_dir, warehouse_root=None):
    return _refreshed(spark, landing_dir, "cash_flows", warehouse_root)


def _prices(spark, landing_dir, warehouse_root=None):
    return _refreshed(spark, landing_dir, "stock_prices", warehouse_root)


def filter_annual(spark: SparkSession, landing_dir: str,
                  warehouse_root: str | None = None) -> DataFrame:
    """Annual income rows as a full refresh stores them."""
    return reports.filter_annual(_income(spark, landing_dir, warehouse_root)).select(
        "ticker", "period_date", "period_type", "revenue", "gross_profit", "operating_income",
        "net_income", "ebitda")


def filter_ticker(spark: SparkSession, landing_dir: str,
                  tickers=DEFAULT_CHART_TICKERS,
                  warehouse_root: str | None = None) -> DataFrame:
    """Stored daily closes of the chosen companies."""
    return reports.filter_ticker(reports.close_history(_prices(spark, landing_dir, warehouse_root)), tickers)


def drop_null_measure(spark: SparkSession, landing_dir: str,
                      measure: str = "yoy_growth_pct",
                      warehouse_root: str | None = None) -> DataFrame:
    """Income overview rows that have a growth figure (computed before dropping)."""
    overview = reports.income_overview(_income(spark, landing_dir, warehouse_root))
    return reports.drop_null_measure(overview, measure)


def lag_prev_period(spark: SparkSession, landing_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Annual net income with the previous annual net income per company."""
    annual = reports.filter_annual(_income(spark, landing_dir, warehouse_root))
    return reports.lag_prev_period(annual, "net_income")


def growth_pct(spark: SparkSession, landing_dir: str,
               warehouse_root: str | None = None) -> DataFrame:
    """Annual operating income growth against the previous annual row, at 2 and 1 places."""
    annual = reports.filter_annual(_income(spark, landing_dir, warehouse_root))
    return reports.growth_pct(annual, "operating_income")


def latest_per_ticker(spark: SparkSession, landing_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Each company's newest annual balance row that has equity."""
    annual = reports.filter_annual(_balance(spark, landing_dir, warehouse_root))
    return reports.latest_per_ticker(annual, "total_equity",
                                     columns=("ticker", "period_date", "total_debt", "total_equity"))


def sort_series(spark: SparkSession, landing_dir: str,
                warehouse_root: str | None = None) -> DataFrame:
    """Stored daily closes ordered by company, then date, NULLs last."""
    return reports.sort_series(reports.close_history(_prices(spark, landing_dir, warehouse_root)), "date")


def safe_ratio(spark: SparkSession, landing_dir: str,
               warehouse_root: str | None = None) -> DataFrame:
    """Cash over total assets for every stored balance row, NULL for a zero divisor."""
    return reports.cash_to_assets(_balance(spark, landing_dir, warehouse_root))


def round_half_up(spark: SparkSession, landing_dir: str,
                  warehouse_root: str | None = None) -> DataFrame:
    """Annual gross margin rounded once to 0, 1 and 2 places."""
    return reports.gross_margin_roundings(_income(spark, landing_dir, warehouse_root))


def trunc_year(spark: SparkSession, landing_dir: str,
               warehouse_root: str | None = None) -> DataFrame:
    """Stored price days with the first day of their year."""
    return reports.with_year(_prices(spark, landing_dir, warehouse_root))


def format_kpi(spark: SparkSession, landing_dir: str,
               warehouse_root: str | None = None) -> DataFrame:
    """Display labels (revenue in billions, net margin) for every income overview row."""
    return reports.format_kpi(reports.income_overview(_income(spark, landing_dir, warehouse_root)))


def revenue_trends(spark: SparkSession, landing_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Annual revenue with the previous annual revenue and growth in percent."""
    return reports.revenue_trends(_income(spark, landing_dir, warehouse_root))


def quarterly_revenue_trends(spark: SparkSession, landing_dir: str,
                             warehouse_root: str | None = None) -> DataFrame:
    """Quarterly revenue with the previous quarter's revenue and growth in percent."""
    trends = reports.revenue_trends(_income(spark, landing_dir, warehouse_root), "quarterly")
    return trends.withColumnRenamed("yoy_growth_pct", "qoq_growth_pct")


def restatement_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Statement figures landed after a period was stored that differ from the stored ones.

    Covers all three statement tables over the runs a full refresh loads,
    one row per later line and changed measure.
    """
    plan = load.plan_load(_landing(spark, landing_dir))
    out = None
    for table in load.LOAD_ORDER[1:]:
        feed = load.TABLE_FEED[table]
        loaded = load.loaded_rows(plan.lines, plan.statuses, table)
        changed = reports.restatements(loaded, load.first_lines(loaded, feed), load.measures_of(feed))
        changed = changed.select(F.lit(table).alias("table_name"), "*")
        out = changed if out is None else out.unionByName(changed)
    return out


def price_restatements(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Later landed bars whose prices differ from the stored day (re-adjusted prices).

    Over the runs whose price batch loads: one row per later bar of a stored
    (ticker, date) and per price column whose value differs (NULL-safe),
    with the stored and the later value and both runs.
    """
    plan = load.plan_load(_landing(spark, landing_dir), tables=("stock_prices",))
    loaded = load.loaded_rows(plan.prices, plan.statuses, "stock_prices")
    stored = load.first_prices(loaded)
    return reports.restatements(loaded.withColumnRenamed("row_pos", "period_pos"),
                                stored.withColumnRenamed("row_pos", "period_pos"),
                                ("open", "high", "low", "close", "volume"), key=("ticker", "date"))


def rebase_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stored closes of every company on one basis, whichever run they were stored from."""
    plan = load.plan_load(_landing(spark, landing_dir), chained=False, tables=("stock_prices",)).with_measured_statuses()
    loaded = load.loaded_rows(plan.prices, plan.statuses, "stock_prices")
    stored = first_per_key(loaded, load.PRICE_KEY, ("landed_at", "run_id", "source_file", "row_pos"), ("close", "landed_close"))
    return prices.rebased_closes(loaded, stored)


def profitability(spark: SparkSession, landing_dir: str,
                  warehouse_root: str | None = None) -> DataFrame:
    """Annual net income and net margin in percent of revenue."""
    return reports.profitability(_income(spark, landing_dir, warehouse_root))


def underlying_income(spark: SparkSession, landing_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Annual net income with and without one-off items, read from the very landed line that was stored."""
    return analysis.underlying_income(_income(spark, landing_dir, warehouse_root), _landing(spark, landing_dir).statement_cells)


def debt_levels(spark: SparkSession, landing_dir: str,
                warehouse_root: str | None = None) -> DataFrame:
    """Annual debt, equity and debt-to-equity per company."""
    return reports.debt_levels(_balance(spark, landing_dir, warehouse_root))


def free_cash_flow(spark: SparkSession, landing_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Annual operating cash flow, capital expenditure and free cash flow, as stored."""
    return reports.free_cash_flow(_cash(spark, landing_dir, warehouse_root))


def stock_performance(spark: SparkSession, landing_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Mean, lowest and highest close per company and calendar year."""
    return reports.stock_performance(_prices(spark, landing_dir, warehouse_root))


def income_overview(spark: SparkSession, landing_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Annual revenue, gross profit, net income, margins and one-place growth."""
    return reports.income_overview(_income(spark, landing_dir, warehouse_root))


def close_history(spark: SparkSession, landing_dir: str,
                  warehouse_root: str | None = None) -> DataFrame:
    """Every stored daily close per company."""
    return reports.close_history(_prices(spark, landing_dir, warehouse_root))


def kpi_cards(spark: SparkSession, landing_dir: str,
              warehouse_root: str | None = None) -> DataFrame:
    """Each company's latest annual revenue and that row's net margin, with labels."""
    return reports.kpi_cards(reports.income_overview(_income(spark, landing_dir, warehouse_root)))


def chart_series(spark: SparkSession, landing_dir: str,
                 warehouse_root: str | None = None) -> DataFrame:
    """The eight dashboard series as long rows (series, ticker, x, y)."""
    if warehouse_root:
        wh = Warehouse(spark, warehouse_root)
        stored = {t: wh.committed(t) for t in load.LOAD_ORDER}
    else:
        stored = load.plan_load(_landing(spark, landing_dir)).with_measured_statuses().stored
    overview = reports.income_overview(stored["income_statements"])
    closes = reports.close_history(stored["stock_prices"])
    debt = reports.debt_levels(stored["balance_sheets"])
    cash = reports.free_cash_flow(stored["cash_flows"])
    return reports.chart_series(overview, closes, debt, cash)


def refresh_plan_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What a full refresh into empty tables reports per run and table, without writing."""
    return load.plan_load(_landing(spark, landing_dir)).audit()




# -- jobs that write a warehouse --------------------------------------------------


def refresh_all(spark: SparkSession, landing_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Seed companies, declare tables, load every landed run, rewrite the marts.

    Writes below ``warehouse_root`` (default: a new folder below the shared
    checkpoint folder) and returns this load's per (run, table) log.
    """
    wh = _warehouse(spark, warehouse_root, "warehouse")
    return refresh(spark, _landing(spark, landing_dir), wh)


def table_bootstrap(spark: SparkSession, landing_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Declare all tables in Spark's catalog, refresh them, and list their columns with the rows that fill each."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    catalog.declare(wh)
    refresh(spark, _landing(spark, landing_dir), wh, marts=False)
    catalog.publish(wh)
    wh.register_views()
    return catalog.declared_columns(wh)


def materialize_marts(spark: SparkSession, landing_dir: str,
                      warehouse_root: str | None = None) -> DataFrame:
    """Refresh, then write the four dashboard marts; returns (mart, row_count)."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    refresh(spark, _landing(spark, landing_dir), wh, marts=False)
    return wh.materialize_marts()


def maintain_warehouse(spark: SparkSession, landing_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Refresh, then merge stored files by year or frequency; per table and part its rows and files."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    refresh(spark, _landing(spark, landing_dir), wh)
    arrange.arrange(wh)
    return arrange.merged_files(wh)


def salvage_failed_runs(spark: SparkSession, landing_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Refresh, then load the sound rows of runs that failed and quarantine the bad ones with their reasons."""
    return corrections.salvage(_warehouse(spark, warehouse_root, "warehouse"), _landing(spark, landing_dir))


def apply_restatements(spark: SparkSession, landing_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Refresh, then bring stored statements up to the newest landed figures; replaced values are kept."""
    return corrections.restate(_warehouse(spark, warehouse_root, "warehouse"), _landing(spark, landing_dir))


def seed_companies(spark: SparkSession, landing_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Load the company register into the companies table; returns the stored rows."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    wh.bootstrap()
    return wh.seed_companies(_landing(spark, landing_dir).firms)


# Example of caller SQL: every company with its count of stored annual periods.
COMPANY_COVERAGE_SQL = """
SELECT c.ticker, c.name, count(i.period_date) AS annual_periods,
       min(i.period_date) AS first_period, max(i.period_date) AS latest_period
FROM companies c
LEFT JOIN income_statements i ON i.ticker = c.ticker AND i.period_type = 'annual'
GROUP BY c.ticker, c.name
"""


def sql_query(spark: SparkSession, landing_dir: str, text: str = COMPANY_COVERAGE_SQL,
              warehouse_root: str | None = None) -> DataFrame:
    """Refresh, then run caller-supplied Spark SQL over the stored tables."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    refresh(spark, _landing(spark, landing_dir), wh, marts=False)
    return wh.sql(text)


# -- incremental ingest -----------------------------------------------------------------

def incremental_ingest(spark: SparkSession, landing_dir: str,
                       warehouse_root: str | None = None) -> DataFrame:
    """Apply every landed run once, in arrival order, as a restartable stream.

    Progress lives below the warehouse (stream checkpoint and load log), so
    calling this again with the same ``warehouse_root`` applies only runs
    that landed since. Returns one row per applied run and table, whatever
    other jobs have loaded into the warehouse.
    """
    from ledgerline.streaming.ingest import run_ingest
    root = warehouse_root or new_work_dir(spark, "ingest")
    wh = Warehouse(spark, root)
    run_ingest(spark, landing_dir, wh, checkpoint=f"{root}/_stream_checkpoint")
    return wh.audit()


def live_scorecard(spark: SparkSession, landing_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Stream landed runs into the warehouse and its marts; return each company's latest figures.

    Runs that landed since the last call are applied as one load, and only what
    they change is added to the marts. The figures are read from the marts.
    """
    from ledgerline.streaming.ingest import run_ingest
    root = warehouse_root or new_work_dir(spark, "scorecard")
    wh = Warehouse(spark, root)
    run_ingest(spark, landing_dir, wh, checkpoint=f"{root}/_stream_checkpoint", runs_per_load=None)
    return reports.scorecard(*[wh.current_mart(mart) for mart in marts.MARTS])


def stream_stock_prices(spark: SparkSession, landing_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Stream landed price bars into the stored daily price table, by the rules of each run in landing order.

    Runs that landed since the last call are applied as one load.
    """
    from ledgerline.streaming.ingest import run_ingest
    root = warehouse_root or new_work_dir(spark, "prices-stream")
    wh = Warehouse(spark, root)
    run_ingest(spark, landing_dir, wh, checkpoint=f"{root}/_prices_checkpoint",
               tables=("stock_prices",), chained=False, runs_per_load=None)
    return wh.committed("stock_prices").select(
        "id", "ticker", "date", "open", "high", "low", "close", "volume")


# -- analyses over several periods, companies or tables -----------------------------------

def trailing_twelve_months(spark: SparkSession, landing_dir: str,
                           warehouse_root: str | None = None) -> DataFrame:
    """Revenue, net income and free cash flow over the last four quarters, per company and quarter."""
    return analysis.trailing_twelve_months(_income(spark, landing_dir, warehouse_root),
                                           _cash(spark, landing_dir, warehouse_root))


def shareholder_returns(spark: SparkSession, landing_dir: str,
                        warehouse_root: str | None = None) -> DataFrame:
    """Year-end close, yearly return and deepest fall within the year per company."""
    return analysis.shareholder_returns(_prices(spark, landing_dir, warehouse_root))


def margins_by_business_model(spark: SparkSession, landing_dir: str,
                              warehouse_root: str | None = None) -> DataFrame:
    """Gross and net margins per business model and year, to compare financing companies with the rest."""
    companies = (Warehouse(spark, warehouse_root).committed("companies") if warehouse_root
                 else seed_companies(spark, landing_dir))
    return analysis.margins_by_business_model(_income(spark, landing_dir, warehouse_root), companies)


def price_gaps(spark: SparkSession, landing_dir: str,
               warehouse_root: str | None = None) -> DataFrame:
    """Days with stored prices per company and year against the days others traded, to spot stopped feeds."""
    return analysis.price_gaps(_prices(spark, landing_dir, warehouse_root))


def daily_valuation(spark: SparkSession, landing_dir: str,
                    warehouse_root: str | None = None) -> DataFrame:
    """Each day's share price against the latest annual figures known by then."""
    landing = _landing(spark, landing_dir)
    return analysis.daily_valuation(
        _prices(spark, landing_dir, warehouse_root), _income(spark, landing_dir, warehouse_root),
        _balance(spark, landing_dir, warehouse_root), landing.statement_cells, landing.runs)


def cash_runway(spark: SparkSession, landing_dir: str,
                warehouse_root: str | None = None) -> DataFrame:
    """Net debt against a year's EBITDA and the months a company's cash lasts, per quarter."""
    return analysis.cash_runway(_balance(spark, landing_dir, warehouse_root), _income(spark, landing_dir, warehouse_root),
                                _cash(spark, landing_dir, warehouse_root))


def growth_vs_market(spark: SparkSession, landing_dir: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """Each company's revenue growth against that of all other companies, per year."""
    return analysis.growth_vs_market(_income(spark, landing_dir, warehouse_root))


def unit_economics(spark: SparkSession, landing_dir: str,
                   warehouse_root: str | None = None) -> DataFrame:
    """Operating metrics against statements: recurring share, revenue per customer, debt per megawatt."""
    stored = (Warehouse(spark, warehouse_root).committed("solar_metrics") if warehouse_root
              else load_solar_metrics(spark, landing_dir))
    return metrics.unit_economics(stored, _income(spark, landing_dir, warehouse_root),
                                  _balance(spark, landing_dir, warehouse_root))


# -- raw CSV extracts ---------------------------------------------------------------------

def sink_raw_csv(spark: SparkSession, landing_dir: str, out_root: str | None = None) -> DataFrame:
    """Write every landed file as headed CSV (newest run per file); report what was written."""
    from ledgerline.sources import csv_files
    landing = _landing(spark, landing_dir)
    root = out_root or new_work_dir(spark, "raw-csv")
    return csv_files.sink_raw_csv(landing.price_bars, landing.statement_cells, landing.runs, root)


def load_raw_csv(spark: SparkSession, raw_root: str, firms: DataFrame, runs: DataFrame,
                 warehouse_root: str | None = None) -> DataFrame:
    """Load every run's folder of raw CSV files; return each stored value of the four fact tables.

    ``raw_root`` holds a folder ``run_id=N`` per run. File names decide the
    table, each file's own header the columns. The files are read once, into
    tables of landed rows, and then load as in a refresh: whole runs or nothing,
    first write wins, and nothing new when the same folders are loaded again.
    """
    from ledgerline.sources import csv_files, folders
    wh = _warehouse(spark, warehouse_root, "warehouse")
    work = new_work_dir(spark, "raw-rows")
    for name, rows in (("price_bars", csv_files.read_landed_prices(spark, raw_root)),
                       ("statement_cells", csv_files.read_landed_statements(spark, raw_root))):
        folders.write_new(rows, f"{work}/{name}.parquet")
    refresh(spark, Landing(firms, runs, read_table(spark, work, "price_bars"), read_table(spark, work, "statement_cells")), wh, marts=False)
    folders.remove_unneeded(spark, [f"{work}/price_bars.parquet", f"{work}/statement_cells.parquet"])
    return reports.stored_values({table: wh.committed(table) for table in load.LOAD_ORDER})

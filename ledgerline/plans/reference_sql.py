"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is an independent restatement of a job's result over the
landing tables registered as views under their own names (``firms``,
``landing_runs``, ``price_bars``, ``statement_cells``). The tests run them in
DuckDB and compare with the Spark jobs. Ratios use integer arithmetic on
cents, because DuckDB divides decimals as doubles:

    sign(n)·sign(d)·((2·|n|·m·10^p + |d|) // (2·|d|)) / 10^p

rounds n·m/d half away from zero to p places exactly.
"""

from __future__ import annotations

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _date10(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({text}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END")


def _price(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(10,2)) END"


def _price_overflow(x: str) -> str:
    return f"coalesce(isfinite({x}) AND TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(10,2)) IS NULL, false)"


def _amount(cell: str) -> str:
    t = _TRIM.format(cell)
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(20,2)) END"


def _amount_overflow(cell: str) -> str:
    t = _TRIM.format(cell)
    return f"coalesce(regexp_full_match({t}, '{_NUM}') AND TRY_CAST({t} AS DECIMAL(20,2)) IS NULL, false)"


def _ratio(num: str, den: str, places: int, multiplier: int = 1) -> str:
    """num·multiplier/den rounded half away from zero, as DOUBLE; NULL for a 0 divisor."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    scale = multiplier * 10 ** places
    return (f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) "
            f"// (2 * abs(nullif({d}, 0)))) AS DOUBLE) / {10 ** places})")


_MAP = {
    "income": [("Total Revenue", "revenue"), ("Gross Profit", "gross_profit"),
               ("Operating Income", "operating_income"), ("Net Income", "net_income"),
               ("EBITDA", "ebitda")],
    "balance": [("Total Assets", "total_assets"), ("Total Debt", "total_debt"),
                ("Cash And Cash Equivalents", "cash"), ("Stockholders Equity", "total_equity")],
    "cashflow": [("Operating Cash Flow", "operating_cash_flow"),
                 ("Capital Expenditure", "capital_expenditure"),
                 ("Free Cash Flow", "free_cash_flow")],
}
_TABLE = {"income": "income_statements", "balance": "balance_sheets", "cashflow": "cash_flows"}


def _labels(feed: str) -> str:
    return ", ".join(f"'{label}'" for label, _ in _MAP[feed])


def _measure_select() -> str:
    parts = []
    for feed, pairs in _MAP.items():
        for label, col in pairs:
            parts.append(f"CAST(CASE WHEN h.feed = '{feed}' THEN m.{col} END AS DECIMAL(20,2)) AS {col}")
    return ",\n       ".join(parts)


def _measure_pivot() -> str:
    parts = []
    for pairs in _MAP.values():
        for label, col in pairs:
            parts.append(f"max(CASE WHEN label = '{label}' THEN value END) AS {col}")
    return ",\n         ".join(parts)


def _table_of_feed(feed: str) -> str:
    return ("CASE " + " ".join(f"WHEN {feed} = '{f}' THEN '{t}'" for f, t in _TABLE.items())
            + " END")


# Landed rows, typed, with per-row validation ("bad") and arrival order.
LANDING_CTES = f"""
known AS (SELECT DISTINCT ticker FROM firms WHERE ticker IS NOT NULL),
bars AS (
  SELECT run_id, source_file, row_pos, ticker, {_date10('bar_time')} AS date,
         {_price('open')} AS open, {_price('high')} AS high,
         {_price('low')} AS low, {_price('close')} AS close,
         CAST(volume AS BIGINT) AS volume,
         ({_price_overflow('open')} OR {_price_overflow('high')} OR {_price_overflow('low')}
          OR {_price_overflow('close')}) AS overflow
  FROM price_bars),
price_batch AS (
  SELECT b.*, r.landed_at, 'stock_prices' AS table_name,
         (b.ticker IS NULL OR length(b.ticker) > 10 OR b.date IS NULL OR b.overflow
          OR b.ticker NOT IN (SELECT ticker FROM known)) AS bad
  FROM bars b JOIN landing_runs r USING (run_id)),
cells AS (
  SELECT *, {_TRIM.format('line_item')} AS label, {_amount('cell')} AS value,
         {_amount_overflow('cell')} AS overflow
  FROM statement_cells),
heads AS (
  SELECT run_id, source_file, period_pos, ticker, feed, period_type, period_end
  FROM cells
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos ORDER BY item_pos) = 1),
first_labels AS (
  SELECT run_id, source_file, period_pos, label, value
  FROM cells
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos, label ORDER BY item_pos) = 1),
measures AS (
  SELECT run_id, source_file, period_pos,
         {_measure_pivot()}
  FROM first_labels GROUP BY run_id, source_file, period_pos),
overflows AS (
  SELECT run_id, source_file, period_pos,
         bool_or(overflow AND label IN ({_labels('income')})) AS of_income,
         bool_or(overflow AND label IN ({_labels('balance')})) AS of_balance,
         bool_or(overflow AND label IN ({_labels('cashflow')})) AS of_cashflow
  FROM cells GROUP BY run_id, source_file, period_pos),
lines AS (
  SELECT h.run_id, h.source_file, h.period_pos, h.ticker, h.feed, h.period_type,
         {_date10('h.period_end')} AS period_date,
       {_measure_select()},
         coalesce(CASE h.feed WHEN 'income' THEN o.of_income WHEN 'balance' THEN o.of_balance
                  WHEN 'cashflow' THEN o.of_cashflow END, false) AS overflow
  FROM heads h JOIN measures m USING (run_id, source_file, period_pos)
  JOIN overflows o USING (run_id, source_file, period_pos)),
line_batch AS (
  SELECT l.*, r.landed_at, {_table_of_feed('l.feed')} AS table_name,
         (l.ticker IS NULL OR length(l.ticker) > 10 OR l.period_date IS NULL
          OR l.period_type IS NULL OR length(l.period_type) > 10 OR l.overflow
          OR l.ticker NOT IN (SELECT ticker FROM known)) AS bad
  FROM lines l JOIN landing_runs r USING (run_id)),
summary AS (
  SELECT run_id, table_name, count(*) AS rows_offered, sum(CAST(bad AS INTEGER)) AS violations
  FROM price_batch GROUP BY ALL
  UNION ALL
  SELECT run_id, table_name, count(*), sum(CAST(bad AS INTEGER))
  FROM line_batch WHERE table_name IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT r.run_id, t.table_name, t.step,
         CAST(coalesce(s.rows_offered, 0) AS BIGINT) AS rows_offered,
         CAST(coalesce(s.violations, 0) AS BIGINT) AS violations
  FROM landing_runs r
  CROSS JOIN (VALUES ('stock_prices', 0), ('income_statements', 1), ('balance_sheets', 2),
                     ('cash_flows', 3)) t(table_name, step)
  LEFT JOIN summary s ON s.run_id = r.run_id AND s.table_name = t.table_name),
statuses AS (
  SELECT *, CASE WHEN ff IS NULL OR step < ff THEN 'loaded' WHEN step = ff THEN 'failed'
                 ELSE 'not_tried' END AS status,
         CASE WHEN violations > 0 THEN 'failed' ELSE 'loaded' END AS own_status
  FROM (SELECT *, min(CASE WHEN violations > 0 THEN step END) OVER (PARTITION BY run_id) AS ff
        FROM pairs))"""


def _stored_cte(name: str, status_col: str) -> str:
    price = (f"{name}stock_prices AS (\n  SELECT * FROM price_batch WHERE run_id IN "
             f"(SELECT run_id FROM statuses WHERE table_name = 'stock_prices' AND {status_col} = 'loaded')\n"
             "  QUALIFY row_number() OVER (PARTITION BY ticker, date "
             "ORDER BY landed_at, run_id, source_file, row_pos) = 1)")
    out = [price]
    for feed, table in _TABLE.items():
        cols = ", ".join(c for _, c in _MAP[feed])
        out.append(
            f"{name}{table} AS (\n  SELECT run_id, ticker, period_date, period_type, {cols}\n"
            f"  FROM line_batch WHERE table_name = '{table}' AND run_id IN "
            f"(SELECT run_id FROM statuses WHERE table_name = '{table}' AND {status_col} = 'loaded')\n"
            "  QUALIFY row_number() OVER (PARTITION BY ticker, period_date, period_type "
            "ORDER BY landed_at, run_id, source_file, period_pos) = 1)")
    return ",\n".join(out)


# Tables as a full refresh stores them (a failed table stops the run's later ones).
STORED_CTES = LANDING_CTES + ",\n" + _stored_cte("", "status")
# Tables as each load job stores them when run on its own.
STORED_ALONE_CTES = LANDING_CTES + ",\n" + _stored_cte("alone_", "own_status")


def _with(body: str, ctes: str = STORED_CTES) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


# -- landed rows ---------------------------------------------------------------

NORMALIZE_PRICES_SQL = _with("""
SELECT run_id, source_file, row_pos, ticker, date, open, high, low, close, volume FROM bars""",
                             LANDING_CTES)

TO_LOCAL_DATE_SQL = f"""
SELECT run_id, source_file, row_pos, bar_time, {_date10('bar_time')} AS date FROM price_bars
"""

NAN_TO_NULL_SQL = """
SELECT run_id, source_file, row_pos,
       CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
       volume
FROM price_bars
"""

CAST_FIXED_SCALE_SQL = f"""
SELECT run_id, source_file, row_pos, {_price('open')} AS open, {_price('high')} AS high,
       {_price('low')} AS low, {_price('close')} AS close, CAST(volume AS BIGINT) AS volume
FROM price_bars
"""

TRIM_LABELS_SQL = f"""
SELECT run_id, source_file, period_pos, item_pos, {_TRIM.format('line_item')} AS line_item
FROM statement_cells
"""

COERCE_NUMERIC_SQL = f"""
SELECT run_id, source_file, period_pos, item_pos, {_amount('cell')} AS value FROM statement_cells
"""

MAP_LINE_ITEMS_SQL = "SELECT * FROM (SELECT run_id, source_file, period_pos, item_pos, CASE " + " ".join(
    f"WHEN feed = '{feed}' AND {_TRIM.format('line_item')} = '{label}' THEN '{col}'"
    for feed, pairs in _MAP.items() for label, col in pairs) + \
    " END AS measure, cell FROM statement_cells) WHERE measure IS NOT NULL\n"

CONFORM_STATEMENTS_SQL = _with("""
SELECT run_id, source_file, period_pos, ticker, feed, period_type, period_date,
       revenue, gross_profit, operating_income, net_income, ebitda, total_assets, total_debt,
       cash, total_equity, operating_cash_flow, capital_expenditure, free_cash_flow
FROM lines""", LANDING_CTES)

UNION_FEEDS_SQL = _with("""
SELECT run_id, source_file, period_pos, ticker, period_type, period_date,
       revenue, gross_profit, operating_income, net_income, ebitda
FROM lines WHERE feed = 'income'""", LANDING_CTES)

FILL_MISSING_MEASURES_SQL = "WITH files AS (\n  SELECT run_id, source_file,\n" + \
    "  arg_min(feed, period_pos * 100000 + item_pos) AS feed,\n" + ",\n".join(
        f"  bool_or({_TRIM.format('line_item')} = '{label}') AS {col}"
        for pairs in _MAP.values() for label, col in pairs) + \
    "\n  FROM statement_cells GROUP BY run_id, source_file)\n" + "\nUNION ALL\n".join(
        f"SELECT run_id, source_file, '{col}' AS measure, {col} AS present FROM files "
        f"WHERE feed = '{feed}'" for feed, pairs in _MAP.items() for _, col in pairs) + "\n"

_FILES = """
files AS (
  SELECT DISTINCT run_id, source_file FROM price_bars
  UNION SELECT DISTINCT run_id, source_file FROM statement_cells)"""

_DATASET = ("CASE WHEN suffix(source_file, '_stock_prices.csv') THEN 'stock_prices' "
            + " ".join(f"WHEN suffix(source_file, '_{f}_{p}.csv') THEN '{f}'"
                       for f in _TABLE for p in ("annual", "quarterly")) + " END")
_PERIOD_TYPE = ("CASE " + " ".join(f"WHEN suffix(source_file, '_{f}_{p}.csv') THEN '{p}'"
                                   for f in _TABLE for p in ("annual", "quarterly")) + " END")

SCAN_ROUTED_CSV_SQL = f"""WITH {_FILES.strip()}
SELECT run_id, source_file, {_DATASET} AS dataset FROM files WHERE {_DATASET} IS NOT NULL
"""

TAG_PROVENANCE_SQL = f"""WITH
price_files AS (
  SELECT run_id, source_file, ticker AS column_ticker FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file ORDER BY row_pos) = 1),
statement_files AS (
  SELECT run_id, source_file, ticker AS column_ticker FROM statement_cells
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file ORDER BY period_pos, item_pos) = 1),
files AS (SELECT * FROM price_files UNION ALL SELECT * FROM statement_files)
SELECT run_id, source_file, split_part(source_file, '_', 1) AS file_ticker, {_DATASET} AS dataset,
       {_PERIOD_TYPE} AS period_type, column_ticker
FROM files
"""

LOAD_AUDIT_SQL = """
SELECT run_id, source_file, 'stock_prices' AS dataset, CAST(count(*) AS BIGINT) AS rows_offered
FROM price_bars GROUP BY run_id, source_file
UNION ALL
SELECT run_id, source_file, arg_min(feed, period_pos * 100000 + item_pos) AS dataset,
       CAST(count(DISTINCT period_pos) AS BIGINT) AS rows_offered
FROM statement_cells GROUP BY run_id, source_file
"""

SRC_PRICE_HISTORY_SQL = _with("""
SELECT run_id, source_file, row_pos, ticker, date, open, high, low, close, volume FROM bars
WHERE ticker IN (SELECT ticker FROM known)
  AND date >= DATE '2019-01-01' AND date < DATE '2027-01-01'""", LANDING_CTES)

SRC_STATEMENTS_SQL = f"""
SELECT run_id, source_file, period_pos, item_pos, ticker, feed AS dataset, period_type,
       {_date10('period_end')} AS period_date, line_item, cell AS value
FROM statement_cells WHERE ticker IN (SELECT ticker FROM firms)
"""

# -- integrity -------------------------------------------------------------------

CHECK_COLUMN_RULES_SQL = _with("""
SELECT * FROM (
  SELECT 'stock_prices' AS table_name, run_id, source_file, row_pos, unnest([
    CASE WHEN ticker IS NULL THEN 'ticker_missing' END,
    CASE WHEN length(ticker) > 10 THEN 'ticker_too_long' END,
    CASE WHEN date IS NULL THEN 'date_missing' END,
    CASE WHEN overflow THEN 'amount_out_of_range' END]) AS rule
  FROM bars
  UNION ALL
  SELECT """ + _table_of_feed("feed") + """, run_id, source_file, period_pos, unnest([
    CASE WHEN ticker IS NULL THEN 'ticker_missing' END,
    CASE WHEN length(ticker) > 10 THEN 'ticker_too_long' END,
    CASE WHEN period_date IS NULL THEN 'date_missing' END,
    CASE WHEN period_type IS NULL OR length(period_type) > 10 THEN 'period_type_missing' END,
    CASE WHEN overflow THEN 'amount_out_of_range' END])
  FROM lines) WHERE rule IS NOT NULL""", LANDING_CTES)

CHECK_FOREIGN_KEY_SQL = _with("""
SELECT 'stock_prices' AS table_name, run_id, source_file, row_pos, ticker FROM price_bars
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM known)
UNION ALL
SELECT """ + _table_of_feed("feed") + """, run_id, source_file, period_pos, ticker FROM lines
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM known)""", LANDING_CTES)

VALIDATE_RUN_SQL = _with("""
SELECT run_id, table_name, violations, violations = 0 AS valid FROM statuses""", LANDING_CTES)

MISSING_FEEDS_SQL = """WITH
wanted AS (SELECT DISTINCT run_id, unnest(tickers) AS ticker FROM landing_runs),
feeds(dataset, period_type) AS (VALUES ('stock_prices', 'daily'), ('income', 'annual'),
  ('income', 'quarterly'), ('balance', 'annual'), ('balance', 'quarterly'),
  ('cashflow', 'annual'), ('cashflow', 'quarterly')),
expected AS (
  SELECT w.run_id, w.ticker, f.dataset, f.period_type,
         CASE WHEN f.dataset = 'stock_prices' THEN w.ticker || '_stock_prices.csv'
              ELSE w.ticker || '_' || f.dataset || '_' || f.period_type || '.csv' END AS source_file
  FROM wanted w CROSS JOIN feeds f WHERE w.ticker IS NOT NULL),
landed AS (SELECT DISTINCT run_id, source_file FROM price_bars
           UNION SELECT DISTINCT run_id, source_file FROM statement_cells)
SELECT run_id, ticker, dataset, period_type FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = e.run_id AND l.source_file = e.source_file)
"""

# -- first write wins ---------------------------------------------------------------

DEDUP_FIRST_WINS_SQL = _with("""
SELECT ticker, date, run_id, source_file, row_pos, open, high, low, close, volume
FROM price_batch WHERE ticker IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, run_id, source_file, row_pos) = 1
""", LANDING_CTES)

INSERT_IF_ABSENT_SQL = _with("""
, ordered AS (
  SELECT run_id, row_number() OVER (ORDER BY landed_at, run_id) AS pos,
         count(*) OVER () AS n FROM landing_runs),
valid AS (
  SELECT p.*, o.pos <= n // 2 AS in_target FROM price_batch p JOIN ordered o USING (run_id)
  WHERE p.run_id IN (SELECT run_id FROM statuses WHERE table_name = 'stock_prices'
                     AND own_status = 'loaded')),
target AS (
  SELECT ticker, date FROM valid WHERE in_target GROUP BY ticker, date),
incoming AS (
  SELECT * FROM valid WHERE NOT in_target
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, run_id, source_file, row_pos) = 1)
SELECT ticker, date, run_id, open, high, low, close, volume FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE t.ticker = i.ticker AND t.date = i.date)
""".replace("\n, ordered", "ordered", 1), LANDING_CTES + ",")

# -- reports over the refreshed tables ------------------------------------------------

REFRESH_AUDIT_SQL = _with("""
, inserted AS (
  SELECT run_id, 'stock_prices' AS table_name, count(*) AS n FROM stock_prices GROUP BY run_id
  UNION ALL SELECT run_id, 'income_statements', count(*) FROM income_statements GROUP BY run_id
  UNION ALL SELECT run_id, 'balance_sheets', count(*) FROM balance_sheets GROUP BY run_id
  UNION ALL SELECT run_id, 'cash_flows', count(*) FROM cash_flows GROUP BY run_id)
SELECT s.run_id, s.table_name, s.rows_offered, CAST(coalesce(i.n, 0) AS BIGINT) AS rows_inserted,
       s.status
FROM statuses s LEFT JOIN inserted i USING (run_id, table_name)
""".replace("\n, inserted", "inserted", 1), STORED_CTES + ",")

FILTER_ANNUAL_SQL = _with("""
SELECT ticker, period_date, period_type, revenue, gross_profit, operating_income, net_income, ebitda
FROM income_statements WHERE period_type = 'annual'""")

CLOSE_HISTORY_SQL = _with("SELECT ticker, date, close FROM stock_prices")

FILTER_TICKER_SQL = _with("SELECT ticker, date, close FROM stock_prices WHERE ticker IN ('ZQSL', 'XVRA')")

SORT_SERIES_SQL = _with(
    "SELECT ticker, date, close FROM stock_prices ORDER BY ticker ASC NULLS LAST, date ASC NULLS LAST")

TRUNC_YEAR_SQL = _with(
    "SELECT ticker, date, CAST(date_trunc('year', date) AS DATE) AS year FROM stock_prices")

LAG_PREV_PERIOD_SQL = _with("""
SELECT ticker, period_date, net_income,
       lag(net_income) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_net_income
FROM income_statements WHERE period_type = 'annual'""")

GROWTH_PCT_SQL = _with(f"""
SELECT ticker, period_date, operating_income,
       {_ratio('operating_income - prev', 'prev', 2, 100)} AS growth_2,
       {_ratio('operating_income - prev', 'prev', 1, 100)} AS growth_1
FROM (SELECT *, lag(operating_income) OVER (PARTITION BY ticker ORDER BY period_date) AS prev
      FROM income_statements WHERE period_type = 'annual')""")

LATEST_PER_TICKER_SQL = _with("""
SELECT ticker, period_date, total_debt, total_equity FROM balance_sheets
WHERE period_type = 'annual' AND total_equity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_date DESC) = 1""")

SAFE_RATIO_SQL = _with(f"""
SELECT ticker, period_date, period_type, {_ratio('cash', 'total_assets', 4)} AS cash_to_assets
FROM balance_sheets""")

ROUND_HALF_UP_SQL = _with(f"""
SELECT ticker, period_date, {_ratio('gross_profit', 'revenue', 0, 100)} AS r0,
       {_ratio('gross_profit', 'revenue', 1, 100)} AS r1,
       {_ratio('gross_profit', 'revenue', 2, 100)} AS r2
FROM income_statements WHERE period_type = 'annual'""")

REVENUE_TRENDS_SQL = _with(f"""
SELECT ticker, period_date, revenue, prev_revenue,
       {_ratio('revenue - prev_revenue', 'prev_revenue', 2, 100)} AS yoy_growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_revenue
      FROM income_statements WHERE period_type = 'annual')""")

PROFITABILITY_SQL = _with(f"""
SELECT ticker, period_date, net_income, {_ratio('net_income', 'revenue', 2, 100)} AS net_margin_pct
FROM income_statements WHERE period_type = 'annual'""")

DEBT_LEVELS_SQL = _with(f"""
SELECT ticker, period_date, total_debt, total_equity,
       {_ratio('total_debt', 'total_equity', 2)} AS debt_to_equity
FROM balance_sheets WHERE period_type = 'annual'""")

FREE_CASH_FLOW_SQL = _with("""
SELECT ticker, period_date, operating_cash_flow, capital_expenditure, free_cash_flow
FROM cash_flows WHERE period_type = 'annual'""")

STOCK_PERFORMANCE_SQL = _with(f"""
SELECT ticker, year,
       CAST({_ratio('total', 'CAST(n AS DECIMAL(20,2))', 2)} AS DECIMAL(10,2)) AS avg_annual_price,
       min_price, max_price
FROM (SELECT ticker, CAST(date_trunc('year', date) AS DATE) AS year, sum(close) AS total,
             count(close) AS n, min(close) AS min_price, max(close) AS max_price
      FROM stock_prices GROUP BY ALL)""")

_OVERVIEW = f"""
overview AS (
  SELECT ticker, period_date, revenue, gross_profit, net_income,
         {_ratio('gross_profit', 'revenue', 2, 100)} AS gross_margin_pct,
         {_ratio('net_income', 'revenue', 2, 100)} AS net_margin_pct,
         {_ratio('revenue - prev', 'prev', 1, 100)} AS yoy_growth_pct
  FROM (SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev
        FROM income_statements WHERE period_type = 'annual'))"""

INCOME_OVERVIEW_SQL = _with("SELECT * FROM overview", STORED_CTES + "," + _OVERVIEW)

DROP_NULL_MEASURE_SQL = _with("SELECT * FROM overview WHERE yoy_growth_pct IS NOT NULL",
                              STORED_CTES + "," + _OVERVIEW)

FORMAT_KPI_SQL = _with("""
SELECT ticker, period_date, '$' || printf('%.2f', CAST(revenue AS DOUBLE) / 1e9) || 'B' AS revenue_label,
       printf('%.1f', net_margin_pct) || '% net margin' AS margin_label
FROM overview""", STORED_CTES + "," + _OVERVIEW)

KPI_CARDS_SQL = _with("""
SELECT ticker, period_date, revenue, net_margin_pct,
       '$' || printf('%.2f', CAST(revenue AS DOUBLE) / 1e9) || 'B' AS revenue_label,
       printf('%.1f', net_margin_pct) || '% net margin' AS margin_label
FROM overview WHERE revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_date DESC) = 1""",
                      STORED_CTES + "," + _OVERVIEW)

CHART_SERIES_SQL = _with(f"""
SELECT 'revenue' AS series, ticker, period_date AS x, CAST(revenue AS DOUBLE) AS y FROM overview WHERE revenue IS NOT NULL
UNION ALL SELECT 'yoy_growth_pct', ticker, period_date, yoy_growth_pct FROM overview WHERE yoy_growth_pct IS NOT NULL
UNION ALL SELECT 'net_income', ticker, period_date, CAST(net_income AS DOUBLE) FROM overview WHERE net_income IS NOT NULL
UNION ALL SELECT 'net_margin_pct', ticker, period_date, net_margin_pct FROM overview
  WHERE net_income IS NOT NULL AND net_margin_pct IS NOT NULL
UNION ALL SELECT 'gross_margin_pct', ticker, period_date, gross_margin_pct FROM overview WHERE gross_margin_pct IS NOT NULL
UNION ALL SELECT 'close', ticker, date, CAST(close AS DOUBLE) FROM stock_prices
UNION ALL SELECT 'debt_to_equity', ticker, period_date, d FROM (
  SELECT ticker, period_date, {_ratio('total_debt', 'total_equity', 2)} AS d FROM balance_sheets
  WHERE period_type = 'annual') WHERE d IS NOT NULL
UNION ALL SELECT 'free_cash_flow', ticker, period_date, CAST(free_cash_flow AS DOUBLE) FROM cash_flows
  WHERE period_type = 'annual' AND free_cash_flow IS NOT NULL""", STORED_CTES + "," + _OVERVIEW)

MATERIALIZE_MARTS_SQL = _with("""
SELECT 'income_overview' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM overview
UNION ALL SELECT 'close_history', count(*) FROM stock_prices
UNION ALL SELECT 'debt_levels', count(*) FROM balance_sheets WHERE period_type = 'annual'
UNION ALL SELECT 'cash_flow_overview', count(*) FROM cash_flows WHERE period_type = 'annual'""",
                              STORED_CTES + "," + _OVERVIEW)

SEED_COMPANIES_SQL = """
SELECT ticker, name, headquarters, founded, business_model FROM firms
WHERE NOT EXISTS (
  SELECT 1 FROM firms WHERE length(ticker) > 10 OR name IS NULL OR length(name) > 100
     OR length(headquarters) > 100 OR length(business_model) > 50)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY recorded_at, name) = 1
"""

SINK_RAW_CSV_SQL = """WITH
files AS (
  SELECT run_id, source_file, count(*) AS n FROM price_bars GROUP BY ALL
  UNION ALL
  SELECT run_id, source_file, count(DISTINCT period_pos) FROM statement_cells GROUP BY ALL)
SELECT source_file, run_id, CAST(n AS BIGINT) AS rows
FROM files JOIN landing_runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, run_id DESC) = 1
"""

SCAN_CSV_BY_HEADER_SQL = """
SELECT run_id, source_file, period_pos, item_pos, line_item, nullif(cell, '') AS cell
FROM statement_cells
"""

WIDEN_MEASURES_SQL = _with("""
SELECT ticker, period_date, period_type, """ + ", ".join(
    f"CAST(CAST(CAST({c} AS DOUBLE) AS VARCHAR) AS DECIMAL(20,2)) AS {c}"
    for c in ("revenue", "gross_profit", "operating_income", "net_income", "ebitda")) + """
FROM alone_income_statements""", STORED_ALONE_CTES)

QUARTERLY_REVENUE_TRENDS_SQL = _with(f"""
SELECT ticker, period_date, revenue, prev_revenue,
       {_ratio('revenue - prev_revenue', 'prev_revenue', 2, 100)} AS qoq_growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY ticker ORDER BY period_date) AS prev_revenue
      FROM income_statements WHERE period_type = 'quarterly')""")


def _restatement_sql() -> str:
    parts = []
    for feed, table in _TABLE.items():
        cols = [c for _, c in _MAP[feed]]
        loaded = (f"SELECT * FROM line_batch WHERE table_name = '{table}' AND run_id IN "
                  f"(SELECT run_id FROM statuses WHERE table_name = '{table}' AND status = 'loaded')")
        first = (f"SELECT * FROM ({loaded}) QUALIFY row_number() OVER (PARTITION BY ticker, "
                 "period_date, period_type ORDER BY landed_at, run_id, source_file, period_pos) = 1")
        for col in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, l.ticker, l.period_date, l.period_type, "
                f"'{col}' AS measure, f.run_id AS stored_run_id, f.{col} AS stored_value, "
                f"l.run_id, l.{col} AS restated_value "
                f"FROM ({loaded}) l JOIN ({first}) f USING (ticker, period_date, period_type) "
                f"WHERE (l.run_id, l.source_file, l.period_pos) != (f.run_id, f.source_file, f.period_pos) "
                f"AND l.{col} IS DISTINCT FROM f.{col}")
    return "\nUNION ALL\n".join(parts)


RESTATEMENT_REPORT_SQL = _with(_restatement_sql(), LANDING_CTES)


def _price_restatement_sql() -> str:
    loaded = ("SELECT * FROM price_batch WHERE run_id IN (SELECT run_id FROM statuses "
              "WHERE table_name = 'stock_prices' AND status = 'loaded')")
    first = (f"SELECT * FROM ({loaded}) QUALIFY row_number() OVER (PARTITION BY ticker, date "
             "ORDER BY landed_at, run_id, source_file, row_pos) = 1")
    parts = []
    for col in ("open", "high", "low", "close", "volume"):
        value = f"CAST({{0}}.{col} AS DOUBLE)" if col != "volume" else f"{{0}}.{col}"
        parts.append(
            f"SELECT l.ticker, l.date, '{col}' AS measure, f.run_id AS stored_run_id, "
            f"{value.format('f')} AS stored_value, l.run_id, {value.format('l')} AS restated_value "
            f"FROM ({loaded}) l JOIN ({first}) f USING (ticker, date) "
            "WHERE (l.run_id, l.source_file, l.row_pos) != (f.run_id, f.source_file, f.row_pos) "
            f"AND l.{col} IS DISTINCT FROM f.{col}")
    return "\nUNION ALL\n".join(parts)


PRICE_RESTATEMENTS_SQL = _with(_price_restatement_sql(), LANDING_CTES)

TRANSPOSE_STATEMENT_SQL = f"""WITH
c AS (SELECT *, {_TRIM.format('line_item')} AS label FROM statement_cells),
heads AS (
  SELECT run_id, source_file, period_pos, ticker, feed, period_type, period_end FROM c
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos ORDER BY item_pos) = 1),
firsts AS (
  SELECT run_id, source_file, period_pos, item_pos, label, cell FROM c
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos, label ORDER BY item_pos) = 1),
maps AS (
  SELECT run_id, source_file, period_pos,
         map_from_entries(list(struct_pack(k := label, v := cell) ORDER BY item_pos)) AS items
  FROM firsts GROUP BY run_id, source_file, period_pos)
SELECT h.run_id, h.source_file, h.period_pos, h.ticker, h.feed, h.period_type, h.period_end, m.items
FROM heads h JOIN maps m USING (run_id, source_file, period_pos)
"""

# Query name -> reference SQL, for the jobs whose whole result it states.
TRAILING_TWELVE_MONTHS_SQL = _with("""
SELECT a.ticker, a.period_date,
  (SELECT CASE WHEN count(revenue) = 4 THEN sum(revenue) END FROM earned b
   WHERE b.ticker = a.ticker AND a.m - b.m IN (0, 3, 6, 9)) AS ttm_revenue,
  (SELECT CASE WHEN count(net_income) = 4 THEN sum(net_income) END FROM earned b
   WHERE b.ticker = a.ticker AND a.m - b.m IN (0, 3, 6, 9)) AS ttm_net_income,
  (SELECT CASE WHEN count(free_cash_flow) = 4 THEN sum(free_cash_flow) END FROM flows b
   WHERE b.ticker = a.ticker AND a.m - b.m IN (0, 3, 6, 9)) AS ttm_free_cash_flow
FROM earned a""", STORED_CTES + """,
earned AS (SELECT *, year(period_date) * 12 + month(period_date) AS m FROM income_statements
  WHERE period_type = 'quarterly' QUALIFY row_number() OVER (PARTITION BY ticker, m ORDER BY period_date DESC) = 1),
flows AS (SELECT *, year(period_date) * 12 + month(period_date) AS m FROM cash_flows
  WHERE period_type = 'quarterly' QUALIFY row_number() OVER (PARTITION BY ticker, m ORDER BY period_date DESC) = 1)""")

SHAREHOLDER_RETURNS_SQL = _with(f"""
SELECT y.ticker, y.year, y.d AS year_end_date, y.c AS year_end_close,
  {_ratio("(y.c - p.c)", "p.c", 2, 100)} AS return_pct, y.fall AS max_drawdown_pct
FROM years y ASOF LEFT JOIN years p ON p.ticker = y.ticker AND p.year < y.year""", STORED_CTES + f""",
days AS (SELECT ticker, date, close, CAST(date_trunc('year', date) AS DATE) AS year,
    max(close) OVER (PARTITION BY ticker, year(date) ORDER BY date) AS peak
  FROM stock_prices WHERE close IS NOT NULL),
years AS (SELECT ticker, year, max(date) AS d, arg_max(close, date) AS c,
    min(CASE WHEN peak > 0 THEN {_ratio("(close - peak)", "peak", 2, 100)} END) AS fall
  FROM days GROUP BY ticker, year)""")

MARGINS_BY_BUSINESS_MODEL_SQL = _with(f"""
SELECT business_model, year, count(DISTINCT ticker) AS companies, sum(revenue) AS revenue,
  {_ratio("sum(gross_profit) FILTER (revenue IS NOT NULL)", "sum(revenue) FILTER (gross_profit IS NOT NULL)", 2, 100)} AS gross_margin_pct,
  {_ratio("sum(net_income) FILTER (revenue IS NOT NULL)", "sum(revenue) FILTER (net_income IS NOT NULL)", 2, 100)} AS net_margin_pct
FROM annual_rows GROUP BY business_model, year""", STORED_CTES + f""",
register AS ({SEED_COMPANIES_SQL}),
annual_rows AS (SELECT i.*, CAST(date_trunc('year', period_date) AS DATE) AS year,
    CASE lower({_TRIM.format("r.business_model")}) WHEN 'tpo' THEN 'TPO' WHEN 'loan' THEN 'Loan' WHEN 'mixed' THEN 'Mixed' ELSE 'Other' END AS business_model
  FROM income_statements i LEFT JOIN register r ON r.ticker = i.ticker WHERE i.period_type = 'annual')""")

PRICE_GAPS_SQL = _with("""
SELECT g.ticker, make_date(g.y, 1, 1) AS year, g.days_present, g.peer_days, g.peer_days - g.days_present AS missing_days,
  (SELECT max(o.days_present) FROM grid o WHERE o.ticker = g.ticker AND o.y <> g.y) AS best_other_year, g.last_date
FROM grid g""", STORED_CTES + """,
traded AS (SELECT DISTINCT date FROM stock_prices),
firsts AS (SELECT ticker, min(date) AS first_date FROM stock_prices GROUP BY ticker),
spans AS (SELECT ticker, first_date, unnest(range(year(first_date), (SELECT max(year(date)) + 1 FROM traded))) AS y FROM firsts),
grid AS (SELECT s.ticker, s.y,
    (SELECT count(*) FROM stock_prices p WHERE p.ticker = s.ticker AND year(p.date) = s.y) AS days_present,
    (SELECT max(date) FROM stock_prices p WHERE p.ticker = s.ticker AND year(p.date) = s.y) AS last_date,
    (SELECT count(*) FROM traded t WHERE year(t.date) = s.y AND t.date >= s.first_date) AS peer_days
  FROM spans s)""")

def _metric(name: str, kind: str) -> str:
    text = _TRIM.format(name)
    return f"CASE WHEN regexp_full_match({text}, '{_NUM}') THEN TRY_CAST({text} AS {kind}) END"


def _metric_overflow(name: str, kind: str) -> str:
    return f"coalesce(regexp_full_match({_TRIM.format(name)}, '{_NUM}') AND ({_metric(name, kind)}) IS NULL, false)"


_SOLAR_METRICS = f"""
metric_rows AS (SELECT m.*, r.landed_at, {_date10("period_end")} AS period_date,
    {_metric("installed_mw", "DECIMAL(10,2)")} AS mw, {_metric("customers", "DECIMAL(20,0)")} AS people,
    {_metric("recurring_revenue", "DECIMAL(20,2)")} AS recurring,
    {_metric_overflow("installed_mw", "DECIMAL(10,2)")} OR {_metric_overflow("customers", "DECIMAL(20,0)")}
      OR {_metric_overflow("recurring_revenue", "DECIMAL(20,2)")} AS too_large
  FROM metric_lines m JOIN landing_runs r ON r.run_id = m.run_id),
broken_runs AS (SELECT DISTINCT run_id FROM metric_rows
  WHERE ticker IS NULL OR length(ticker) > 10 OR ticker NOT IN (SELECT ticker FROM firms WHERE ticker IS NOT NULL)
     OR length(period_type) > 10 OR period_date IS NULL OR too_large OR abs(people) >= 2147483648),
solar_metrics AS (SELECT ticker, period_date, period_type, mw AS installed_mw, CAST(people AS INTEGER) AS customers,
    recurring AS recurring_revenue
  FROM metric_rows WHERE run_id NOT IN (SELECT run_id FROM broken_runs)
  QUALIFY row_number() OVER (PARTITION BY ticker, period_date, period_type ORDER BY landed_at, run_id, source_file, row_pos) = 1)"""

# Ids are open, so the stored rows are stated without them.
SOLAR_METRICS_SQL = f"WITH {_SOLAR_METRICS} SELECT * FROM solar_metrics"

UNIT_ECONOMICS_SQL = _with(f"""
SELECT s.ticker, s.period_date, s.installed_mw, s.customers, s.recurring_revenue, i.revenue, b.total_debt,
  {_ratio("s.recurring_revenue", "i.revenue", 2, 100)} AS recurring_share_pct,
  {_ratio("i.revenue", "CAST(s.customers AS DECIMAL(12,2))", 2)} AS revenue_per_customer,
  {_ratio("b.total_debt", "s.installed_mw", 2)} AS debt_per_mw
FROM solar_metrics s
LEFT JOIN income_statements i ON i.ticker = s.ticker AND i.period_date = s.period_date AND i.period_type = 'annual'
LEFT JOIN balance_sheets b ON b.ticker = s.ticker AND b.period_date = s.period_date AND b.period_type = 'annual'
WHERE s.period_type = 'annual'""", STORED_CTES + "," + _SOLAR_METRICS)

UNDERLYING_INCOME_SQL = _with(f"""
, unusual AS (
  SELECT run_id, source_file, period_pos, value AS item
  FROM cells WHERE label = 'Total Unusual Items Excluding Goodwill'
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos ORDER BY item_pos) = 1),
origin AS (
  SELECT run_id, source_file, period_pos, ticker, period_date FROM line_batch WHERE table_name = 'income_statements'
  AND period_type = 'annual' QUALIFY row_number() OVER (
    PARTITION BY run_id, ticker, period_date ORDER BY source_file, period_pos) = 1),
underlying AS (
  SELECT i.ticker, i.period_date, i.revenue, i.net_income, u.item AS unusual_items,
         i.net_income - coalesce(u.item, 0) AS underlying_income
  FROM income_statements i JOIN origin o USING (run_id, ticker, period_date)
  LEFT JOIN unusual u USING (run_id, source_file, period_pos) WHERE i.period_type = 'annual')
SELECT *, {_ratio('net_income', 'revenue', 2, 100)} AS net_margin_pct,
       {_ratio('underlying_income', 'revenue', 2, 100)} AS underlying_margin_pct
FROM underlying""")

DAILY_VALUATION_SQL = _with(f"""
SELECT ticker, date, close, income_date, balance_date, close * shares AS market_value,
  {_ratio("close * shares * 100", "revenue * 100", 2)} AS price_to_sales,
  {_ratio("close * shares * 100", "net_income * 100", 2)} AS price_to_earnings,
  {_ratio("close * shares * 100", "total_equity * 100", 2)} AS price_to_book
FROM (SELECT p.ticker, p.date, p.close, i.period_date AS income_date, i.revenue, i.net_income, b.period_date AS balance_date, b.total_equity, b.shares
  FROM stock_prices p
  LEFT JOIN LATERAL (SELECT * FROM known_income k WHERE k.ticker = p.ticker AND k.known < p.date ORDER BY period_date DESC LIMIT 1) i ON true
  LEFT JOIN LATERAL (SELECT * FROM known_balance k WHERE k.ticker = p.ticker AND k.known < p.date ORDER BY period_date DESC LIMIT 1) b ON true
  WHERE p.close IS NOT NULL)""", STORED_CTES + """,
known_income AS (SELECT i.*, CAST(r.landed_at AS DATE) AS known FROM income_statements i JOIN landing_runs r USING (run_id) WHERE period_type = 'annual'),
balance_lines AS (SELECT run_id, source_file, period_pos, ticker, period_date FROM line_batch
  WHERE table_name = 'balance_sheets' AND period_type = 'annual'
  QUALIFY row_number() OVER (PARTITION BY run_id, ticker, period_date ORDER BY source_file, period_pos) = 1),
share_cells AS (SELECT run_id, source_file, period_pos, value FROM cells WHERE label = 'Ordinary Shares Number'
  QUALIFY row_number() OVER (PARTITION BY run_id, source_file, period_pos ORDER BY item_pos) = 1),
known_balance AS (SELECT b.*, CAST(r.landed_at AS DATE) AS known, CASE WHEN s.value > 0 THEN s.value END AS shares
  FROM balance_sheets b JOIN landing_runs r USING (run_id) JOIN balance_lines USING (run_id, ticker, period_date)
  LEFT JOIN share_cells s USING (run_id, source_file, period_pos) WHERE b.period_type = 'annual')""")


def _year_sum(table: str, measure: str) -> str:
    return (f"(SELECT CASE WHEN count({measure}) = 4 THEN sum({measure}) END FROM {table} x "
            "WHERE x.ticker = b.ticker AND b.m - x.m IN (0, 3, 6, 9))")


def _quarters(table: str) -> str:
    return (f"SELECT *, year(period_date) * 12 + month(period_date) AS m FROM {table} WHERE period_type = 'quarterly' "
            "QUALIFY row_number() OVER (PARTITION BY ticker, m ORDER BY period_date DESC) = 1")


CASH_RUNWAY_SQL = _with(f"""
SELECT *, {_ratio("net_debt", "ttm_ebitda", 2)} AS net_debt_to_ebitda,
  CASE WHEN ttm_free_cash_flow < 0 THEN {_ratio("cash", "-ttm_free_cash_flow", 2, 12)} END AS runway_months
FROM (SELECT b.ticker, b.period_date, b.cash, b.total_debt - b.cash AS net_debt,
        {_year_sum("earned", "ebitda")} AS ttm_ebitda, {_year_sum("flows", "free_cash_flow")} AS ttm_free_cash_flow
      FROM owed b)""", STORED_CTES + f""",
earned AS ({_quarters("income_statements")}), flows AS ({_quarters("cash_flows")}), owed AS ({_quarters("balance_sheets")})""")

GROWTH_VS_MARKET_SQL = _with(f"""
SELECT ticker, make_date(y, 1, 1) AS year, {_ratio("revenue - before", "before", 2, 100)} AS growth_pct, peers,
  {_ratio("others - others_before", "others_before", 2, 100)} AS market_growth_pct,
  {_ratio("gross_profit", "revenue", 2, 100)} AS gross_margin_pct, {_ratio("profit_before", "before", 2, 100)} AS prev_gross_margin_pct
FROM (SELECT a.*, (SELECT count(*) FROM pairs_of_years b WHERE b.y = a.y AND b.ticker <> a.ticker) AS peers,
        (SELECT sum(revenue) FROM pairs_of_years b WHERE b.y = a.y AND b.ticker <> a.ticker) AS others,
        (SELECT sum(before) FROM pairs_of_years b WHERE b.y = a.y AND b.ticker <> a.ticker) AS others_before
      FROM pairs_of_years a)""", STORED_CTES + """,
of_year AS (SELECT *, year(period_date) AS y FROM income_statements WHERE period_type = 'annual'
  QUALIFY row_number() OVER (PARTITION BY ticker, y ORDER BY period_date DESC) = 1),
pairs_of_years AS (SELECT n.ticker, n.y, n.revenue, n.gross_profit, p.revenue AS before, p.gross_profit AS profit_before
  FROM of_year n JOIN of_year p ON p.ticker = n.ticker AND p.y = n.y - 1 WHERE n.revenue IS NOT NULL AND p.revenue IS NOT NULL)""")

# The latest row of each dashboard dataset per company.
SCORECARD_SQL = _with(f"""
, debt AS (SELECT ticker, period_date, {_ratio('total_debt', 'total_equity', 2)} AS ratio
           FROM balance_sheets WHERE period_type = 'annual'),
cash AS (SELECT ticker, period_date, free_cash_flow FROM cash_flows WHERE period_type = 'annual'),
tickers AS (SELECT ticker FROM stock_prices UNION SELECT ticker FROM overview UNION SELECT ticker FROM debt UNION SELECT ticker FROM cash)
SELECT t.ticker, c.date AS close_date, c.close, o.period_date AS revenue_date, o.revenue, o.net_margin_pct,
       d.period_date AS debt_date, d.ratio AS debt_to_equity, f.period_date AS cash_date, f.free_cash_flow
FROM tickers t
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM stock_prices WHERE close IS NOT NULL ORDER BY ticker, date DESC) c USING (ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM overview WHERE revenue IS NOT NULL ORDER BY ticker, period_date DESC) o USING (ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM debt WHERE ratio IS NOT NULL ORDER BY ticker, period_date DESC) d USING (ticker)
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM cash WHERE free_cash_flow IS NOT NULL ORDER BY ticker, period_date DESC) f USING (ticker)
""", STORED_CTES + "," + _OVERVIEW)

# Rows of each merged part; every part is small enough for one file on the test data.
MAINTAINED_PARTS_SQL = _with("""
SELECT 'stock_prices' AS table_name, strftime(date, '%Y') AS part, count(*) AS rows, 1 AS files FROM stock_prices GROUP BY ALL
UNION ALL SELECT 'income_statements', period_type, count(*), 1 FROM income_statements GROUP BY ALL
UNION ALL SELECT 'balance_sheets', period_type, count(*), 1 FROM balance_sheets GROUP BY ALL
UNION ALL SELECT 'cash_flows', period_type, count(*), 1 FROM cash_flows GROUP BY ALL
""")

# Each table as its own load job stores it, without ids.
LOADED_ALONE_SQL = {
    "stock_prices": _with("SELECT ticker, date, open, high, low, close, volume FROM alone_stock_prices", STORED_ALONE_CTES),
} | {
    table: _with(f"SELECT ticker, period_date, period_type, {', '.join(c for _, c in _MAP[feed])} FROM alone_{table}", STORED_ALONE_CTES)
    for feed, table in _TABLE.items()
}

REFERENCE_SQL = {
    "underlying_income": UNDERLYING_INCOME_SQL,
    "live_scorecard": SCORECARD_SQL,
    "daily_valuation": DAILY_VALUATION_SQL,
    "cash_runway": CASH_RUNWAY_SQL,
    "growth_vs_market": GROWTH_VS_MARKET_SQL,
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "to_local_date": TO_LOCAL_DATE_SQL,
    "nan_to_null": NAN_TO_NULL_SQL,
    "cast_fixed_scale": CAST_FIXED_SCALE_SQL,
    "trim_labels": TRIM_LABELS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "map_line_items": MAP_LINE_ITEMS_SQL,
    "conform_statements": CONFORM_STATEMENTS_SQL,
    "transpose_statement": TRANSPOSE_STATEMENT_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "fill_missing_measures": FILL_MISSING_MEASURES_SQL,
    "scan_routed_csv": SCAN_ROUTED_CSV_SQL,
    "tag_provenance": TAG_PROVENANCE_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "src_price_history": SRC_PRICE_HISTORY_SQL,
    "src_statements": SRC_STATEMENTS_SQL,
    "check_column_rules": CHECK_COLUMN_RULES_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "validate_run": VALIDATE_RUN_SQL,
    "missing_feeds": MISSING_FEEDS_SQL,
    "dedup_first_wins": DEDUP_FIRST_WINS_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "refresh_all": REFRESH_AUDIT_SQL,
    "incremental_ingest": REFRESH_AUDIT_SQL,
    "resume_ingest_after_stop": REFRESH_AUDIT_SQL,
    "filter_annual": FILTER_ANNUAL_SQL,
    "close_history": CLOSE_HISTORY_SQL,
    "filter_ticker": FILTER_TICKER_SQL,
    "sort_series": SORT_SERIES_SQL,
    "trunc_year": TRUNC_YEAR_SQL,
    "lag_prev_period": LAG_PREV_PERIOD_SQL,
    "growth_pct": GROWTH_PCT_SQL,
    "latest_per_ticker": LATEST_PER_TICKER_SQL,
    "safe_ratio": SAFE_RATIO_SQL,
    "round_half_up": ROUND_HALF_UP_SQL,
    "revenue_trends": REVENUE_TRENDS_SQL,
    "profitability": PROFITABILITY_SQL,
    "debt_levels": DEBT_LEVELS_SQL,
    "free_cash_flow": FREE_CASH_FLOW_SQL,
    "stock_performance": STOCK_PERFORMANCE_SQL,
    "income_overview": INCOME_OVERVIEW_SQL,
    "drop_null_measure": DROP_NULL_MEASURE_SQL,
    "format_kpi": FORMAT_KPI_SQL,
    "kpi_cards": KPI_CARDS_SQL,
    "chart_series": CHART_SERIES_SQL,
    "materialize_marts": MATERIALIZE_MARTS_SQL,
    "sink_raw_csv": SINK_RAW_CSV_SQL,
    "widen_measures": WIDEN_MEASURES_SQL,
    "quarterly_revenue_trends": QUARTERLY_REVENUE_TRENDS_SQL,
    "restatement_report": RESTATEMENT_REPORT_SQL,
    "price_restatements": PRICE_RESTATEMENTS_SQL,
    "trailing_twelve_months": TRAILING_TWELVE_MONTHS_SQL,
    "shareholder_returns": SHAREHOLDER_RETURNS_SQL,
    "margins_by_business_model": MARGINS_BY_BUSINESS_MODEL_SQL,
    "price_gaps": PRICE_GAPS_SQL,
    "unit_economics": UNIT_ECONOMICS_SQL,
}

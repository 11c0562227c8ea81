"""Load rules on made-up runs that break them: rule rows, run validity, refresh statuses."""

from __future__ import annotations

import pytest

from ledgerline.operators.first_write import global_positions
from ledgerline.plans import jobs
from tests.landing_builder import bars, firm, statement, ts, write_landing


def income(rev):
    return {"Total Revenue": rev, "Net Income": "1"}


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("broken"))
    firms = [firm("AAA"), firm("BBB"), firm("AAA", name="Later record", recorded="2020-01-01 00:00:00")]
    runs = [(1, ts("2024-01-01 00:00:00"), "v", ["AAA", "BBB"]),
            (2, ts("2024-02-01 00:00:00"), "v", ["AAA"]),
            (3, ts("2024-03-01 00:00:00"), "v", ["AAA"]),
            (4, ts("2024-04-01 00:00:00"), "v", ["AAA", "ZZZ"]),
            (5, ts("2024-05-01 00:00:00"), "v", ["AAA"])]
    prices = (bars(1, "AAA", [("2024-01-02", 10.0), ("2024-01-03", 11.0)])
              + bars(2, "ABCDEFGHIJK", [("2024-01-04", 12.0)])               # 11-character ticker
              + bars(3, "AAA", [("2024-01-05", 9.0, 9.0, 9.0, 100_000_000.0, 5)])  # close out of range
              + bars(4, "AAA", [(None, 1.0)]) + bars(4, "ZZZ", [("2024-01-06", 2.0)])
              + bars(5, "AAA", [("2024-01-02", 99.0), ("2024-01-08", 13.0)]))
    cells = (statement(1, "AAA", "income", "annual", [("2023-12-31", income("100"))])
             + statement(1, "AAA", "balance", "annual", [
                 ("2023-12-31", {"Total Debt": "1e19", "Stockholders Equity": "5"})])
             + statement(1, "AAA", "cashflow", "annual", [("2023-12-31", {"Free Cash Flow": "3"})])
             + statement(5, "AAA", "income", "annual", [("2023-12-31", income("500")),
                                                        (None, income("7"))]))
    return write_landing(spark, root, firms, runs, prices, cells)


def test_column_rules(spark, broken):
    got = {(r.table_name, r.run_id, r.row_pos, r.rule) for r in jobs.check_column_rules(spark, broken).collect()}
    assert got == {
        ("balance_sheets", 1, 0, "amount_out_of_range"),
        ("stock_prices", 2, 0, "ticker_too_long"),
        ("stock_prices", 3, 0, "amount_out_of_range"),
        ("stock_prices", 4, 0, "date_missing"),
        ("income_statements", 5, 1, "date_missing"),
    }


def test_foreign_keys(spark, broken):
    got = {(r.table_name, r.run_id, r.ticker) for r in jobs.check_foreign_key(spark, broken).collect()}
    assert got == {("stock_prices", 2, "ABCDEFGHIJK"), ("stock_prices", 4, "ZZZ")}


def test_validate_run_counts_each_row_once(spark, broken):
    got = {(r.run_id, r.table_name): (r.violations, r.valid)
           for r in jobs.validate_run(spark, broken).collect()}
    assert got[(2, "stock_prices")] == (1, False)   # too long and unknown: counted once
    assert got[(4, "stock_prices")] == (2, False)
    assert got[(1, "balance_sheets")] == (1, False)
    assert got[(1, "stock_prices")] == (0, True)
    assert got[(3, "cash_flows")] == (0, True)      # no rows: valid
    assert len(got) == 5 * 4


def test_refresh_statuses_stop_after_a_failure(spark, broken):
    got = {(r.run_id, r.table_name): (r.status, r.rows_offered, r.rows_inserted)
           for r in jobs.refresh_plan_audit(spark, broken).collect()}
    assert got[(1, "stock_prices")] == ("loaded", 2, 2)
    assert got[(1, "income_statements")] == ("loaded", 1, 1)
    assert got[(1, "balance_sheets")] == ("failed", 1, 0)
    assert got[(1, "cash_flows")] == ("not_tried", 1, 0)
    assert got[(2, "stock_prices")][0] == "failed"
    assert got[(2, "income_statements")][0] == "not_tried"
    assert got[(5, "stock_prices")] == ("loaded", 2, 1)          # 2024-01-02 already stored
    assert got[(5, "income_statements")] == ("failed", 2, 0)     # NULL period date


def test_failed_runs_store_nothing(spark, broken):
    closes = {(r.date.isoformat(), float(r.close)) for r in jobs.close_history(spark, broken).collect()}
    assert closes == {("2024-01-02", 10.0), ("2024-01-03", 11.0), ("2024-01-08", 13.0)}
    assert jobs.free_cash_flow(spark, broken).count() == 0
    assert [float(r.revenue) for r in jobs.revenue_trends(spark, broken).collect()] == [100.0]


def test_missing_feeds(spark, broken):
    got = {(r.run_id, r.ticker, r.dataset, r.period_type) for r in jobs.missing_feeds(spark, broken).collect()}
    assert (1, "AAA", "income", "quarterly") in got
    assert (1, "AAA", "income", "annual") not in got
    assert (1, "BBB", "stock_prices", "daily") in got
    assert (2, "AAA", "stock_prices", "daily") in got   # its file is named for another ticker
    assert sum(1 for g in got if g[0] == 1 and g[1] == "BBB") == 7


def test_first_register_record_wins(spark, broken):
    rows = {r.ticker: r.name for r in jobs.seed_companies(spark, broken).collect()}
    assert rows == {"AAA": "Example Co.", "BBB": "Example Co."}


def test_global_positions_match_a_sort(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    got = sorted((r.position, r.a, r.b, r.c) for r in global_positions(df, ("a", "b", "c")).collect())
    want = [(i + 1, *t) for i, t in enumerate(sorted(rows))]
    assert got == want

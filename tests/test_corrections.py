"""Salvaged runs, restated figures and rebased prices, on small landing folders made up for the tests."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from ledgerline.plans import corrections, jobs
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LOAD_ORDER
from tests.landing_builder import bars, firm, statement, ts, write_landing


def _runs(count):
    return [(i, ts(f"2024-01-{i:02} 00:00:00"), "v1", ["AAA"]) for i in range(1, count + 1)]


def _stored(spark, root):
    wh = Warehouse(spark, root)
    return {t: sorted(map(tuple, wh.committed(t).drop("load_id").collect()), key=str) for t in LOAD_ORDER}


@pytest.fixture
def failed(spark, scratch):
    """Run 1 has a bad price row and a bad income row; run 2 loads; run 3 fails in its balance sheet."""
    line = lambda day, value, label="Total Revenue": (day, {label: value})
    prices = (bars(1, "AAA", [("2024-01-02", 1.0), ("2024-01-03", 2.0), (None, 9.0), ("2024-01-02", 5.0)])
              + bars(1, "NEW", [(None, 10.0**8), ("2024-01-02", 3.0)])
              + bars(2, "AAA", [("2024-01-03", 2.5)]))
    cells = (statement(1, "AAA", "income", "annual", [line("2023-12-31", "10"), line("2022-12-31", "1e18")])
             + statement(2, "AAA", "income", "annual", [line("2021-12-31", "7")])
             + statement(3, "AAA", "balance", "annual", [line(None, "4", "Total Debt"), line("2023-12-31", "5", "Total Debt")])
             + statement(3, "AAA", "cashflow", "annual", [line("2023-12-31", "6", "Free Cash Flow")]))
    return write_landing(spark, f"{scratch}/landing", [firm("AAA")], _runs(3), prices, cells), f"{scratch}/wh"


def test_sound_rows_of_failed_runs_load(spark, failed):
    landing, root = failed
    jobs.refresh_all(spark, landing, root)
    before = _stored(spark, root)
    got = {(r.run_id, r.table_name): tuple(r)[2:] for r in jobs.salvage_failed_runs(spark, landing, root).collect()}
    expected = {(1, "stock_prices"): (6, 3, 1), (1, "income_statements"): (2, 1, 1), (1, "balance_sheets"): (0, 0, 0),
                (1, "cash_flows"): (0, 0, 0), (3, "balance_sheets"): (2, 1, 1), (3, "cash_flows"): (1, 0, 1)}
    assert got == expected
    after = _stored(spark, root)
    assert all(set(before[t]) <= set(after[t]) for t in LOAD_ORDER)
    closes = {r.date: r.close for r in Warehouse(spark, root).committed("stock_prices").collect()}
    assert closes == {date(2024, 1, 2): Decimal("1.00"), date(2024, 1, 3): Decimal("2.50")}
    aside = corrections.quarantine(Warehouse(spark, root)).collect()
    assert sorted((r.run_id, r.source_file, r.row_pos, tuple(sorted(r.rules))) for r in aside) == [
        (1, "AAA_income_annual.csv", 1, ("amount_out_of_range",)), (1, "AAA_stock_prices.csv", 2, ("date_missing",)),
        (1, "NEW_stock_prices.csv", 0, ("amount_out_of_range", "date_missing", "ticker_unknown")),
        (1, "NEW_stock_prices.csv", 1, ("ticker_unknown",)), (3, "AAA_balance_annual.csv", 0, ("date_missing",))]
    again = {(r.run_id, r.table_name): tuple(r)[2:] for r in jobs.salvage_failed_runs(spark, landing, root).collect()}
    assert again == {pair: (offered, bad, 0) for pair, (offered, bad, _) in expected.items()}
    assert _stored(spark, root) == after
    assert corrections.quarantine(Warehouse(spark, root)).count() == len(aside)


def test_restated_figures_replace_stored_ones(spark, scratch):
    """Missing values replace nothing, a run's first line counts, and failed runs have no say."""
    line = lambda day, revenue, income: (day, {"Total Revenue": revenue, "Net Income": income})
    cells = (statement(1, "AAA", "income", "annual", [line("2022-12-31", "100", None), line("2021-12-31", "50", "5")])
             + statement(2, "AAA", "income", "annual", [line("2022-12-31", "110", "7"), line("2022-12-31", "999", "999")])
             + statement(3, "AAA", "income", "annual", [line("2022-12-31", "n/a", "8")])
             + statement(4, "AAA", "income", "annual", [line("2022-12-31", "1", "1"), line(None, "1", "1")])
             + statement(1, "AAA", "cashflow", "quarterly", [("2022-03-31", {"Free Cash Flow": "3"})]))
    landing, root = write_landing(spark, f"{scratch}/landing", [firm("AAA")], _runs(4), [], cells), f"{scratch}/wh"
    jobs.refresh_all(spark, landing, root)
    ids = {r.id for r in Warehouse(spark, root).committed("income_statements").collect()}
    first = jobs.apply_restatements(spark, landing, root).collect()
    number = lambda x: None if x is None else int(x)
    figures = {(r.period_date.year, r.measure): (number(r.value), number(r.first_value), r.run_id) for r in first if r.table_name == "income_statements"}
    assert len(first) == 2 * 5 + 3 and len(figures) == 10
    assert {k: v for k, v in figures.items() if v[0] is not None} == {
        (2022, "revenue"): (110, 100, 2), (2022, "net_income"): (8, None, 3), (2021, "revenue"): (50, 50, 1), (2021, "net_income"): (5, 5, 1)}
    assert all(v == (None, None, None) for v in figures.values() if v[0] is None)
    wh = Warehouse(spark, root)
    stored = wh.committed("income_statements").collect()
    assert {r.period_date.year: (r.revenue, r.net_income) for r in stored} == {2022: (110, 8), 2021: (50, 5)} and {r.id for r in stored} == ids
    assert {r.revenue for r in wh.current_mart("income_overview").collect()} == {110, 50}
    assert {(r.measure, r.old_value, r.new_value) for r in corrections.replaced_values(wh).collect()} == {("revenue", 100, 110), ("net_income", None, 8)}
    state = _stored(spark, root)
    assert sorted(jobs.apply_restatements(spark, landing, root).collect(), key=str) == sorted(first, key=str)
    jobs.refresh_all(spark, landing, root)
    assert _stored(spark, root) == state and corrections.replaced_values(Warehouse(spark, root)).count() == 2


def test_closes_on_one_basis(spark, scratch):
    nan = float("nan")
    prices = (bars(1, "AAA", [("2024-01-02", 100.0), ("2024-01-03", 102.004), ("2024-01-04", 104.0)])
              + bars(2, "AAA", [("2024-01-03", 51.0), ("2024-01-04", nan), ("2024-01-05", 53.0), ("2024-01-03", 1.0)])
              + bars(3, "BBB", [("2024-01-03", 9.0)])
              + bars(4, "AAA", [("2024-01-03", 17.0), ("2024-01-05", 26.5), ("2024-01-06", nan)])
              + bars(5, "AAA", [("2024-01-08", 30.0)]))
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA"), firm("BBB")], _runs(5), prices, [])
    got = {(r.ticker, r.date.day): (r.factor, r.rebased_close) for r in jobs.rebase_prices(spark, landing).collect()}
    second = 51 / 102.004
    expected = {("AAA", 2): (second / 2, 100), ("AAA", 3): (second / 2, 102.004), ("AAA", 4): (second / 2, 104), ("AAA", 5): (0.5, 53),
                ("AAA", 8): (1, 30), ("BBB", 3): (1, 9)}
    assert got.keys() == expected.keys()
    for key, (factor, close) in expected.items():
        assert math.isclose(got[key][0], factor) and math.isclose(got[key][1], close * factor)

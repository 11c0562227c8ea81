"""Stored values of single load jobs, and figures that go back to the landed line they came from."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import LOADED_ALONE_SQL
from ledgerline.plans.warehouse import Warehouse
from tests.compare import diff_rows, duckdb_rows
from tests.landing_builder import firm, statement, ts, write_landing

UNUSUAL = "Total Unusual Items Excluding Goodwill"


def test_one_off_items_come_from_the_stored_line(spark, scratch):
    """A restated line, in a later run or further down in the file, changes nothing."""
    line = lambda year, income, unusual: (f"{year}-12-31", {"Total Revenue": "1000", "Net Income": income, f" {UNUSUAL}\t": unusual})
    cells = (statement(1, "AAA", "income", "annual", [line(2022, "-285", "-310"), line(2021, "5", None), line(2022, "7", "-1")])
             + statement(1, "BBB", "income", "annual", [("2022-12-31", {"Net Income": "3"})])
             + statement(2, "AAA", "income", "annual", [line(2022, "-285", "-999"), line(2020, None, "4")]))
    runs = [(i, ts(f"2024-01-0{i} 00:00:00"), "v1", ["AAA"]) for i in (1, 2)]
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA"), firm("BBB")], runs, [], cells)
    number = lambda x: None if x is None else float(x)
    expected = {("AAA", 2022): (-285, -310, 25, -28.5, 2.5), ("AAA", 2021): (5, None, 5, 0.5, 0.5),
                ("AAA", 2020): (None, 4, None, None, None), ("BBB", 2022): (3, None, 3, None, None)}
    jobs.refresh_all(spark, landing, f"{scratch}/wh")
    for root in (None, f"{scratch}/wh"):
        got = jobs.underlying_income(spark, landing, root).collect()
        assert {(r.ticker, r.period_date.year): tuple(map(number, r[3:])) for r in got} == expected


LOADS = {"stock_prices": jobs.load_stock_prices, "balance_sheets": jobs.load_balance_sheets, "cash_flows": jobs.load_cash_flows}


@pytest.mark.parametrize("table", LOADS)
def test_a_table_loaded_alone(spark, data_dir, scratch, table):
    landing = f"{data_dir}/sf0.01"
    first = LOADS[table](spark, landing, scratch).collect()
    columns, expected = duckdb_rows(landing, LOADED_ALONE_SQL[table])
    assert first[0].__fields__ == ["id", *columns] and expected
    assert not diff_rows([tuple(r)[1:] for r in first], expected)
    assert len({r.id for r in first}) == len(first)
    assert sorted(LOADS[table](spark, landing, scratch).collect()) == sorted(first)


def test_ids_and_caller_sql_over_a_refreshed_warehouse(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.01"
    ids = jobs.assign_ids(spark, landing, scratch).collect()
    stored = Warehouse(spark, scratch).committed("stock_prices").select("ticker", "date", "id").collect()
    assert sorted(ids) == sorted(stored) and len({r.id for r in ids}) == len(ids)
    assert sorted(jobs.assign_ids(spark, landing, scratch).collect()) == sorted(ids)
    periods = {}
    for r in Warehouse(spark, scratch).committed("income_statements").where("period_type = 'annual'").collect():
        periods.setdefault(r.ticker, []).append(r.period_date)
    coverage = jobs.sql_query(spark, landing, warehouse_root=scratch).collect()
    assert {r.ticker: (r.annual_periods, r.first_period, r.latest_period) for r in coverage} == {
        r.ticker: (len(periods.get(r.ticker, [])), min(periods.get(r.ticker, [None])), max(periods.get(r.ticker, [None]))) for r in coverage}
    assert set(periods) <= {r.ticker for r in coverage}

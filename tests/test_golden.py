"""Golden cases: hand-computed results on small landed inputs with edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import jobs
from tests.landing_builder import bars, firm, statement, ts, write_landing

D = Decimal


def income(rev, gp, ni):
    cells = {"Total Revenue": rev, "Gross Profit": gp, "Net Income": ni,
             "Operating Income": None}
    return cells


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    firms = [firm(t) for t in ("AAA", "BBB", "CCC", "DDD")]
    runs = [(1, ts("2025-01-05 00:00:00"), "collector 1", ["AAA", "BBB", "CCC", "DDD"]),
            (2, ts("2025-02-05 00:00:00"), "collector 1", ["AAA"])]
    aaa = [("2019-12-31", income("100000", "40000", "10000")),
           ("2020-12-31 00:00:00", income("112449.0", None, "-5000")),
           ("2022-12-31", income("0", "0", "-100")),
           ("2023-12-31", income("2.0e4", "201", "-201")),
           ("2024-12-31", income("NaN", "n/a", "5"))]
    def padded(rev, gp, ni):
        # BBB's file writes the gross profit label with surrounding white space.
        return {"Total Revenue": rev, "  Gross Profit\t": gp, "Net Income": ni,
                "Operating Income": None}

    bbb = [("2020-12-31", padded("500", "100", "50")),
           ("2021-12-31", padded(None, None, None)),
           ("2022-12-31", padded("-200", "50", "50")),
           ("2023-12-31", padded("-100", " 10 ", ""))]
    ccc = [("2023-12-31", income("10000000000", "1234499999", "1125000000"))]
    ddd = [("2023-12-31", income("-", "inf", "1,200"))]
    cells = (statement(1, "AAA", "income", "annual", aaa)
             + statement(1, "AAA", "income", "quarterly", [("2020-06-30", income("7", "7", "7"))])
             + statement(1, "BBB", "income", "annual", bbb, labels=[
                 "Net Income", "  Gross Profit\t", "Total Revenue", "Operating Income"])
             + statement(1, "CCC", "income", "annual", ccc)
             + statement(1, "DDD", "income", "annual", ddd)
             + statement(1, "AAA", "balance", "annual", [
                 ("2019-12-31", {"Total Debt": "201", "Stockholders Equity": "200",
                                 "Total Assets": "1000", "Cash And Cash Equivalents": "125"}),
                 ("2020-12-31", {"Total Debt": "100", "Stockholders Equity": "0"}),
                 ("2021-12-31", {"Total Debt": "100", "Stockholders Equity": "-50"}),
                 ("2022-12-31", {"Total Debt": None, "Stockholders Equity": "10"})])
             + statement(1, "AAA", "cashflow", "annual", [
                 ("2023-12-31", {"Operating Cash Flow": "100", "Capital Expenditure": "-30",
                                 "Free Cash Flow": None})])
             # A later run restates 2019 revenue: first write wins, so it is ignored.
             + statement(2, "AAA", "income", "annual", [("2019-12-31", income("999", "1", "1"))]))
    prices = (bars(1, "AAA", [("2020-03-02", 1.00), ("2020-03-03 00:00:00+09:00", 1.005),
                              ("2020-03-03", 7.0),
                              ("2021-01-04", float("nan")), ("2021-01-05", 3.00),
                              ("2022-01-03", float("nan"))])
              + bars(2, "AAA", [("2020-03-02", 50.0), ("2019-06-03", 2.5)]))
    return write_landing(spark, root, firms, runs, prices, cells)


def by_key(rows, *key):
    return {tuple(getattr(r, k) for k in key): r for r in rows}


def date(year, month=12, day=31):
    return dt.date(year, month, day)


def test_revenue_trends(spark, golden):
    rows = by_key(jobs.revenue_trends(spark, golden).collect(), "ticker", "period_date")
    assert len(rows) == 11
    assert rows[("AAA", date(2019))].prev_revenue is None
    assert rows[("AAA", date(2019))].revenue == D("100000.00")
    assert rows[("AAA", date(2020))].yoy_growth_pct == 12.45
    assert rows[("AAA", date(2022))].yoy_growth_pct == -100.0
    assert rows[("AAA", date(2023))].yoy_growth_pct is None
    assert rows[("AAA", date(2024))].yoy_growth_pct is None
    assert rows[("BBB", date(2022))].prev_revenue is None
    assert rows[("BBB", date(2023))].yoy_growth_pct == -50.0


def test_income_overview(spark, golden):
    rows = by_key(jobs.income_overview(spark, golden).collect(), "ticker", "period_date")
    aaa20 = rows[("AAA", date(2020))]
    assert (aaa20.gross_margin_pct, aaa20.net_margin_pct, aaa20.yoy_growth_pct) == (None, -4.45, 12.4)
    aaa23 = rows[("AAA", date(2023))]
    assert (aaa23.gross_margin_pct, aaa23.net_margin_pct) == (1.01, -1.01)
    assert rows[("AAA", date(2019))].gross_margin_pct == 40.0
    assert rows[("BBB", date(2022))].net_margin_pct == -25.0
    assert rows[("BBB", date(2023))].gross_margin_pct == -10.0
    assert rows[("CCC", date(2023))].gross_margin_pct == 12.34
    assert rows[("CCC", date(2023))].net_margin_pct == 11.25
    ddd = rows[("DDD", date(2023))]
    assert (ddd.revenue, ddd.gross_profit, ddd.net_income) == (None, None, None)


def test_kpi_cards(spark, golden):
    rows = by_key(jobs.kpi_cards(spark, golden).collect(), "ticker")
    assert set(rows) == {("AAA",), ("BBB",), ("CCC",)}
    assert (rows[("AAA",)].revenue_label, rows[("AAA",)].margin_label) == ("$0.00B", "-1.0% net margin")
    assert (rows[("BBB",)].revenue_label, rows[("BBB",)].margin_label) == ("$-0.00B", None)
    assert (rows[("CCC",)].revenue_label, rows[("CCC",)].margin_label) == ("$10.00B", "11.2% net margin")
    assert all(r.period_date == date(2023) for r in rows.values())


def test_debt_and_cash_flow(spark, golden):
    debt = by_key(jobs.debt_levels(spark, golden).collect(), "ticker", "period_date")
    assert [debt[("AAA", date(y))].debt_to_equity for y in (2019, 2020, 2021, 2022)] == \
        [1.01, None, -2.0, None]
    cash = jobs.free_cash_flow(spark, golden).collect()
    assert [(r.operating_cash_flow, r.capital_expenditure, r.free_cash_flow) for r in cash] == \
        [(D("100.00"), D("-30.00"), None)]
    ratio = by_key(jobs.safe_ratio(spark, golden).collect(), "ticker", "period_date")
    assert ratio[("AAA", date(2019))].cash_to_assets == 0.125


def test_stock_performance(spark, golden):
    rows = by_key(jobs.stock_performance(spark, golden).collect(), "ticker", "year")
    y20 = rows[("AAA", dt.date(2020, 1, 1))]
    assert (y20.avg_annual_price, y20.min_price, y20.max_price) == (D("1.01"), D("1.00"), D("1.01"))
    y21 = rows[("AAA", dt.date(2021, 1, 1))]
    assert (y21.avg_annual_price, y21.min_price, y21.max_price) == (D("3.00"), D("3.00"), D("3.00"))
    y22 = rows[("AAA", dt.date(2022, 1, 1))]
    assert (y22.avg_annual_price, y22.min_price, y22.max_price) == (None, None, None)
    # A late run's unseen old day is inserted; its restated 2020-03-02 is ignored.
    assert ("AAA", dt.date(2019, 1, 1)) in rows


def test_first_write_wins_and_local_dates(spark, golden):
    rows = by_key(jobs.close_history(spark, golden).collect(), "ticker", "date")
    assert rows[("AAA", dt.date(2020, 3, 2))].close == D("1.00")
    # The offset bar and the plain bar name the same day; the first in file order wins.
    assert rows[("AAA", dt.date(2020, 3, 3))].close == D("1.01")
    assert len(rows) == 6


def test_quarterly_rows_change_no_annual_report(spark, golden):
    annual = jobs.filter_annual(spark, golden).collect()
    assert all(r.period_type == "annual" for r in annual)
    loaded = jobs.load_income_statements(spark, golden).collect()
    assert any(r.period_type == "quarterly" and r.period_date == dt.date(2020, 6, 30) for r in loaded)
    restated = [r for r in loaded if r.ticker == "AAA" and r.period_date == date(2019)
                and r.period_type == "annual"]
    assert [r.revenue for r in restated] == [D("100000.00")]


def test_coerce_numeric_cells(spark, golden):
    rows = jobs.conform_statements(spark, golden).collect()
    ddd = [r for r in rows if r.ticker == "DDD"]
    assert [(r.revenue, r.gross_profit, r.net_income) for r in ddd] == [(None, None, None)]
    bbb = by_key([r for r in rows if r.ticker == "BBB"], "period_date")
    assert bbb[(date(2023),)].gross_profit == D("10.00")   # label with a tab, cell with spaces

"""Raw CSV extracts: writing per-file headers and reading them back by header."""

from __future__ import annotations

import pathlib

from ledgerline.plans import jobs
from ledgerline.sources.landing import read_landing
from tests.landing_builder import FIRMS, RUNS, firm, statement, ts, write_landing

KEYS = ("run_id", "source_file")


def _cells(spark, scratch):
    # Labels and cells are made up to exercise quoting: commas, quotes, edge spaces, line breaks.
    first = statement(1, "AAA", "income", "annual", [
        ("2023-12-31", {"Total Revenue": "100", 'Odd "quoted", label': "1,234", "  EBITDA\t": ""}),
        ("2022-12-31 00:00:00", {"Total Revenue": None, 'Odd "quoted", label': "line 1\r\nline \"2\"", "  EBITDA\t": "7"}),
    ])
    second = statement(1, "BBB", "income", "annual", [
        ("2023-12-31", {"EBITDA": "5", "Total Revenue": "2.5e3"}),
    ])
    root = write_landing(spark, f"{scratch}/landing", [firm("AAA"), firm("BBB")],
                         [(1, ts("2024-01-01 00:00:00"), "v1", ["AAA", "BBB"])], [], first + second)
    return read_landing(spark, root).statement_cells


def test_raw_folders_load_like_landed_rows(spark, scratch):
    """Columns are found by each file's own header, fields may be quoted, and a second load adds nothing."""
    raw = f"{scratch}/raw"
    # Made up: files with other column orders, quoted fields, unknown columns, and one that no suffix routes.
    files = {
        "run_id=1/AAA_stock_prices.csv": 'close,date,ticker,note,open,high,low,volume\n'
                                         '2.005,2024-01-02,AAA,"a, ""b""\nc",1,3,0.5,100.0\nNaN,2024-01-03,"AAA",,,,,\n',
        "run_id=1/AAA_income_annual.csv": 'ticker,"Total Revenue",period_type,period_date, EBITDA \r\nAAA,"1,5",annual,2023-12-31,7\r\nAAA,12,annual,2022-12-31,""\r\n',
        "run_id=1/AAA_balance_annual_old.csv": "period_date,Total Debt,ticker,period_type\n2023-12-31,1,AAA,annual\n",
        "run_id=2/AAA_stock_prices.csv": "ticker,date,open,high,low,close,volume\nAAA,2024-01-02,9,9,9,9,9\nAAA,2024-01-04,4,4,4,4,4\n",
        "run_id=3/AAA_stock_prices.csv": "ticker,date,open,high,low,close,volume\nAAA,2024-01-05,5,5,5,what,5\n",
    }
    for name, text in files.items():
        path = pathlib.Path(raw, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, newline="")
    firms = spark.createDataFrame([firm("AAA")], FIRMS)
    runs = spark.createDataFrame([(i, ts(f"2024-02-0{i} 00:00:00"), "v1", ["AAA"]) for i in (1, 2, 3)], RUNS)
    values = jobs.load_raw_csv(spark, raw, firms, runs, f"{scratch}/wh").collect()
    found = {(r.table_name, str(r.date), r.measure): None if r.value is None else str(r.value) for r in values}
    assert len(found) == len(values) == 3 * 5 + 2 * 5
    assert found["stock_prices", "2024-01-02", "close"] == "2.01" and found["stock_prices", "2024-01-02", "volume"] == "100.00"
    assert found["stock_prices", "2024-01-03", "close"] is None and found["stock_prices", "2024-01-04", "open"] == "4.00"
    assert found["income_statements", "2023-12-31", "revenue"] is None and found["income_statements", "2023-12-31", "ebitda"] == "7.00"
    assert found["income_statements", "2022-12-31", "revenue"] == "12.00" and found["income_statements", "2022-12-31", "ebitda"] is None
    assert sorted(jobs.load_raw_csv(spark, raw, firms, runs, f"{scratch}/wh").collect()) == sorted(values)

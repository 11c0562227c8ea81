"""Plan shape: no Python in the hot path, pushed filters, pruned columns."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["normalize_prices", "conform_statements", "revenue_trends",
                                  "stock_performance", "check_column_rules", "chart_series",
                                  "insert_if_absent"])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_price_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.close_history(spark, f"{data_dir}/sf0.001"))
    assert "dividends" not in text and "stock_splits" not in text


def test_run_filter_reaches_the_scan(spark, data_dir):
    from pyspark.sql import functions as F
    from ledgerline.sources.landing import read_landing
    bars = read_landing(spark, f"{data_dir}/sf0.001").price_bars.where(F.col("run_id").isin([1007]))
    text = plan_text(bars)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,1007)]" in text


def test_one_window_per_growth_report(spark, data_dir):
    text = plan_text(jobs.revenue_trends(spark, f"{data_dir}/sf0.001"))
    assert text.count("Window [lag(") <= 1


@pytest.mark.parametrize("name", ["close_history", "chart_series"])
def test_fact_rows_are_not_shuffled_by_run(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    df.collect()
    # Cells of one statement line do meet by run, file and line.
    assert not re.search(r"hashpartitioning\(run_id#\d+L?, \d+\)", plan_text(df))

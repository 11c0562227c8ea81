"""Writing jobs: refresh, reruns, marts, companies and the incremental ingest."""

from __future__ import annotations

import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import MATERIALIZE_MARTS_SQL, REFRESH_AUDIT_SQL
from ledgerline.plans.warehouse import Warehouse, refresh
from ledgerline.schemas import LOAD_ORDER
from ledgerline.sources.landing import read_landing
from tests.compare import diff_rows, duckdb_rows

TABLES = ("stock_prices", "income_statements", "balance_sheets", "cash_flows")


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    landing = f"{data_dir}/sf0.01"
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    first = refresh(spark, read_landing(spark, landing), wh).collect()
    second = refresh(spark, read_landing(spark, landing), wh).collect()
    return landing, wh, first, second


def test_refresh_log_matches_reference(refreshed):
    landing, _, first, _ = refreshed
    _, expected = duckdb_rows(landing, REFRESH_AUDIT_SQL)
    assert not diff_rows(first, expected)


def test_second_refresh_inserts_nothing(refreshed):
    _, _, first, second = refreshed
    assert sum(r.rows_inserted for r in second) == 0
    assert sorted((r.run_id, r.table_name, r.status, r.rows_offered) for r in first) == \
        sorted((r.run_id, r.table_name, r.status, r.rows_offered) for r in second)


def test_stored_tables_equal_planned_tables(spark, refreshed):
    landing, wh, _, _ = refreshed
    for table in TABLES:
        stored = wh.table(table)
        assert stored.count() == stored.select("id").distinct().count()
        assert stored.where("id IS NULL").count() == 0
        planned = jobs.load.stored_table(read_landing(spark, landing), table)
        cols = [c for c in stored.columns if c not in ("id", "load_id")]
        assert not diff_rows(stored.select(*cols).collect(), planned.select(*cols).collect())


def test_marts_are_versioned(spark, refreshed):
    landing, wh, _, _ = refreshed
    counts = wh.materialize_marts().collect()
    _, expected = duckdb_rows(landing, MATERIALIZE_MARTS_SQL)
    assert not diff_rows(counts, expected)
    overview = wh.current_mart("income_overview")
    assert overview.count() == jobs.income_overview(spark, landing).count()


def test_companies_first_record_wins(spark, refreshed, data_dir):
    _, wh, _, _ = refreshed
    stored = wh.table("companies")
    firms = spark.read.parquet(f"{data_dir}/sf0.01/firms.parquet")
    assert stored.count() == firms.select("ticker").distinct().count()
    assert stored.where("created_at IS NULL").count() == 0


def test_register_with_broken_rule_writes_nothing(spark, data_dir, scratch):
    firms = spark.read.parquet(f"{data_dir}/sf0.01/firms.parquet")
    broken = firms.limit(1).selectExpr("'TOOLONGTICKER1' AS ticker", "name", "headquarters",
                                       "founded", "business_model", "recorded_at")
    wh = Warehouse(spark, scratch)
    wh.bootstrap()
    assert wh.seed_companies(firms.unionByName(broken)).count() == 0
    assert wh.table("companies").count() == 0


def test_incremental_ingest_equals_refresh(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.01"
    log = jobs.incremental_ingest(spark, landing, warehouse_root=scratch).collect()
    _, expected = duckdb_rows(landing, REFRESH_AUDIT_SQL)
    assert not diff_rows(log, expected)
    again = jobs.incremental_ingest(spark, landing, warehouse_root=scratch).collect()
    assert not diff_rows(again, log)


def test_widen_measures_rewrites_once(spark, scratch):
    from decimal import Decimal

    from ledgerline.plans.warehouse import widen_measures
    path = f"{scratch}/income"
    rows = [("AAA", 1.005, None), ("BBB", 2.675, 1e17), ("CCC", -0.125, 12.0)]
    spark.createDataFrame(rows, "ticker string, revenue double, ebitda double").write.parquet(path)
    assert widen_measures(spark, path, ["revenue", "ebitda"]) is True
    assert widen_measures(spark, path, ["revenue", "ebitda"]) is False
    widened = spark.read.parquet(path)
    assert {f.name: f.dataType.simpleString() for f in widened.schema.fields} == {
        "ticker": "string", "revenue": "decimal(20,2)", "ebitda": "decimal(20,2)"}
    assert sorted(widened.collect()) == [
        ("AAA", Decimal("1.01"), None), ("BBB", Decimal("2.68"), Decimal("100000000000000000.00")),
        ("CCC", Decimal("-0.13"), Decimal("12.00"))]


def test_ingest_picks_up_runs_that_land_later(spark, data_dir, scratch):
    import os
    import shutil

    from pyspark.sql import functions as F

    from ledgerline.streaming.ingest import run_ingest
    source = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for name in ("firms", "price_bars", "statement_cells"):
        shutil.copy(f"{source}/{name}.parquet", f"{landing}/{name}.parquet")
    runs = spark.read.parquet(f"{source}/landing_runs.parquet")
    first_two = runs.orderBy("landed_at", "run_id").limit(2)
    first_two.coalesce(1).write.parquet(f"{landing}/landing_runs.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    checkpoint = f"{scratch}/wh/_stream_checkpoint"
    run_ingest(spark, landing, wh, checkpoint)
    assert wh.load_log().select("run_id").distinct().count() == 2
    runs.join(first_two, "run_id", "left_anti").coalesce(1).write.parquet(
        f"{landing}/landing_runs_late.parquet")
    run_ingest(spark, landing, wh, checkpoint)
    _, expected = duckdb_rows(source, REFRESH_AUDIT_SQL)
    assert not diff_rows(wh.load_log().collect(), expected)
    assert wh.load_log().where(F.col("rows_inserted") > 0).count() > 0


def test_price_bars_arrive_as_a_stream(spark, scratch):
    """Rows that land before their run is complete are held, and a restart reads no file again."""
    import os

    from ledgerline.streaming.ingest import run_ingest
    from tests.landing_builder import BARS, RUNS, bars, firm, ts, write_landing
    run = lambda i: (i, ts(f"2024-01-0{i} 00:00:00"), "v1", ["AAA"])
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA")], [run(1)],
                            bars(1, "AAA", [("2023-12-29", 1.0)]) + bars(2, "AAA", [("2023-12-29", 9.0)]), [])
    deliver = lambda name, schema, rows: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}.parquet")
    closes = lambda: {str(r.date): float(r.close) for r in jobs.stream_stock_prices(spark, landing, f"{scratch}/wh").collect()}
    assert closes() == {"2023-12-29": 1.0}
    held = f"{scratch}/wh/_prices_checkpoint-arrivals/price_bars/held"
    folders = lambda: sorted(f for batch in os.listdir(held) for f in os.listdir(f"{held}/{batch}") if f.startswith("run_id="))
    assert folders() == ["run_id=2"]  # its run has not landed yet
    deliver("price_bars_later", BARS, bars(2, "AAA", [("2023-12-30", 2.0)], source_file="AAA_more_stock_prices.csv"))
    assert closes() == {"2023-12-29": 1.0}
    deliver("landing_runs_later", RUNS, [run(2)])
    assert closes() == {"2023-12-29": 1.0, "2023-12-30": 2.0}
    assert folders() == []
    assert closes() == {"2023-12-29": 1.0, "2023-12-30": 2.0}
    # The same runs through a warehouse of their own, in one go.
    run_ingest(spark, landing, Warehouse(spark, f"{scratch}/fresh"), f"{scratch}/fresh-progress", tables=("stock_prices",), chained=False)
    assert Warehouse(spark, f"{scratch}/fresh").committed("stock_prices").count() == 2


def test_streamed_backlog_of_prices_takes_one_load(spark, scratch):
    """Runs that have landed together load as a set, and still by the rules of each run in landing order."""
    from tests.landing_builder import bars, firm, ts, write_landing
    # Run 3 landed first; run 4 holds an unknown ticker, so none of its rows may be stored.
    runs = [(i, ts(f"2024-01-0{day} 00:00:00"), "v1", ["AAA"]) for i, day in ((1, 4), (2, 3), (3, 2), (4, 1))]
    rows = [row for i in (1, 2, 3) for row in bars(i, "AAA", [("2023-12-28", float(i)), (f"2023-11-0{i}", float(i))])]
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA")], runs,
                            rows + bars(4, "AAA", [("2023-12-28", 9.0)]) + bars(4, "NONE", [("2023-12-28", 9.0)]), [])
    found = jobs.stream_stock_prices(spark, landing, f"{scratch}/wh").collect()
    assert sorted((str(r.date), float(r.close)) for r in found) == [
        ("2023-11-01", 1.0), ("2023-11-02", 2.0), ("2023-11-03", 3.0), ("2023-12-28", 3.0)]
    assert Warehouse(spark, f"{scratch}/wh").loads_on_disk("load_log") == [1]


def test_waiting_runs_are_worked_out_once_and_saved_one_by_one(spark, scratch, monkeypatch):
    """A stop within the third run keeps two runs; the restart works out the other two together."""
    from ledgerline.streaming import ingest
    from tests.landing_builder import bars, firm, ts, write_landing
    runs = [(i, ts(f"2024-01-0{i} 00:00:00"), "v1", ["AAA"]) for i in (1, 2, 3, 4)]
    rows = [row for i in (1, 2, 3, 4) for row in bars(i, "AAA", [("2023-12-28", float(i)), (f"2023-11-0{i}", float(i))])]
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA")], runs, rows, [])
    planned, plan_load = [], ingest.load.plan_load
    monkeypatch.setattr(ingest.load, "plan_load", lambda *args, **more: planned.append(1) or plan_load(*args, **more))

    def stop(run, table):
        if (run, table) == (3, "income_statements"):
            raise InterruptedError("stopped within a run")

    wh = Warehouse(spark, f"{scratch}/wh")
    logged = lambda: sorted({r.run_id for r in wh.load_log().collect()})
    with pytest.raises(Exception, match="stopped within a run"):
        ingest.run_ingest(spark, landing, wh, f"{scratch}/progress", on_table_written=stop)
    assert logged() == [1, 2] and len(planned) == 1
    assert wh.committed("stock_prices").count() == 3
    ingest.run_ingest(spark, landing, wh, f"{scratch}/progress")
    assert logged() == [1, 2, 3, 4] and len(planned) == 2
    stored = wh.committed("stock_prices").collect()
    assert sorted((str(r.date), float(r.close)) for r in stored) == [
        ("2023-11-01", 1.0), ("2023-11-02", 2.0), ("2023-11-03", 3.0), ("2023-11-04", 4.0), ("2023-12-28", 1.0)]
    assert len({r.id for r in stored}) == 5
    assert len(wh.loads_on_disk("load_log")) == 4


def test_long_running_ingest(spark, data_dir, scratch):
    from ledgerline.streaming.ingest import run_ingest
    landing = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, f"{scratch}/wh")
    query = run_ingest(spark, landing, wh, f"{scratch}/wh/_stream_checkpoint", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _, expected = duckdb_rows(landing, REFRESH_AUDIT_SQL)
    assert not diff_rows(wh.load_log().collect(), expected)


def test_refresh_loads_what_a_single_table_job_left(spark, data_dir, scratch):
    """Statements load after a prices-only job, and the audit names each run and table once."""
    landing = f"{data_dir}/sf0.001"
    used, fresh = Warehouse(spark, f"{scratch}/used"), Warehouse(spark, f"{scratch}/fresh")
    jobs.load_stock_prices(spark, landing, warehouse_root=f"{scratch}/used").count()
    log = refresh(spark, read_landing(spark, landing), used, marts=False).collect()
    refresh(spark, read_landing(spark, landing), fresh, marts=False)
    assert len({(r.run_id, r.table_name) for r in log}) == len(log)
    for name in LOAD_ORDER:
        assert used.committed(name).count() == fresh.committed(name).count() > 0


def test_rows_of_a_cut_off_load_are_never_read(spark, data_dir, scratch):
    landing = read_landing(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, scratch)
    wh.bootstrap()

    def stop(table):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        wh.apply_load(jobs.load.plan_load(landing), wh.last_load_id() + 1, on_table_written=stop)
    assert wh.table("stock_prices").count() > 0 == wh.committed("stock_prices").count()
    # The register has lost its tickers, so the repeated load fails and stores nothing.
    nothing = type(landing)(firms=landing.firms.limit(0), runs=landing.runs,
                            price_bars=landing.price_bars, statement_cells=landing.statement_cells)
    log = wh.apply_load(jobs.load.plan_load(nothing), wh.last_load_id() + 1).where("table_name = 'stock_prices'").collect()
    assert {(r.status, r.rows_inserted) for r in log if r.rows_offered} == {("failed", 0)}
    assert wh.committed("stock_prices").count() == 0


def test_widening_stops_at_amounts_that_do_not_fit(spark, scratch):
    from ledgerline.plans.warehouse import widen_measures
    rows = spark.createDataFrame([(1, 1e18), (2, 5.0), (2, float("nan"))], "load_id int, revenue double")
    rows.write.partitionBy("load_id").parquet(f"{scratch}/large")
    with pytest.raises(Exception, match="does not fit"):
        widen_measures(spark, f"{scratch}/large", ["revenue"])
    assert spark.read.parquet(f"{scratch}/large").schema["revenue"].dataType.simpleString() == "double"
    rows.where("load_id = 2").write.partitionBy("load_id").parquet(f"{scratch}/fits")
    assert widen_measures(spark, f"{scratch}/fits", ["revenue"])
    assert spark.read.parquet(f"{scratch}/fits/load_id=2").count() == 2


def test_every_declared_table_is_open_to_sql(spark, data_dir, scratch):
    first = jobs.table_bootstrap(spark, f"{data_dir}/sf0.001", warehouse_root=scratch).collect()
    assert spark.sql("SELECT count(*) FROM solar_metrics").first()[0] == 0
    assert len({r.table_name for r in first}) == 6
    assert all((r.filled == 0) == (r.table_name == "solar_metrics") for r in first if r.column_name == "ticker")
    again = jobs.table_bootstrap(spark, f"{data_dir}/sf0.001", warehouse_root=scratch).collect()
    assert sorted(again) == sorted(first)


def test_restart_stores_what_was_worked_out_before_the_stop(spark, scratch, monkeypatch):
    """A restart works nothing out again, unless another load came in between."""
    from ledgerline.streaming import ingest
    from tests.landing_builder import bars, firm, ts, write_landing
    runs = [(i, ts(f"2024-01-0{i} 00:00:00"), "v1", ["AAA"]) for i in (1, 2, 3)]
    rows = [row for i in (1, 2, 3) for row in bars(i, "AAA", [("2023-12-28", float(i)), (f"2023-11-0{i}", float(i))])]
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA")], runs, rows, [])
    worked_out, prepare = [], Warehouse._prepare
    monkeypatch.setattr(Warehouse, "_prepare", lambda self, plan, runs, *more: worked_out.append(runs) or prepare(self, plan, runs, *more))

    def stop(run, table):
        if (run, table) == (2, "stock_prices"):
            raise InterruptedError("stopped within a run")

    def stored(name, between):
        wh = Warehouse(spark, f"{scratch}/{name}")
        with pytest.raises(Exception, match="stopped within a run"):
            ingest.run_ingest(spark, landing, wh, f"{scratch}/{name}-progress", on_table_written=stop)
        between(wh)
        ingest.run_ingest(spark, landing, wh, f"{scratch}/{name}-progress")
        found = wh.committed("stock_prices").collect()
        assert len({r.id for r in found}) == len(found)
        assert sorted({r.run_id for r in wh.load_log().collect()}) == [1, 2, 3]
        return sorted((str(r.date), float(r.close)) for r in found)

    expected = [("2023-11-01", 1.0), ("2023-11-02", 2.0), ("2023-11-03", 3.0), ("2023-12-28", 1.0)]
    assert stored("alone", lambda wh: None) == expected
    assert worked_out == [[1, 2, 3]]
    # Run 2 is loaded by another job, so only the third is left and has to be worked out anew.
    only_two = lambda wh: refresh(spark, landing_of(spark, landing, 2), wh, marts=False)
    assert stored("shared", only_two) == expected
    assert worked_out == [[1, 2, 3], [1, 2, 3], [3]]


def landing_of(spark, path, run_id):
    """A landing folder as it would be with one run only."""
    landing = read_landing(spark, path)
    return type(landing)(landing.firms, *[df.where(f"run_id = {run_id}") for df in (landing.runs, landing.price_bars, landing.statement_cells)])


def test_long_backlog_of_prices_takes_one_load(spark, scratch):
    """However many runs wait, what is stored is worked out and compared with the tables once."""
    from tests.landing_builder import bars, firm, ts, write_landing
    runs = [(i, ts("2024-01-01 00:00:00"), "v1", ["AAA"]) for i in range(1, 1502)]
    rows = bars(1, "AAA", [("2023-12-28", 1.0)]) + bars(1501, "AAA", [("2023-12-28", 2.0), ("2023-12-29", 2.0)])
    landing = write_landing(spark, f"{scratch}/landing", [firm("AAA")], runs, rows, [])
    found = jobs.stream_stock_prices(spark, landing, f"{scratch}/wh").collect()
    assert sorted((str(r.date), float(r.close)) for r in found) == [("2023-12-28", 1.0), ("2023-12-29", 2.0)]
    assert Warehouse(spark, f"{scratch}/wh").loads_on_disk("load_log") == [1]

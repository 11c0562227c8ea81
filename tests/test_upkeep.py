"""Keeping a warehouse current and quick: marts, merged files, retries, and what is removed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.plans import arrange, catalog, jobs, load, marts
from ledgerline.plans.reference_sql import MAINTAINED_PARTS_SQL
from ledgerline.plans.warehouse import Warehouse, refresh
from ledgerline.schemas import LOAD_ORDER, TABLES
from ledgerline.sources.landing import read_landing
from tests.compare import diff_rows, duckdb_rows
from tests.landing_builder import bars, firm, statement, ts, write_landing


def _income(run_id, ticker, *years):
    return statement(run_id, ticker, "income", "annual",
                     [(f"{y}-12-31", {"Total Revenue": str(r), "Net Income": "5"}) for y, r in years])


RUNS = [(i, ts(f"2024-0{i}-01 00:00:00"), "v1", ["AAA", "BBB"]) for i in (1, 2, 3)]
# The second run brings the year before AAA's first one late; the third knows an unregistered company.
PRICES = (bars(1, "AAA", [("2022-12-30", 1.0), ("2023-01-02", 2.0)]) + bars(1, "BBB", [("2023-01-02", 7.0)])
          + bars(2, "AAA", [("2023-01-02", 9.0), ("2023-01-03", 3.0)]) + bars(3, "NEW", [("2023-01-04", 4.0)]))
CELLS = (_income(1, "AAA", (2022, 200)) + _income(1, "BBB", (2022, 50)) + _income(2, "AAA", (2021, 100))
         + statement(2, "BBB", "balance", "annual", [("2022-12-31", {"Total Debt": "10", "Stockholders Equity": "4"})])
         + statement(2, "BBB", "cashflow", "quarterly", [("2022-12-31", {"Free Cash Flow": "3"})]))
FIRMS = [firm("AAA"), firm("BBB")]


def _landing(spark, scratch, runs=3, firms=FIRMS):
    keep = lambda rows: [r for r in rows if r[0] <= runs]
    root = f"{scratch}/landing-{runs}-{len(firms)}"
    if not os.path.exists(root):
        write_landing(spark, root, firms, keep(RUNS), keep(PRICES), keep(CELLS))
    return read_landing(spark, root)


def _marts(wh):
    return {mart: sorted(wh.current_mart(mart).collect()) for mart in marts.MARTS}


def _whole(wh):
    return {mart: sorted(report(wh.committed(table)).collect()) for mart, (table, report) in marts.MARTS.items()}


def test_marts_gain_only_what_loads_changed(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    refresh(spark, _landing(spark, scratch, 1), wh)
    assert _marts(wh) == _whole(wh)
    refresh(spark, _landing(spark, scratch, 2), wh)
    assert _marts(wh) == _whole(wh)
    growth = {(r.ticker, r.period_date.year): r.yoy_growth_pct for r in wh.current_mart("income_overview").collect()}
    assert growth == {("AAA", 2021): None, ("AAA", 2022): 100.0, ("BBB", 2022): None}
    added = spark.read.parquet(f"{scratch}/wh/marts/close_history/version=2")
    assert [(r.ticker, str(r.date)) for r in added.collect()] == [("AAA", "2023-01-03")]
    overview = spark.read.parquet(f"{scratch}/wh/marts/income_overview/version=2")
    assert {r.ticker for r in overview.collect()} == {"AAA"}


def test_versions_do_not_pile_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(marts, "ADDITIONS", 1)
    wh = Warehouse(spark, f"{scratch}/wh")
    refresh(spark, _landing(spark, scratch, 1), wh)
    before = wh.current_mart("close_history")
    refresh(spark, _landing(spark, scratch, 1), wh)
    assert os.listdir(f"{scratch}/wh/marts/close_history") == ["version=1"]  # nothing new, nothing written
    wh.materialize_marts()
    assert before.count() == 3  # opened before the new version
    for _ in range(3):
        wh.materialize_marts()
    assert sorted(os.listdir(f"{scratch}/wh/marts/close_history")) == ["version=4", "version=5"]


def test_failed_runs_are_tried_again_only_with_another_register(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    log = refresh(spark, _landing(spark, scratch), wh, marts=False).collect()
    assert {r.status for r in log if r.run_id == 3} == {"failed", "not_tried"}
    loads = wh.last_load_id()
    again = refresh(spark, _landing(spark, scratch), wh, marts=False).collect()
    assert wh.last_load_id() == loads
    assert not diff_rows(again, [(*r[:3], 0, r[4]) for r in log])
    known = _landing(spark, scratch, firms=[*FIRMS, firm("NEW")])
    retried = refresh(spark, known, wh, marts=False).where("run_id = 3").collect()
    assert {(r.table_name, r.rows_inserted, r.status) for r in retried} == {
        (t, int(t == "stock_prices"), "loaded") for t in LOAD_ORDER}


def test_ingest_names_each_run_and_table_once(spark, scratch):
    _landing(spark, scratch)
    root, landing = f"{scratch}/wh", f"{scratch}/landing-3-2"
    jobs.load_stock_prices(spark, landing, root).count()
    audit = jobs.incremental_ingest(spark, landing, root).collect()
    fresh = jobs.incremental_ingest(spark, landing).collect()
    assert not diff_rows(audit, fresh) and len(fresh) == 12


@pytest.fixture
def arranged(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    refresh(spark, _landing(spark, scratch, 1), wh)
    before = {t: sorted(wh.committed(t).collect()) for t in LOAD_ORDER}
    arrange.arrange(wh)
    return wh, before


def _files(root):
    return sorted(os.path.relpath(os.path.join(d, f), root) for d, _, names in os.walk(root) for f in names if f.startswith("part-"))


def test_merged_tables_keep_every_row(spark, scratch, arranged):
    wh, before = arranged
    assert {t: sorted(wh.committed(t).collect()) for t in LOAD_ORDER} == before
    parts = {(r.table_name, r.part): (r.rows, r.files) for r in arrange.merged_files(wh).collect()}
    assert parts == {("stock_prices", "2022"): (1, 1), ("stock_prices", "2023"): (2, 1), ("income_statements", "annual"): (2, 1)}
    # The second call only removes what the first replaced.
    written = [f for f in _files(wh.root) if f.startswith("arranged")]
    assert arrange.arrange(wh) == []
    assert [f for f in _files(wh.root) if f.startswith("arranged")] == written
    assert not [f for f in _files(wh.root) if f.startswith(("stock_prices/load_id", "load_log/load_id"))]
    assert {t: sorted(wh.committed(t).collect()) for t in LOAD_ORDER} == before


def test_loads_after_merging(spark, scratch, arranged):
    wh, _ = arranged
    refresh(spark, _landing(spark, scratch, 2), wh)
    fresh = Warehouse(spark, f"{scratch}/fresh")
    refresh(spark, _landing(spark, scratch, 2), fresh)
    opened = wh.committed("stock_prices")
    arrange.arrange(wh)
    for table in LOAD_ORDER:
        rows = wh.committed(table)
        assert rows.select("id").distinct().count() == rows.count()
        assert not diff_rows(rows.drop("id", "load_id").collect(), fresh.committed(table).drop("id", "load_id").collect())
    assert opened.count() == 4  # a reader from before the second merge
    assert _marts(wh) == _marts(fresh)
    # Only the year with new rows was written again.
    years = {f.split("/")[3]: f.split("/")[2] for f in _files(wh.root) if f.startswith("arranged/stock_prices")
             if "/".join(f.split("/")[2:4]) in wh.arranged("stock_prices")[0]}
    assert years == {"part=2022": "version=1", "part=2023": "version=2"}


def test_a_load_reads_only_stored_keys_of_its_dates(spark, arranged):
    wh, _ = arranged
    day = F.lit("2023-01-02").cast("date")
    batch = spark.range(1).select(F.lit("AAA").alias("ticker"), day.alias("date"), F.lit(1).alias("volume"))
    found = wh.absent(batch, "stock_prices")
    assert found.count() == 0
    plan = found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "(part" in plan.split("PartitionFilters: ")[1].split("\n")[0] and "2023" in plan
    assert wh.absent(batch.withColumn("date", F.date_add("date", 1)), "stock_prices").count() == 1
    assert wh.absent(batch.limit(0), "stock_prices").count() == 0


def test_remains_of_a_cut_off_load_are_removed(spark, scratch, arranged):
    wh, before = arranged

    def stop(table):
        raise InterruptedError(table)

    with pytest.raises(InterruptedError):
        wh.apply_load(jobs.load.plan_load(_landing(spark, scratch, 2)), wh.last_load_id() + 1, on_table_written=stop)
    assert sorted(wh.committed("stock_prices").collect()) == before["stock_prices"]
    refresh(spark, _landing(spark, scratch, 2), wh)
    arrange.arrange(wh)
    arrange.arrange(wh)
    assert wh.loads_on_disk("stock_prices") == []
    assert wh.committed("stock_prices").count() == 4


def test_scorecard_of_made_up_companies(spark):
    row = lambda values, schema: spark.createDataFrame(values, schema)
    card = reports.scorecard(
        row([("AAA", "2023", 1.0, 2.0), ("AAA", "2024", None, 3.0)], "ticker string, period_date string, revenue double, net_margin_pct double"),
        row([("AAA", "2024", None), ("BBB", "2023", 5.0)], "ticker string, date string, close double"),
        row([], "ticker string, period_date string, debt_to_equity double"),
        row([("CCC", "2022", 1.5)], "ticker string, period_date string, free_cash_flow double"))
    assert sorted(tuple(r) for r in card.collect()) == [
        ("AAA", None, None, "2023", 1.0, 2.0, None, None, None, None), ("BBB", "2023", 5.0, *[None] * 7), ("CCC", *[None] * 7, "2022", 1.5)]


def test_merged_parts_of_landed_data(spark, data_dir):
    landing = f"{data_dir}/sf0.001"
    _, expected = duckdb_rows(landing, MAINTAINED_PARTS_SQL)
    assert not diff_rows(jobs.maintain_warehouse(spark, landing).collect(), expected)


def _same_in_catalog(spark, wh, database):
    for name in LOAD_ORDER:
        stored = wh.committed(name).drop("load_id")
        assert sorted(spark.table(f"{database}.{name}").drop(catalog.FOLDER).collect()) == sorted(stored.collect()), name


def test_catalog_tables_follow_loads_and_merges(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    database = catalog.declare(wh)
    listed = lambda: {t.name: [(c.name, c.dataType) for c in spark.catalog.listColumns(f"{database}.{t.name}")]
                      for t in spark.catalog.listTables(database) if not t.isTemporary}
    declared = listed()
    assert set(declared) == set(TABLES)
    for name, spec in TABLES.items():
        assert declared[name][:len(spec.schema.fields)] == [(f.name, f.dataType.simpleString()) for f in spec.schema.fields]
        assert spark.sql(f"SELECT * FROM {database}.{name}").count() == 0

    for runs in (1, 2, 3):
        refresh(spark, _landing(spark, scratch, runs), wh)
        catalog.publish(wh)
        _same_in_catalog(spark, wh, database)
    assert spark.table(f"{database}.companies").count() == 2
    catalog.declare(wh)
    catalog.publish(wh)
    assert listed() == declared
    _same_in_catalog(spark, wh, database)

    arrange.arrange(wh)
    catalog.publish(wh)
    _same_in_catalog(spark, wh, database)
    assert not [r for r in spark.sql(f"SHOW PARTITIONS {database}.stock_prices").collect() if "load" in r.partition]


def test_catalog_tables_hide_loads_that_were_cut_off(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    catalog.declare(wh)
    refresh(spark, _landing(spark, scratch, 1), wh)

    def stop(table):
        raise RuntimeError(table)

    landing = _landing(spark, scratch, 2)
    with pytest.raises(RuntimeError):
        wh.apply_load(load.plan_load(landing, chained=True), wh.last_load_id() + 1, on_table_written=stop)
    catalog.publish(wh)
    assert wh.table("stock_prices").count() > wh.committed("stock_prices").count()
    _same_in_catalog(spark, wh, catalog.database_of(wh))

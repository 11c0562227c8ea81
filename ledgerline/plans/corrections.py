"""Corrections to a refreshed warehouse: sound rows of failed runs, and restated figures.

A refresh stores whole runs or nothing and never changes a stored row. Both
rules keep loads simple, but leave gaps where a run failed over a few rows, and
figures that the vendor has since restated. The jobs here mend that afterwards
and keep what they set aside:

    quarantine/load_id=N/          landed rows that may not be stored, with their reasons
    replaced_values/version=V/     stored figures that a restatement replaced
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.first_write import first_per_key
from ledgerline.operators.integrity import broken_rows
from ledgerline.operators.statements import conform_lines
from ledgerline.plans import arrange, load
from ledgerline.plans.arrange import REPLACED
from ledgerline.plans.marts import bring_up_to_date, write_whole
from ledgerline.plans.warehouse import Warehouse, refresh, register_of
from ledgerline.schemas import LOAD_ORDER, STOCK_PRICES, TABLE_FEED, measures_of
from ledgerline.sources import folders
from ledgerline.sources.landing import Landing, known_tickers, only_runs

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = ("table_name string, run_id bigint, source_file string, row_pos int, rules array<string>, content string, "
                     "register bigint, load_id bigint")
REPLACED_SCHEMA = ("table_name string, ticker string, period_date date, period_type string, measure string, "
                   "old_value decimal(20,2), new_value decimal(20,2), run_id bigint, version bigint")


# -- failed runs --------------------------------------------------------------------------

@dataclass(frozen=True)
class SalvagePlan:
    """The sound rows of batches that a refresh left out, as ``Warehouse.apply_load`` takes them."""

    landing: Landing
    statuses: DataFrame

    def stored_table(self, table: str) -> DataFrame:
        prices = table == STOCK_PRICES.name
        batch = load.price_batch(self.landing) if prices else load.statement_batch(self.landing)
        wanted = self.statuses.where(F.col("table_name") == table).select("run_id")
        rows = batch.where((F.col("table_name") == table) & ~F.col("bad")).join(wanted, "run_id", "left_semi")
        return load.first_prices(rows) if prices else load.first_lines(rows, TABLE_FEED[table])

    def persisted(self) -> SalvagePlan:
        """The same plan; its statuses are written already and each batch is read once."""
        return self

    def release(self) -> None:
        """Nothing is kept in memory."""


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Landed rows set aside by salvages that finished."""
    if not warehouse.exists(QUARANTINE):
        return warehouse.spark.createDataFrame([], QUARANTINE_SCHEMA)
    done = warehouse.table("load_log").select("load_id").distinct()
    return warehouse.spark.read.schema(QUARANTINE_SCHEMA).parquet(warehouse.path(QUARANTINE)).join(done, "load_id", "left_semi")


def salvage(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Refresh, then load the sound rows of every batch that failed or was not tried, and quarantine the others.

    Rows load in arrival order, and only under keys that nothing is stored for.
    A batch is taken up once, and again only if the company register has come to
    know other tickers. Returns one row per batch that the refresh left out, with
    the rows this call has inserted.
    """
    refresh(warehouse.spark, landing, warehouse, marts=False)
    register = register_of(landing.firms)
    left_out = load.measured(warehouse.last_outcomes().where("status <> 'loaded'")
                             .join(landing.runs.select("run_id"), "run_id", "left_semi")
                             .select("run_id", "table_name", "rows_offered", "status"))
    # A salvage is logged for its batches a second time with the same register.
    entries = warehouse.table("load_log").where(F.col("register") == register).groupBy("run_id", "table_name").count()
    open_ = load.measured(left_out.join(entries.where("count > 1"), ["run_id", "table_name"], "left_anti"))
    load_id = warehouse.last_load_id() + 1
    if not open_.isEmpty():
        batches = only_runs(landing, open_.select("run_id").distinct())
        broken = broken_rows(batches.price_bars, conform_lines(batches.statement_cells), known_tickers(landing.firms))
        aside = broken.join(open_, ["run_id", "table_name"], "left_semi").withColumn("register", F.lit(register).cast("bigint"))
        warehouse._write_partition(aside, QUARANTINE, load_id)
        warehouse.apply_load(SalvagePlan(batches, open_), load_id, register=register)
    bring_up_to_date(warehouse)
    now = warehouse.load_log(load_id).select("run_id", "table_name", "rows_inserted")
    bad = (quarantine(warehouse).where(F.col("register") == register)
           .groupBy("run_id", "table_name").agg(F.count("*").alias("rows_quarantined")))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint").alias(column)
    return (left_out.join(bad, ["run_id", "table_name"], "left").join(now, ["run_id", "table_name"], "left")
            .select("run_id", "table_name", "rows_offered", count("rows_quarantined"), count("rows_inserted")))


# -- restated figures -----------------------------------------------------------------------

def newest_values(lines: DataFrame, feed: str) -> DataFrame:
    """Per stored key and measure the last value that landed, with its run: ``<measure>_new`` structs.

    A run's first line of a period counts. A missing value never replaces one.
    """
    of_run = first_per_key(lines, (*load.STATEMENT_KEY, "landed_at", "run_id"), ("source_file", "period_pos"), measures_of(feed))
    return of_run.groupBy(*load.STATEMENT_KEY).agg(*[
        F.max(F.when(F.col(m).isNotNull(), F.struct("landed_at", "run_id", F.col(m).alias("value")))).alias(f"{m}_new") for m in measures_of(feed)])


def replaced_values(warehouse: Warehouse) -> DataFrame:
    """Every stored figure that a restatement replaced, by finished restatements."""
    if not warehouse.exists(REPLACED):
        return warehouse.spark.createDataFrame([], REPLACED_SCHEMA)
    done = warehouse._read("arrangements", arrange.ARRANGEMENT_SCHEMA).select(F.col("arrangement").alias("version")).distinct()
    return warehouse.spark.read.schema(REPLACED_SCHEMA).parquet(warehouse.path(REPLACED)).join(done, "version", "left_semi")


def _values(rows: DataFrame, table: str) -> DataFrame:
    """One row per stored row and measure: its value, the newest landed one, and the run that one is from."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("old_value"), F.coalesce(f"{m}_new.value", m).alias("new_value"),
                               F.when(F.coalesce(f"{m}_new.value", m).isNotNull(), F.coalesce(f"{m}_new.run_id", "run_id")).alias("run_id"))
                      for m in measures_of(TABLE_FEED[table])])
    return rows.select(F.lit(table).alias("table_name"), *load.STATEMENT_KEY, F.inline(pairs))


def restate(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Refresh, then bring stored statements up to the newest figures that landed.

    The changed parts of the three statement tables are written anew and become
    current together with the list of replaced values; a call that is cut off
    changes nothing. Rows and their ids stay. Returns every stored figure as it is
    now and as it was first stored.
    """
    refresh(warehouse.spark, landing, warehouse, marts=False)
    arrange.arrange(warehouse)
    loaded = load.measured(warehouse.last_outcomes().select("run_id", "table_name", "status"))
    lines = load.measured(load.statement_batch(landing))  # read for each of the three tables
    rows, values = {}, None
    for table, feed in TABLE_FEED.items():
        newest = load.measured(newest_values(load.loaded_rows(lines, loaded, table), feed))
        rows[table] = warehouse.parts(table, finished=True).join(newest, list(load.STATEMENT_KEY), "left")
        part = _values(rows[table], table)
        values = part if values is None else values.unionByName(part)
    values = load.measured(values)  # the tables they are read from change below
    changed = values.where("not old_value <=> new_value")
    if not changed.isEmpty():
        version = arrange.next_version(warehouse)
        folders.write_new(changed, f"{warehouse.path(REPLACED)}/version={version}")
        restated = {table: found.select(*[F.coalesce(f"{c}_new.value", c).alias(c) if c in measures_of(TABLE_FEED[table]) else c
                                          for c in (*warehouse.schema(table).names, "part")]) for table, found in rows.items()}
        arrange.replace(warehouse, restated, version)
    write_whole(warehouse)  # always, as an earlier call may have been cut off before it
    before = replaced_values(warehouse).groupBy("table_name", *load.STATEMENT_KEY, "measure").agg(
        F.min_by(F.struct("old_value"), "version").alias("first"))
    first = F.when(F.col("first").isNull(), F.col("new_value")).otherwise(F.col("first.old_value"))
    return values.join(before, ["table_name", *load.STATEMENT_KEY, "measure"], "left").select(
        "table_name", *load.STATEMENT_KEY, "measure", F.col("new_value").alias("value"), first.alias("first_value"), "run_id")

"""The stored warehouse: declared tables, idempotent loads, a load log and marts.

Layout below ``root`` (a shared folder every executor can reach)::

    companies/                              company register, first record wins
    stock_prices/load_id=N/                 fact tables, one partition per load
    income_statements/ balance_sheets/ cash_flows/ solar_metrics/
    load_log/load_id=N/                     per (run, table): offered, inserted, status
    arranged/<table>/version=V/part=P/      rows of older loads, merged by year or frequency
    arrangements/                           which of these folders are current
    prepared/                               rows of waiting runs, until each run's turn comes; kept over a stop
    marts/<mart>/version=V/                 dashboard datasets, one folder per version
    mart_versions/                          which versions make up each mart

Parquet has no transactions, so loads are made safe to redo instead: every
load writes its new rows into its own ``load_id`` partition and its log entry
last. A load cut off mid-write has no log entry, so readers of
:meth:`Warehouse.committed` never see its rows; redoing it takes a new
``load_id``. A key already stored by a finished load is never written again
(first write wins).

Merged tables and marts follow the same pattern: new folders are written first,
and one small file then makes them current. What they replace stays until the
next change, for readers that opened it before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators.first_write import first_per_key, insert_if_absent, with_new_ids
from ledgerline.plans import load, marts
from ledgerline.plans.marts import bring_up_to_date
from ledgerline.sources import folders
from ledgerline.schemas import (
    BUSINESS_MODEL_MAX, COMPANIES, HEADQUARTERS_MAX, LOAD_ORDER, NAME_MAX, SOLAR_METRICS, TABLES, TICKER_MAX,
)
from ledgerline.session import shared_dir
from ledgerline.sources.landing import Landing, known_tickers, only_runs

LOG_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("table_name", StringType()),
    StructField("rows_offered", LongType()), StructField("rows_inserted", LongType()),
    StructField("status", StringType()), StructField("max_id", LongType()),
    StructField("load_id", LongType()), StructField("register", LongType()),
])
ARRANGEMENT_SCHEMA = StructType([
    StructField("arrangement", LongType()), StructField("table_name", StringType()),
    StructField("folder", StringType()), StructField("last_load", LongType()),
])
# Tables that loads write, and those of them that are merged by part.
LOADED = (*LOAD_ORDER, SOLAR_METRICS.name, "load_log")
ARRANGED = (*LOAD_ORDER, "load_log")
AUDIT_COLUMNS = ("run_id", "table_name", "rows_offered", "rows_inserted", "status")


def part_of(name: str) -> Column:
    """What a table's rows are arranged by: the year of a price, the frequency of a statement."""
    if name == "load_log":
        return F.lit("log")
    return F.col("period_type") if name != "stock_prices" else F.date_format("date", "yyyy")


def _fact_schema(name: str) -> StructType:
    spec = TABLES[name]
    return StructType(list(spec.schema.fields) + [StructField("run_id", LongType()),
                                                  StructField("load_id", LongType())])


@dataclass(frozen=True)
class Prepared:
    """What waiting runs add to the tables, worked out before and not stored yet."""

    folder: str
    runs: list[int]
    first_load: int


class Warehouse:
    """Stored tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations and readers ----------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        if name == COMPANIES.name:
            return COMPANIES.schema
        if name == "load_log":
            return LOG_SCHEMA
        if name == "mart_versions":
            return marts.LOG_SCHEMA
        return _fact_schema(name)

    def exists(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """A table's own folder; columns that older files lack are NULL."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return folders.read(self.spark, schema, self.path(name))

    def arranged(self, name: str) -> tuple[list[str], int]:
        """The folders that hold a table's merged rows, and the last load whose rows are there."""
        log = self._read("arrangements", ARRANGEMENT_SCHEMA).where(F.col("table_name") == name)
        newest = log.groupBy("arrangement").agg(
            F.collect_list("folder").alias("folders"), F.max("last_load").alias("last_load")) \
            .orderBy(F.desc("arrangement")).first() if self.exists("arrangements") else None
        return (newest.folders, newest.last_load) if newest else ([], 0)

    def parts(self, name: str, finished: bool) -> DataFrame:
        """A table that loads write, with the ``part`` each row is arranged by.

        A filter on ``part`` or ``load_id`` is checked against folder names, so
        the files of other parts and loads are not opened. With ``finished``
        the rows of loads without a log entry are left out.
        """
        kept, last = self.arranged(name) if name in ARRANGED else ([], 0)
        schema = self.schema(name)
        recent = self._read(name, schema).where(F.col("load_id") > last)
        if finished:
            done = self.table("load_log").where(F.col("load_id") > last).select("load_id").distinct()
            recent = recent.join(done, "load_id", "left_semi")
        recent = recent.select(*schema.names, part_of(name).alias("part"))
        if not kept:
            return recent
        base = f"{self.path('arranged')}/{name}"
        merged = (self.spark.read.schema(StructType([*schema.fields, StructField("part", StringType())]))
                  .option("basePath", base).parquet(*[f"{base}/{folder}" for folder in kept]))
        return merged.select(*recent.columns).unionAll(recent)

    def table(self, name: str) -> DataFrame:
        """A stored table as written so far (all loads); empty until first written."""
        if name in LOADED:
            return self.parts(name, finished=False).drop("part")
        return self._read(name, self.schema(name))

    def committed(self, name: str) -> DataFrame:
        """Rows of loads that finished: a load without a log entry is ignored."""
        return self.parts(name, finished=True).drop("part") if name in LOADED else self.table(name)

    # -- declaring tables ---------------------------------------------------------

    def bootstrap(self) -> None:
        """Declare every table by creating its folder; a rerun changes nothing.

        Folders are created through the Hadoop file system API, so declaring
        needs no Spark job; readers get the declared schema from
        :meth:`schema` whether or not a load has written rows yet.
        """
        for name in [*TABLES, "load_log", "mart_versions"]:
            folders.make(self.spark, self.path(name))

    # -- load bookkeeping ------------------------------------------------------------

    def loads_on_disk(self, name: str) -> list[int]:
        """Loads that have a folder of their own in a table, finished or cut off."""
        return [int(n.removeprefix("load_id=")) for n in folders.names(self.spark, self.path(name))
                if n.startswith("load_id=")]

    def last_load_id(self) -> int:
        """The largest load id in use; loads that were cut off or are prepared count as well."""
        prepared = [f"prepared/{folder}/load_log" for folder in folders.names(self.spark, self.path("prepared"))]
        return max([self.last_finished_load(), *(i for name in (*LOADED, *prepared) for i in self.loads_on_disk(name))])

    def last_finished_load(self) -> int:
        return self.table("load_log").agg(F.max("load_id")).first()[0] or 0

    def applied_runs(self) -> DataFrame:
        return self.table("load_log").select("run_id").distinct()

    def last_outcomes(self) -> DataFrame:
        """Per run and table of a refresh: rows offered, status and company register of its last load, and all rows it ever inserted."""
        last = F.max_by(F.struct("rows_offered", "status", "register"), "load_id").alias("last")
        return (self.table("load_log").where(F.col("table_name").isin(*LOAD_ORDER))
                .groupBy("run_id", "table_name").agg(last, F.sum("rows_inserted").alias("rows_inserted"))
                .select("run_id", "table_name", "last.*", "rows_inserted"))

    def audit(self) -> DataFrame:
        """One row per applied run and table, however many loads it took."""
        return self.last_outcomes().select(*AUDIT_COLUMNS)

    def finished_runs(self, tables: Iterable[str] = LOAD_ORDER, retry_after: int | None = None) -> DataFrame:
        """Runs whose log names every one of these tables.

        ``retry_after`` is the present company register: runs that failed with
        another one do not count, because their tickers may be known by now.
        Nothing else about a landed run ever changes.
        """
        tables = list(tables)
        outcomes = self.last_outcomes().where(F.col("table_name").isin(tables))
        if retry_after is not None:
            outcomes = outcomes.where((F.col("status") == "loaded") | F.col("register").eqNullSafe(F.lit(retry_after)))
        return outcomes.groupBy("run_id").count().where(F.col("count") == len(tables)).select("run_id")

    def _id_bases(self, before_load: int) -> dict[str, int]:
        """First free id of every table that holds rows, from the largest ids earlier loads logged.

        Reads only the small load log, not the tables themselves.
        """
        rows = (self.table("load_log").where((F.col("load_id") < before_load) & F.col("max_id").isNotNull())
                .groupBy("table_name").agg(F.max("max_id").alias("m")).collect())
        return {r.table_name: int(r.m) + 1 for r in rows}

    def _write_partition(self, df: DataFrame, name: str, load_id: int) -> None:
        (df.withColumn("load_id", F.lit(load_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.path(name)))
        folders.written_here(f"{self.path(name)}/load_id={load_id}")

    def absent(self, batch: DataFrame, name: str) -> DataFrame:
        """Rows of ``batch`` whose key no finished load has stored.

        Only stored keys between the batch's first and last date are read: of
        merged prices the files of those years, of others the row groups whose
        statistics overlap. The batch is read twice, so it should be kept.
        """
        key = TABLES[name].key
        day = F.col(key[1])
        first, last = batch.agg(F.min(day), F.max(day)).first()
        if first is None:
            return batch
        stored = self.parts(name, finished=True).where(day.between(F.lit(first), F.lit(last)))
        if name == "stock_prices":
            stored = stored.where(F.col("part").between(f"{first.year:04}", f"{last.year:04}"))
        return insert_if_absent(batch, stored, key)

    # -- loading ------------------------------------------------------------------------

    def apply_load(self, plan: load.LoadPlan, load_id: int,
                   tables: Iterable[str] = LOAD_ORDER,
                   on_table_written: Callable[[str], None] | None = None,
                   register: int | None = None) -> DataFrame:
        """Append the new rows of ``plan`` as load ``load_id`` and log it.

        For every table: rows of the plan whose key no finished load has
        stored are numbered above the largest stored id and written to
        partition ``load_id``, which must be new. The log
        entry, written last, marks the load as done. ``register`` identifies
        the company register that decided which tickers are known. Returns the
        log rows of this load.
        """
        plan = plan.persisted()
        tables = list(tables)
        bases = self._id_bases(load_id)
        inserted = None
        for name in tables:
            with self._new_rows(plan, name, bases) as rows:
                self._write_partition(with_new_ids(rows, bases.get(name, 1)), name, load_id)
            if on_table_written is not None:
                on_table_written(name)
            counts = _inserted(self.table(name).where(F.col("load_id") == load_id), name)
            inserted = counts if inserted is None else inserted.unionByName(counts)
        self._write_partition(_log_entries(plan.statuses, tables, inserted, register), "load_log", load_id)
        plan.release()
        return self.load_log(load_id)

    @contextmanager
    def _new_rows(self, plan: load.LoadPlan, name: str, stored: Container[str]) -> Iterator[DataFrame]:
        """The plan's rows of a table whose key no finished load has stored; ``stored`` names the tables that hold rows."""
        columns = [f.name for f in TABLES[name].schema.fields if f.name != "id"]
        rows = plan.stored_table(name)
        if name in stored:
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                yield self.absent(rows, name).select(*columns, "run_id")
            finally:
                rows.unpersist()
        else:
            yield rows.select(*columns, "run_id")

    def apply_each(self, plan: load.LoadPlan, runs: list[int], first_load: int,
                   tables: Iterable[str] = LOAD_ORDER,
                   on_table_written: Callable[[int, str], None] | None = None,
                   register: int | None = None, chained: bool = True, prepared: Prepared | None = None) -> None:
        """Apply the runs of ``plan``, given in arrival order, one after another, each as a load of its own.

        What each run adds is worked out for all of them at once and written
        beside the tables. Then every run in turn gets its rows into the tables
        and its log entry last. These are moves of folders, so progress is saved
        after each run without a Spark job for it. A stop keeps the runs done so
        far, and what the others add: if :meth:`prepared` still finds that for
        the same runs, ``plan`` need not be worked out again.
        """
        spark = self.spark
        tables = list(tables)
        if prepared is None or prepared.runs != runs:
            prepared = self._prepare(plan, runs, first_load, tables, register, chained)
        for load_id, run in enumerate(runs, prepared.first_load):
            for name in tables:
                folders.move(spark, f"{prepared.folder}/{name}/load_id={load_id}", f"{self.path(name)}/load_id={load_id}")
                if on_table_written is not None:
                    on_table_written(run, name)
            folders.move(spark, f"{prepared.folder}/load_log/load_id={load_id}", f"{self.path('load_log')}/load_id={load_id}")
        folders.remove_unneeded(spark, [prepared.folder])

    def prepared(self, tables: Iterable[str] = LOAD_ORDER, register: int | None = None, chained: bool = True) -> Prepared | None:
        """The runs that a stopped :meth:`apply_each` had worked out but not stored, if they can be stored as they are.

        That takes the same tables, rules and company register, and no other
        load since. A run that was cut off between two tables goes on with the next.
        """
        tables = list(tables)
        for name in folders.names(self.spark, self.path("prepared")):
            folder = f"{self.path('prepared')}/{name}"
            if not name.startswith(_rules(chained)) or not folders.exists(self.spark, f"{folder}/load_log/_SUCCESS") \
                    or not folders.names(self.spark, f"{folder}/load_log"):
                continue
            inserted = F.map_from_entries(F.collect_list(F.struct("table_name", "rows_inserted"))).alias("inserted")
            waiting = (folders.read(self.spark, LOG_SCHEMA, f"{folder}/load_log").groupBy("load_id", "run_id", "register").agg(inserted)
                       .orderBy("load_id").collect())
            first = waiting[0]
            place = lambda table: (f"{folder}/{table}/load_id={first.load_id}", f"{self.path(table)}/load_id={first.load_id}")
            if (first.load_id > self.last_finished_load()
                    and [r.load_id for r in waiting] == list(range(first.load_id, first.load_id + len(waiting)))
                    and all(r.register == register and set(r.inserted) == set(tables) for r in waiting)
                    and all(any(folders.exists(self.spark, p) for p in place(t)) for t, rows in first.inserted.items() if rows)):
                return Prepared(folder, [r.run_id for r in waiting], first.load_id)
        return None

    def _prepare(self, plan: load.LoadPlan, runs: list[int], first_load: int, tables: list[str],
                 register: int | None, chained: bool) -> Prepared:
        """Work out what each run adds to the tables and the log; the log entries are written last."""
        spark = self.spark
        # What an earlier stop left does not fit any more.
        folders.remove_unneeded(spark, [f"{self.path('prepared')}/{name}" for name in folders.names(spark, self.path("prepared"))])
        prepared = f"{self.path('prepared')}/{_rules(chained)}{first_load}-{uuid.uuid4().hex[:12]}"
        loads = F.broadcast(spark.createDataFrame([(run, first_load + i) for i, run in enumerate(runs)], "run_id bigint, load_id bigint"))

        def prepare(rows: DataFrame, name: str, base: int | None = None) -> None:
            # A run's rows come together in few files; Spark divides a run that is large.
            together = rows.join(loads, "run_id").hint("rebalance", "load_id")
            together = together if base is None else with_new_ids(together, base)
            together.write.partitionBy("load_id").parquet(f"{prepared}/{name}")

        folders.make(spark, prepared)
        folders.written_here(prepared)
        plan = plan.persisted()
        try:
            bases = self._id_bases(first_load)
            inserted = None
            for name in tables:
                with self._new_rows(plan, name, bases) as rows:
                    prepare(rows, name, bases.get(name, 1))
                counts = _inserted(folders.read(spark, self.schema(name), f"{prepared}/{name}"), name)
                inserted = counts if inserted is None else inserted.unionByName(counts)
            prepare(_log_entries(plan.statuses, tables, inserted, register), "load_log")
        except BaseException:
            folders.remove_unneeded(spark, [prepared])
            raise
        finally:
            plan.release()
        return Prepared(prepared, runs, first_load)

    def load_log(self, load_id: int | None = None) -> DataFrame:
        log = self.table("load_log")
        if load_id is not None:
            log = log.where(F.col("load_id") == load_id)
        return log.select(*AUDIT_COLUMNS)

    # -- companies -------------------------------------------------------------------------

    def seed_companies(self, firms: DataFrame) -> DataFrame:
        """Load the register: one row per ticker, earliest record (then smallest name) wins.

        Every register row is checked first; if any breaks a rule nothing is
        written and the result is empty. Tickers already stored keep their
        row. Returns the stored companies.
        """
        broken = ((F.length("ticker") > TICKER_MAX) | F.col("name").isNull()
                  | (F.length("name") > NAME_MAX) | (F.length("headquarters") > HEADQUARTERS_MAX)
                  | (F.length("business_model") > BUSINESS_MODEL_MAX) | F.col("ticker").isNull())
        if firms.where(broken).limit(1).count() > 0:
            return self.spark.createDataFrame([], COMPANIES.schema)
        first = first_per_key(firms, ["ticker"], ["recorded_at", "name"],
                              ["headquarters", "founded", "business_model"])
        new = insert_if_absent(first, self.table(COMPANIES.name), ["ticker"])
        (new.select("ticker", "name", "headquarters", "founded", "business_model",
                    F.localtimestamp().alias("created_at"))
         .write.mode("append").parquet(self.path(COMPANIES.name)))
        return self.table(COMPANIES.name)

    # -- marts ------------------------------------------------------------------------------

    def current_mart(self, mart: str) -> DataFrame:
        """The newest complete version of a mart."""
        return marts.current(self, mart)

    def materialize_marts(self) -> DataFrame:
        """Compute the four dashboard datasets from the stored tables and write them; returns (mart, row_count)."""
        return marts.write_whole(self)

    # -- SQL -----------------------------------------------------------------------------------

    def register_views(self) -> None:
        """Expose the committed tables as temporary views named like the tables."""
        self.table(COMPANIES.name).createOrReplaceTempView(COMPANIES.name)
        for name in TABLES:
            if name != COMPANIES.name:
                self.committed(name).drop("load_id").createOrReplaceTempView(name)

    def sql(self, text: str) -> DataFrame:
        """Run caller-supplied Spark SQL over the stored tables."""
        self.register_views()
        return self.spark.sql(text)


def _rules(chained: bool) -> str:
    """How the names of prepared folders begin: whether a failed table stopped a run's later ones."""
    return "chained-" if chained else "single-"


def _inserted(rows: DataFrame, name: str) -> DataFrame:
    """Per run the rows that a table got from it, and the largest of their ids."""
    return rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_inserted"), F.max("id").alias("max_id")).withColumn("table_name", F.lit(name))


def _log_entries(statuses: DataFrame, tables: list[str], inserted: DataFrame, register: int | None) -> DataFrame:
    """What the load log says of every run and table."""
    return (statuses.where(F.col("table_name").isin(tables))
            .join(inserted, ["run_id", "table_name"], "left")
            .select("run_id", "table_name", "rows_offered",
                    F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
                    "status", F.col("max_id").cast("long"), F.lit(register).cast("long").alias("register")))


def register_of(firms: DataFrame) -> int:
    """A number that changes when the register knows other tickers."""
    return known_tickers(firms).agg(F.bit_xor(F.xxhash64("ticker"))).first()[0] or 0


def refresh(spark: SparkSession, landing: Landing, warehouse: Warehouse,
            marts: bool = True) -> DataFrame:
    """Full refresh: seed companies, declare tables, load whatever is missing.

    Runs with a table that no job has tried yet are loaded as one load in
    arrival order, with the per-run rules (validation before writing, first
    write wins, a failed table stops the run's later tables). Runs that failed
    are tried again when the register has come to know other tickers. Landed
    runs never change: all others keep their logged statuses and insert
    nothing, and a refresh without such runs writes nothing. Returns one row per
    (run, table) of every landed run for this refresh.
    """
    shared_dir(spark)
    warehouse.bootstrap()
    warehouse.seed_companies(landing.firms)
    load_id = warehouse.last_load_id() + 1
    register = register_of(landing.firms)
    logged = warehouse.finished_runs(retry_after=register)
    # The pending run ids are checkpointed so the load never re-reads the log it appends to.
    pending = landing.runs.select("run_id").join(logged, "run_id", "left_anti").checkpoint()
    if pending.limit(1).count() > 0:
        warehouse.apply_load(load.plan_load(only_runs(landing, pending), chained=True), load_id, register=register)
    if marts:
        bring_up_to_date(warehouse)
    now = warehouse.load_log(load_id).select("run_id", "table_name", F.col("rows_inserted").alias("now"))
    return (warehouse.last_outcomes().join(landing.runs.select("run_id"), "run_id", "left_semi")
            .join(now, ["run_id", "table_name"], "left")
            .withColumn("rows_inserted", F.coalesce("now", F.lit(0)).cast("long")).select(*AUDIT_COLUMNS))


def _partition_columns(fs, folder) -> list[str]:
    """Names of the columns that a table's folders are split by, outermost first."""
    for entry in fs.listStatus(folder):
        name = entry.getPath().getName()
        if entry.isDirectory() and "=" in name:
            return [name.split("=")[0], *_partition_columns(fs, entry.getPath())]
    return []


def _widened(column: str, target) -> Column:
    """The exact amount; NaN and infinities become NULL, an amount that does not fit is an error."""
    value = F.col(column)
    exact = value.try_cast(target)
    finite = F.abs(value.cast("double")) < float("inf")
    lost = F.concat(F.lit(f"{column} does not fit {target.simpleString()}: "), value.cast("string"))
    return F.when(exact.isNull() & finite, F.raise_error(lost).cast(target)).otherwise(exact)


def widen_measures(spark: SparkSession, table_path: str, columns: Iterable[str],
                   target=None) -> bool:
    """Convert measure columns of a Parquet table to exact decimals, keeping every row.

    Parquet files cannot change a column's type in place, so the table is
    rewritten: the converted copy is written next to the table, then the
    folders are swapped with two renames (the previous folder is kept beside
    it as ``<path>.before-widen-<id>``). A double becomes ``decimal(20,2)``
    from its shortest decimal form, rounded half away from zero; NULL stays
    NULL. An amount too large for the target stops the change and leaves the
    table as it was. Folders stay split by the same columns. Returns False,
    and writes nothing, when the types already match.
    """
    from ledgerline.schemas import MONEY
    target = target or MONEY
    columns = list(columns)
    df = spark.read.parquet(table_path)
    if all(df.schema[c].dataType == target for c in columns):
        return False
    token = uuid.uuid4().hex[:12]
    staged = f"{table_path.rstrip('/')}.widening-{token}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    current = jvm.org.apache.hadoop.fs.Path(table_path.rstrip("/"))
    fs = current.getFileSystem(conf)
    df.withColumns({c: _widened(c, target) for c in columns}).write.partitionBy(
        *_partition_columns(fs, current)).parquet(staged)
    kept = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}.before-widen-{token}")
    if not fs.rename(current, kept) or not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), current):
        raise OSError(f"could not swap {staged} into {table_path}")
    return True

"""Incremental ingest: apply landed runs as they arrive, exactly once, in landing order.

A collector run is complete when its row in the run register lands; its
price bars and statement cells are written before that and never change.
All three tables are streams. The register's stream sets the pace: for each of
its micro-batches the streams of the fact tables first take in what has landed
(see :mod:`ledgerline.streaming.arrivals`), so every row of a registered run is
held by then. The batch's runs are then applied to the warehouse in arrival
order (landed_at, then run_id), from their own held rows.

Exactly once: each applied run is one warehouse load whose log entry is
written last. The load log is the saved progress. When a micro-batch is
replayed after a stop, runs already in the log are skipped and a run cut off
mid-write goes on where it stopped, or is redone under a new load id if other
loads came in between; its partial rows stay unread until then. Each
stream's own checkpoint records which files were consumed.

No watermark is used: the stored tables are the deduplication state, and a
late run holding old, unseen days must still insert them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from ledgerline.plans import load
from ledgerline.plans.marts import bring_up_to_date
from ledgerline.plans.warehouse import Warehouse, register_of
from ledgerline.session import shared_dir
from ledgerline.schemas import LOAD_ORDER
from ledgerline.sources.landing import REGISTER_GLOB, Landing, only_runs, read_table
from ledgerline.streaming.arrivals import Arrivals

RUNS_AT_ONCE = 1000  # waiting runs worked out together at first

RUN_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("landed_at", TimestampType()),
    StructField("collector_version", StringType()),
    StructField("tickers", ArrayType(StringType())),
])


def _only_runs(landing: Landing, runs: DataFrame, run_ids: list[int]) -> Landing:
    """The landing rows of some runs; the run rows come from the stream itself."""
    keep = F.col("run_id").isin(run_ids)
    return Landing(firms=landing.firms, runs=runs.where(keep),
                   price_bars=landing.price_bars.where(keep),
                   statement_cells=landing.statement_cells.where(keep))


def apply_runs(warehouse: Warehouse, landing: Landing, arrived: DataFrame,
               tables: Iterable[str] = LOAD_ORDER, chained: bool = True,
               runs_per_load: int | None = 1,
               on_table_written: Callable[[int, str], None] | None = None) -> int:
    """Apply the runs listed in ``arrived`` in arrival order; returns how many were applied.

    Runs with a log entry for each of the tables are dropped with an anti join on the
    executors. The pending run ids are checkpointed (the log is appended to
    while they are read) and reach the driver one partition at a time in
    arrival order, so no micro-batch passes whole through the driver; the
    rows of each run stay distributed. Waiting runs are worked out in groups.
    Each run of a group is still stored and logged on its own, in turn, so
    progress is saved after every run. ``runs_per_load`` > 1 makes one load of
    that many runs instead, which gives the same tables in fewer files but
    saves progress per group; None makes one load of all waiting runs, whose
    ids then stay on the executors. Runs that were worked out before a stop are
    stored first, as they are. Every next group is twice as large, so a long
    backlog takes few groups, each of which has to read the keys stored before it.
    """
    tables = tuple(tables)
    logged = warehouse.finished_runs(tables)
    pending = (arrived.select("run_id", "landed_at").distinct()
               .join(logged, "run_id", "left_anti")
               .orderBy("landed_at", "run_id")
               .checkpoint())
    load_id = warehouse.last_load_id()
    register = register_of(landing.firms)
    if runs_per_load is None:
        waiting = pending.count()
        if waiting:
            hook = None if on_table_written is None else (lambda table: on_table_written(None, table))
            landed = only_runs(Landing(landing.firms, pending, landing.price_bars, landing.statement_cells), F.broadcast(pending))
            warehouse.apply_load(load.plan_load(landed, chained=chained, tables=tables), load_id + 1, tables=tables,
                                 on_table_written=hook, register=register)
        return waiting
    size = runs_per_load if runs_per_load > 1 else RUNS_AT_ONCE
    prepared = warehouse.prepared(tables, register, chained) if runs_per_load <= 1 else None
    if prepared is not None:
        size = len(prepared.runs)
    applied = 0

    def apply(group: list[int]) -> None:
        nonlocal load_id, applied
        plan = load.plan_load(_only_runs(landing, pending, group), chained=chained, tables=tables)
        applied += len(group)
        if runs_per_load <= 1:
            warehouse.apply_each(plan, group, load_id + 1, tables=tables, on_table_written=on_table_written, register=register,
                                 chained=chained, prepared=prepared)
            load_id += len(group)
            return
        load_id += 1
        hook = None
        if on_table_written is not None:
            hook = (lambda table, g=group: on_table_written(g[-1], table))
        warehouse.apply_load(plan, load_id, tables=tables, on_table_written=hook, register=register)

    group: list[int] = []
    for row in pending.toLocalIterator():
        group.append(row.run_id)
        if len(group) == size:
            apply(group)
            group, size = [], max(size * 2, RUNS_AT_ONCE if runs_per_load <= 1 else 0)
    if group:
        apply(group)
    return applied


def run_ingest(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
               register_glob: str = REGISTER_GLOB, tables: Iterable[str] = LOAD_ORDER,
               chained: bool = True, runs_per_trigger: int = 1000, runs_per_load: int | None = 1,
               every: str | None = None,
               on_table_written: Callable[[int | None, str], None] | None = None):
    """Consume landed runs not yet applied.

    By default the stream takes everything available and stops
    (``availableNow``); call it again when new runs land. With ``every``
    (for example ``"10 minutes"``) it keeps running, polling for new register
    files at that interval, and the started query is returned. An ingest of all
    tables also adds new companies and brings the marts up to date with every batch.
    ``register_glob`` selects the run register files or folders below
    ``landing_dir``; ``checkpoint`` holds the stream's progress. Consumed
    files are not read twice and applied runs are skipped.
    """
    shared_dir(spark)
    warehouse.bootstrap()
    tables = tuple(tables)
    everything = tables == LOAD_ORDER
    # A glob in the path matches register files and register folders alike,
    # and is listed again on every trigger, so later deliveries are found.
    register = (spark.readStream.schema(RUN_SCHEMA)
                .option("maxFilesPerTrigger", runs_per_trigger)
                .parquet(f"{landing_dir.rstrip('/')}/{register_glob}"))

    facts = ["price_bars"] * ("stock_prices" in tables or chained) + ["statement_cells"] * (set(tables) != {"stock_prices"})
    arrivals = Arrivals(spark, landing_dir, f"{checkpoint.rstrip('/')}-arrivals")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        for table in facts:
            arrivals.take_in(table)
        landing = Landing(read_table(spark, landing_dir, "firms"), batch, arrivals.rows("price_bars"), arrivals.rows("statement_cells"))
        if everything:
            warehouse.seed_companies(landing.firms)
        apply_runs(warehouse, landing, batch, tables=tables, chained=chained,
                   runs_per_load=runs_per_load, on_table_written=on_table_written)
        if everything:
            bring_up_to_date(warehouse)
        for table in facts:
            arrivals.release(table, warehouse.finished_runs(tables))

    writer = register.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None

"""Set-based loading of landed runs into the stored tables.

The stored tables are defined by sequential rules: runs load one by one in
arrival order (landed_at, then run_id); a table's batch with any broken rule
writes nothing; within ``refresh`` a failed table stops that run's later
tables; a key once stored never changes. Validation depends only on a run's
own batch, so all of this is computed at once:

1. one pass over each landing table flags breaking rows and counts them per
   (run, table) - an aggregation with a map-side partial step;
2. a window over the four tables of each run turns counts into statuses;
3. one ``first_per_key`` aggregation over the rows of loaded runs gives the
   stored rows and, grouped by origin run, the inserted counts.

The statuses are written before step 3, so that their size is known to the join.
Nothing is collected to the driver and no step loops over runs or tickers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import leading_date
from ledgerline.functions.numeric import price_amount
from ledgerline.operators.first_write import first_per_key
from ledgerline.operators.integrity import (
    any_rule, flag_known, line_rule_flags, price_rule_flags, table_of_feed,
)
from ledgerline.operators.prices import PRICE_COLUMNS
from ledgerline.operators.statements import conform_lines
from ledgerline.schemas import ALL_MEASURES, LOAD_ORDER, STOCK_PRICES, TABLE_FEED, measures_of
from ledgerline.session import new_work_dir
from ledgerline.sources.landing import Landing, known_tickers, run_order

STATEMENT_KEY = ("ticker", "period_date", "period_type")
PRICE_KEY = ("ticker", "date")


def price_batch(landing: Landing, known: DataFrame | None = None) -> DataFrame:
    """Normalised price rows of every run with ``bad`` (breaks a rule) and ``landed_at``."""
    known = known if known is not None else known_tickers(landing.firms)
    bars = landing.price_bars
    rows = bars.select(
        "run_id", "source_file", "row_pos", "ticker",
        leading_date(F.col("bar_time")).alias("date"),
        *[price_amount(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
        F.col("close").alias("landed_close"),
        any_rule(price_rule_flags(bars)).alias("rule_broken"),
    )
    return (_flag_bad(rows, known)
            .withColumn("table_name", F.lit(STOCK_PRICES.name))
            .join(run_order(landing.runs), "run_id"))


def statement_batch(landing: Landing, known: DataFrame | None = None) -> DataFrame:
    """Conformed statement lines of every run with ``bad``, ``table_name`` and ``landed_at``."""
    known = known if known is not None else known_tickers(landing.firms)
    lines = conform_lines(landing.statement_cells)
    rows = lines.select("*", any_rule(line_rule_flags()).alias("rule_broken"),
                        table_of_feed(F.col("feed")).alias("table_name"))
    return _flag_bad(rows, known).join(run_order(landing.runs), "run_id")


def _flag_bad(rows: DataFrame, known: DataFrame) -> DataFrame:
    flagged = flag_known(rows, known)
    unknown = F.col("ticker").isNotNull() & ~F.col("known_ticker")
    return flagged.withColumn("bad", F.col("rule_broken") | unknown).drop("rule_broken",
                                                                          "known_ticker")


def batch_summary(*batches: DataFrame) -> DataFrame:
    """Per (run, table): rows offered and rows breaking a rule."""
    out = None
    for batch in batches:
        part = (batch.where(F.col("table_name").isNotNull())
                .groupBy("run_id", "table_name")
                .agg(F.count(F.lit(1)).alias("rows_offered"),
                     F.sum(F.col("bad").cast("long")).alias("violations")))
        out = part if out is None else out.unionByName(part)
    return out


def run_statuses(runs: DataFrame, summary: DataFrame, chained: bool = True) -> DataFrame:
    """Status of every (run, table): loaded, failed or not_tried.

    With ``chained`` a failed table stops the run's later tables, as in a
    full refresh; without it each table is decided by its own batch, as when
    one table is loaded alone. A run without rows for a table loads nothing
    and counts as loaded.
    """
    order = F.create_map(*[x for i, t in enumerate(LOAD_ORDER) for x in (F.lit(t), F.lit(i))])
    pairs = (runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in LOAD_ORDER]))
                         .alias("table_name"))
             .join(summary, ["run_id", "table_name"], "left")
             .select("run_id", "table_name",
                     F.coalesce("rows_offered", F.lit(0)).cast("bigint").alias("rows_offered"),
                     F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
             .withColumn("step", order[F.col("table_name")]))
    failed = F.col("violations") > 0
    if not chained:
        return pairs.withColumn("status", F.when(failed, "failed").otherwise("loaded")).drop("step")
    first_failure = F.min(F.when(failed, F.col("step"))).over(Window.partitionBy("run_id"))
    return (pairs.withColumn("first_failure", first_failure)
            .withColumn("status",
                        F.when(F.col("first_failure").isNull()
                               | (F.col("step") < F.col("first_failure")), "loaded")
                        .when(F.col("step") == F.col("first_failure"), "failed")
                        .otherwise("not_tried"))
            .drop("step", "first_failure"))


def measured(statuses: DataFrame) -> DataFrame:
    """The statuses written to the shared folder and read back.

    They are a few rows per run, which Spark can only know once they are
    written. It then joins them to the fact rows without shuffling those by run.
    """
    path = new_work_dir(statuses.sparkSession, "statuses")
    statuses.write.parquet(path)
    return statuses.sparkSession.read.schema(statuses.schema).parquet(path)


def loaded_rows(batch: DataFrame, statuses: DataFrame, table: str) -> DataFrame:
    """Rows of ``table``'s batches from runs whose status for it is loaded."""
    ok = statuses.where((F.col("table_name") == table) & (F.col("status") == "loaded")).select("run_id")
    return batch.where(F.col("table_name") == table).join(ok, "run_id", "left_semi")


def first_prices(rows: DataFrame) -> DataFrame:
    """Stored price rows: the first arrival per (ticker, date), with origin run."""
    return first_per_key(rows, PRICE_KEY, ("landed_at", "run_id", "source_file", "row_pos"),
                         STOCK_PRICES.measures)


LINE_ORDER = ("landed_at", "run_id", "source_file", "period_pos")


def first_lines(rows: DataFrame, feed: str) -> DataFrame:
    """Stored statement rows of a feed: first arrival per (ticker, period_date, period_type)."""
    return first_per_key(rows, STATEMENT_KEY, LINE_ORDER, measures_of(feed))


@dataclass(frozen=True)
class LoadPlan:
    """Lazy frames describing one load of a set of runs.

    ``prices`` and ``lines`` are the validated batches, ``statuses`` has
    run_id, table_name, rows_offered, violations and status. Stored rows
    (first write wins, origin ``run_id`` kept, no ``id``) come from
    :meth:`stored_table`.
    """

    prices: DataFrame | None
    lines: DataFrame | None
    statuses: DataFrame

    def stored_table(self, table: str) -> DataFrame:
        """First-write-wins rows of one table from this plan's batches.

        Statement tables carry all twelve measures through the aggregation
        and keep their own at the end, so the three tables read one identical
        line aggregation and Spark can reuse its shuffle across them.
        """
        if table == STOCK_PRICES.name:
            return first_prices(loaded_rows(self.prices, self.statuses, table))
        rows = loaded_rows(self.lines, self.statuses, table)
        shared = first_per_key(rows, STATEMENT_KEY, LINE_ORDER, ALL_MEASURES)
        return shared.select(*STATEMENT_KEY, *LINE_ORDER, *measures_of(TABLE_FEED[table]))

    @property
    def stored(self) -> dict[str, DataFrame]:
        return {table: self.stored_table(table) for table in LOAD_ORDER}

    def persisted(self) -> "LoadPlan":
        """The same plan with conformed lines kept for reuse and statuses written.

        A load that writes four tables reads both several times; persisting
        the lines (memory, spilling to disk) aggregates the statement cells once.
        A lost executor only costs recomputing its blocks from lineage.
        Call :meth:`release` when the load is written.
        """
        lines = self.lines.persist(StorageLevel.MEMORY_AND_DISK) if self.lines is not None else None
        return LoadPlan(prices=self.prices, lines=lines, statuses=measured(self.statuses))

    def with_measured_statuses(self) -> "LoadPlan":
        """The same plan with statuses written, for reports over several tables."""
        return LoadPlan(prices=self.prices, lines=self.lines, statuses=measured(self.statuses))

    def release(self) -> None:
        if self.lines is not None:
            self.lines.unpersist()

    def audit(self) -> DataFrame:
        """Per (run, table): rows offered and inserted, and status."""
        inserted = None
        for table in LOAD_ORDER:
            counts = (self.stored_table(table).groupBy("run_id")
                      .agg(F.count(F.lit(1)).alias("rows_inserted"))
                      .withColumn("table_name", F.lit(table)))
            inserted = counts if inserted is None else inserted.unionByName(counts)
        return (self.statuses.join(inserted, ["run_id", "table_name"], "left")
                .select("run_id", "table_name", "rows_offered",
                        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
                        "status"))


def plan_load(landing: Landing, chained: bool = True,
              tables: tuple[str, ...] = LOAD_ORDER) -> LoadPlan:
    """Batches and statuses for loading every landed run in arrival order.

    Only the batches that decide the statuses of ``tables`` are planned: with
    ``chained`` every table up to the last requested one in load order,
    otherwise just the requested tables. Loading prices alone never
    aggregates statement cells.
    """
    if chained:
        last = max(LOAD_ORDER.index(t) for t in tables)
        needed = set(LOAD_ORDER[:last + 1])
    else:
        needed = set(tables)
    known = known_tickers(landing.firms)
    prices = price_batch(landing, known) if STOCK_PRICES.name in needed else None
    lines = statement_batch(landing, known) if needed - {STOCK_PRICES.name} else None
    summary = batch_summary(*[b for b in (prices, lines) if b is not None])
    statuses = run_statuses(landing.runs, summary, chained=chained)
    return LoadPlan(prices=prices, lines=lines, statuses=statuses)


def stored_table(landing: Landing, table: str, chained: bool = True) -> DataFrame:
    """One stored table as its load would leave it (origin ``run_id`` kept).

    Only the batch of that table is planned, so a report over one table
    scans only the landing table it needs. With ``chained`` a run's table is
    stored only when every earlier table of the run loaded, as in a refresh.
    """
    known = known_tickers(landing.firms)
    if table == STOCK_PRICES.name:
        # Prices load first in a run, so no other table decides their status.
        prices = price_batch(landing, known)
        statuses = measured(run_statuses(landing.runs, batch_summary(prices), chained=chained))
        return first_prices(loaded_rows(prices, statuses, table))
    lines = statement_batch(landing, known)
    if chained:
        summary = batch_summary(price_batch(landing, known), lines)
    else:
        summary = batch_summary(lines)
    statuses = measured(run_statuses(landing.runs, summary, chained=chained))
    return first_lines(loaded_rows(lines, statuses, table), TABLE_FEED[table])


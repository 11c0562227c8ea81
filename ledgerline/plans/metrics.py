"""Planning the load of operating metrics: whole runs or nothing, first write wins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.first_write import first_per_key
from ledgerline.operators.metrics import conform_metrics
from ledgerline.plans.load import loaded_rows, measured
from ledgerline.schemas import SOLAR_METRICS
from ledgerline.sources.landing import known_tickers, run_order

MEASURES = ("installed_mw", "customers", "recurring_revenue")


@dataclass(frozen=True)
class MetricsPlan:
    """Conformed metric rows and the status of each run, as ``Warehouse.apply_load`` takes them."""

    rows: DataFrame
    statuses: DataFrame

    def stored_table(self, table: str) -> DataFrame:
        return first_per_key(loaded_rows(self.rows, self.statuses, table), SOLAR_METRICS.key,
                             ("landed_at", "run_id", "source_file", "row_pos"), MEASURES)

    def persisted(self) -> "MetricsPlan":
        """The same plan with the statuses written; the rows are read again where needed."""
        return MetricsPlan(self.rows, measured(self.statuses))

    def release(self) -> None:
        """Nothing is kept in memory."""


def plan_metrics(metric_lines: DataFrame, firms: DataFrame, runs: DataFrame) -> MetricsPlan:
    """One broken row fails its run's whole batch; a run without metrics counts as loaded."""
    table = F.lit(SOLAR_METRICS.name).alias("table_name")
    rows = conform_metrics(metric_lines, known_tickers(firms)).select("*", table).join(run_order(runs), "run_id")
    offered = rows.groupBy("run_id").agg(F.count("*").alias("rows_offered"), F.max("bad").alias("bad"))
    statuses = runs.select("run_id", table).join(offered, "run_id", "left").select(
        "run_id", "table_name", F.coalesce("rows_offered", F.lit(0)).cast("bigint").alias("rows_offered"),
        F.when(F.col("bad"), "failed").otherwise("loaded").alias("status"))
    return MetricsPlan(rows, statuses)

"""Dashboard datasets, written once for all readers and kept current by adding what changed.

A mart consists of a version that holds it whole and later ones that add the
rows of new loads. A row of ``income_overview`` can change later, when the
year before it arrives late; there the newest version of a row counts. All four
marts become current together, by one small file that names their versions.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators import reports
from ledgerline.sources import folders

if TYPE_CHECKING:
    from ledgerline.plans.warehouse import Warehouse

# ``whole`` is the version that holds the mart whole; ``last_load`` the last load it covers.
LOG_SCHEMA = StructType([
    StructField("mart", StringType()), StructField("version", LongType()), StructField("row_count", LongType()),
    StructField("whole", LongType()), StructField("last_load", LongType()),
])
# Each mart with its table and report.
MARTS = {
    "income_overview": ("income_statements", reports.income_overview),
    "close_history": ("stock_prices", reports.close_history),
    "debt_levels": ("balance_sheets", reports.debt_levels),
    "cash_flow_overview": ("cash_flows", reports.cash_flow_overview),
}
# Marts in which a later load can change rows, with the key of a row.
CHANGING = {"income_overview": ("ticker", "period_date")}
ADDITIONS = 20  # versions that add to a mart before it is written whole again


def _folder(warehouse: Warehouse, mart: str, version: int) -> str:
    return f"{warehouse.path('marts')}/{mart}/version={version}"


def _versions(warehouse: Warehouse, mart: str) -> list:
    """Log entries of the mart's current versions, the whole one first."""
    log = warehouse.table("mart_versions").where(F.col("mart") == mart)
    entries = sorted(log.collect(), key=lambda r: r.version)
    return [r for r in entries if r.version >= (entries[-1].whole or entries[-1].version)]


def current(warehouse: Warehouse, mart: str) -> DataFrame:
    """The newest complete state of a mart."""
    versions = _versions(warehouse, mart)
    if not versions:
        raise LookupError(f"mart {mart} has not been materialised")
    read = lambda r: warehouse.spark.read.parquet(_folder(warehouse, mart, r.version))
    if mart not in CHANGING or len(versions) == 1:
        return warehouse.spark.read.parquet(*[_folder(warehouse, mart, r.version) for r in versions])
    rows = None
    for entry in versions:
        part = read(entry).withColumn("version", F.lit(entry.version))
        rows = part if rows is None else rows.unionByName(part)
    key = CHANGING[mart]
    others = [c for c in rows.columns if c not in (*key, "version")]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "version").alias("row"))
    return newest.select(*key, "row.*")


def _publish(warehouse: Warehouse, datasets: dict[str, DataFrame], whole: dict[str, int], last_load: int) -> DataFrame:
    """Write the datasets as the next version and make all of them current at once; returns (mart, row_count)."""
    spark = warehouse.spark
    last = warehouse.table("mart_versions").agg(F.max("version")).first()[0] or 0
    on_disk = [int(n.split("=")[1]) for mart in MARTS for n in folders.names(spark, f"{warehouse.path('marts')}/{mart}")]
    version = max([last, *on_disk]) + 1  # a version that was cut off is not written again
    entries = []
    for mart, rows in datasets.items():
        folders.write_new(rows, _folder(warehouse, mart, version))
        written = spark.read.parquet(_folder(warehouse, mart, version)).count()
        entries.append((mart, version, written, whole.get(mart, version), last_load))
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.path("mart_versions"))
    return warehouse.table("mart_versions").where(F.col("version") == version).select("mart", "row_count")


def _remove_replaced(warehouse: Warehouse) -> None:
    """Remove versions older than the state before the current one, which somebody may still read."""
    whole = F.coalesce("whole", "version")
    states = warehouse.table("mart_versions").groupBy("mart").agg(F.sort_array(F.collect_set(whole), asc=False).alias("whole"))
    for mart, first in states.where(F.size("whole") > 1).select("mart", F.get("whole", F.lit(1))).collect():
        names = folders.names(warehouse.spark, f"{warehouse.path('marts')}/{mart}")
        old = [int(n.split("=")[1]) for n in names if int(n.split("=")[1]) < first]
        folders.remove_unneeded(warehouse.spark, [_folder(warehouse, mart, v) for v in old])


def write_whole(warehouse: Warehouse) -> DataFrame:
    """Compute all marts from the stored tables and write them as a new version."""
    last_load = warehouse.last_finished_load()
    datasets = {mart: report(warehouse.committed(table).where(F.col("load_id") <= last_load)) for mart, (table, report) in MARTS.items()}
    counts = _publish(warehouse, datasets, {}, last_load)
    _remove_replaced(warehouse)
    return counts


def _additions(warehouse: Warehouse, mart: str, after: int, last_load: int) -> DataFrame:
    """Rows of a mart that loads after ``after``, up to ``last_load``, have added or changed."""
    table, report = MARTS[mart]
    stored = warehouse.committed(table).where(F.col("load_id") <= last_load)
    new = stored.where(F.col("load_id") > after)
    if mart not in CHANGING:
        return report(new)
    changed = reports.filter_annual(new).select("ticker").distinct()
    return report(reports.filter_annual(stored).join(changed, "ticker", "left_semi"))


def bring_up_to_date(warehouse: Warehouse) -> None:
    """Add to every mart what loads have stored since it was written.

    Only rows of new loads are read, and of companies with new annual income
    their other annual rows. Without a new load nothing is written. After
    ``ADDITIONS`` such steps the marts are written whole again.
    """
    versions = {mart: _versions(warehouse, mart) for mart in MARTS}
    last_load = warehouse.last_finished_load()
    if not all(versions.values()) or any(v[-1].last_load is None or len(v) > ADDITIONS for v in versions.values()):
        write_whole(warehouse)
        return
    after = min(v[-1].last_load for v in versions.values())
    if after < last_load:
        _publish(warehouse, {mart: _additions(warehouse, mart, after, last_load) for mart in MARTS},
                 {mart: v[0].version for mart, v in versions.items()}, last_load)

"""Merging the small files of many loads, by year for prices and by frequency for statements.

Only parts that received rows since the last time are written again. The new
folders become current together, by one small file that lists them, so a reader
sees every table wholly as before or wholly as after. Folders that are no longer
current stay until the next call, for readers that opened them before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import ARRANGED, ARRANGEMENT_SCHEMA, Warehouse, part_of
from ledgerline.schemas import LOAD_ORDER, TABLES
from ledgerline.sources import folders


REPLACED = "replaced_values"  # stored figures that a version has replaced, by version


def replaced(warehouse: Warehouse, name: str) -> list[str]:
    """Folders of a table that hold nothing a reader needs who opens it now.

    These are parts that were written again since, folders of loads whose rows
    are merged, and what cut-off loads before them left.
    """
    kept, last = warehouse.arranged(name)
    base = f"{warehouse.path('arranged')}/{name}"
    parts = [f"{version}/{part}" for version in folders.names(warehouse.spark, base) for part in folders.names(warehouse.spark, f"{base}/{version}")]
    return [f"{base}/{part}" for part in parts if part not in kept] + \
        [f"{warehouse.path(name)}/load_id={i}" for i in warehouse.loads_on_disk(name) if i <= last]


def next_version(warehouse: Warehouse) -> int:
    """A version that no folder uses yet; those that were cut off count as well."""
    on_disk = [int(n.split("=")[1]) for name in ARRANGED for n in folders.names(warehouse.spark, f"{warehouse.path('arranged')}/{name}")]
    restated = [int(n.split("=")[1]) for n in folders.names(warehouse.spark, warehouse.path(REPLACED))]
    return max([*on_disk, *restated], default=0) + 1


def _publish(warehouse: Warehouse, current: dict[str, list[str]], last_load: int, version: int) -> None:
    """Make these folders the merged tables, all at once."""
    entries = [(version, name, folder, last_load) for name, kept in current.items() for folder in kept or [None]]
    warehouse.spark.createDataFrame(entries, ARRANGEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.path("arrangements"))


def replace(warehouse: Warehouse, tables: dict[str, DataFrame], version: int) -> None:
    """Put other rows in place of whole merged tables; no load may have finished since they were merged.

    The rows have the table's columns and ``part``.
    """
    last_load = warehouse.arranged("load_log")[1]
    current = {name: warehouse.arranged(name)[0] for name in ARRANGED}
    for name, rows in tables.items():
        if current[name]:
            current[name] = _written(warehouse, name, rows, version)
    _publish(warehouse, current, last_load, version)


def _written(warehouse: Warehouse, name: str, rows: DataFrame, version: int) -> list[str]:
    """Write parts of a table as a new version; returns their folders."""
    order = TABLES[name].key if name in TABLES else ("run_id", "table_name")
    target = f"{warehouse.path('arranged')}/{name}/version={version}"
    # Rebalancing cuts large parts into files of the advised size and puts small ones into one file each.
    folders.write_new(rows.hint("rebalance", "part").sortWithinPartitions("part", *order), target, "part")
    new = folders.names(warehouse.spark, target)
    for part in new:
        folders.written_here(f"{target}/{part}")
    return [f"version={version}/{part}" for part in new]


def _merge(warehouse: Warehouse, name: str, last_load: int, version: int) -> list[str]:
    """Write the parts with new rows as a new version; returns all folders that are then current."""
    kept, before = warehouse.arranged(name)
    rows = warehouse.parts(name, finished=True).where(F.col("load_id") <= last_load)
    changed = [r.part for r in rows.where(F.col("load_id") > before).select("part").distinct().collect()]
    if not changed:
        return kept
    new = _written(warehouse, name, rows.where(F.col("part").isin(changed)), version)
    parts = {f.split("/")[1] for f in new}
    return [f for f in kept if f.split("/")[1] not in parts] + new


def arrange(warehouse: Warehouse) -> list[str]:
    """Merge what loads have added since the last call, and remove what that call replaced.

    Without a load in between nothing is written. A call that is cut off leaves
    the tables as they were. Returns folders that no reader needs but that an
    earlier process wrote; they are left for the operator to remove.
    """
    spark = warehouse.spark
    others = folders.remove_unneeded(spark, [path for name in ARRANGED for path in replaced(warehouse, name)])
    last_load = warehouse.last_finished_load()
    if last_load > warehouse.arranged("load_log")[1]:
        version = next_version(warehouse)
        _publish(warehouse, {name: _merge(warehouse, name, last_load, version) for name in ARRANGED}, last_load, version)
    return others


def merged_files(warehouse: Warehouse) -> DataFrame:
    """Per merged table and part its rows and the data files that hold them."""
    found = None
    for name in LOAD_ORDER:
        kept, _ = warehouse.arranged(name)
        if kept:
            base = f"{warehouse.path('arranged')}/{name}"
            rows = warehouse.spark.read.schema(warehouse.schema(name)).parquet(*[f"{base}/{folder}" for folder in kept])
            counts = rows.select(part_of(name).alias("part"), F.col("_metadata.file_path").alias("file")).groupBy("part").agg(
                F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
            counts = counts.select(F.lit(name).alias("table_name"), "part", "rows", "files")
            found = counts if found is None else found.unionAll(counts)
    return found if found is not None else warehouse.spark.createDataFrame([], "table_name string, part string, rows bigint, files bigint")

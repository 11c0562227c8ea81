"""The stored tables in Spark's catalog, open to SQL from every session that shares it.

Each fact table is an external table with one partition per stored folder: a
merged part, or a load that finished. A load that was cut off is never listed,
so SQL does not see its rows. The catalog holds names and places only; the
files stay where loads wrote them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import ARRANGED, Warehouse
from ledgerline.schemas import COMPANIES, TABLES

FOLDER = "stored_in"  # the partition column: which folder a row was read from


def database_of(warehouse: Warehouse) -> str:
    """The default database: one for each warehouse folder, so that several can share a catalog."""
    return f"ledgerline_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare(warehouse: Warehouse, database: str | None = None) -> str:
    """Create the six tables where they do not exist yet; returns their database.

    Tables without rows can be queried as well. A rerun changes nothing.
    """
    spark, database = warehouse.spark, database or database_of(warehouse)
    warehouse.bootstrap()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quoted(warehouse.path('catalog'))}")
    for name, spec in TABLES.items():
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields]
        split = ""
        if name != COMPANIES.name:
            columns += ["run_id bigint", f"{FOLDER} string"]
            split = f"PARTITIONED BY ({FOLDER})"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({', '.join(columns)}) USING parquet {split} "
                  f"LOCATION {_quoted(warehouse.path(name))}")
    return database


def stored_folders(warehouse: Warehouse, name: str) -> dict[str, str]:
    """The folders that make up a fact table now: merged parts, and finished loads since."""
    kept, last = warehouse.arranged(name) if name in ARRANGED else ([], 0)
    log = warehouse.table("load_log").where(F.col("load_id") > last)
    finished = {r.load_id for r in log.select("load_id").distinct().collect()}
    merged = {"-".join(level.split("=")[1] for level in folder.split("/")): f"{warehouse.path('arranged')}/{name}/{folder}" for folder in kept}
    loads = {f"load-{i}": f"{warehouse.path(name)}/load_id={i}" for i in warehouse.loads_on_disk(name) if i in finished}
    return merged | loads


def publish(warehouse: Warehouse, database: str | None = None) -> None:
    """Bring the declared tables up to what is stored; call it after loads and merges.

    New loads appear all at once. After a merge, the parts take the place of
    the loads in two steps, so no query should start in between; those that
    run already keep the files they have opened.
    """
    spark, database = warehouse.spark, database or database_of(warehouse)
    for name in TABLES:
        table = f"{database}.{name}"
        if name != COMPANIES.name:
            current = stored_folders(warehouse, name)
            listed = {r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
            gone = [f"PARTITION ({FOLDER} = {_quoted(x)})" for x in sorted(listed - current.keys())]
            new = [f"PARTITION ({FOLDER} = {_quoted(x)}) LOCATION {_quoted(current[x])}" for x in sorted(current.keys() - listed)]
            if gone:
                spark.sql(f"ALTER TABLE {table} DROP {', '.join(gone)}")
            if new:
                spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
        spark.catalog.refreshTable(table)


def declared_columns(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Per declared column its table, position from 1, type in the catalog, and how many stored rows fill it."""
    database, out = database or database_of(warehouse), None
    for name, spec in TABLES.items():
        rows = warehouse.spark.table(f"{database}.{name}")
        columns = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f.name).alias("filled"))
                   for i, f in enumerate(rows.schema.fields[:len(spec.schema.fields)], 1)]
        part = rows.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        out = part if out is None else out.unionAll(part)
    return out

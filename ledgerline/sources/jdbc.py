"""Relational databases over JDBC: batched appends and partitioned reads.

Spark's JDBC source and sink do the work: each task opens its own
connection, inserts go in batches of ``batch_size`` rows, and reads are
split into ``num_partitions`` range queries on a numeric or date column so
no single reader pulls the whole table. The JDBC driver of the target
database must be on the classpath; connection settings are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append ``df`` to a relational table in batches of ``batch_size`` rows.

    ``num_partitions`` caps the number of concurrent connections (Spark
    coalesces the frame to it); appends only, so a stored row is never
    changed. Deduplicate against the table first (first write wins).
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode("append"))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_query(spark: SparkSession, url: str, query_or_table: str, partition_column: str,
               lower_bound, upper_bound, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a parenthesised query, split over ``num_partitions`` readers.

    Rows outside the bounds are still read (by the first and last readers);
    the bounds only decide the split points.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", query_or_table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def create_table_ddl(name: str) -> str:
    """Column list of a stored table for ``createTableColumnTypes`` or DDL."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in TABLES[name].schema.fields)

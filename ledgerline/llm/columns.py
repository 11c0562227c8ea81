"""Column expressions and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir, shuffles_removed

SPACES = " \t\n\x0b\f\r"
_BLOCK = 512


def words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; none for null."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once.

    A lambda of an array function computes outer expressions again for each
    element; a value bound this way it only reads.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_total(numbers: Column) -> Column:
    """Inclusive running sums of an array<bigint>.

    Works in blocks, so that an array of many thousand entries is not copied
    once for every entry.
    """
    return bound(numbers, _running_total)


def _running_total(numbers: Column) -> Column:
    zero = F.array(F.lit(0).cast("bigint"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    carry = lambda sums: F.array(F.element_at(F.element_at(sums, -1), -1))
    sums = F.aggregate(blocks, F.array(zero), lambda done, block: F.concat(done, F.array(F.aggregate(
        block, carry(done), lambda part, n: F.concat(part, F.array(F.element_at(part, -1) + n))))))
    inner = F.flatten(F.transform(sums, lambda part: F.slice(part, 2, _BLOCK)))
    return F.when(F.size(numbers) > 0, inner).otherwise(F.array().cast("array<bigint>"))


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the real
    size of the table, which then decides whether a join may broadcast it.
    """
    path = new_work_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled_by(df: DataFrame, label: str, column: str) -> DataFrame:
    """Like ``settled``, but in buckets of a column, so that joins on it need no shuffle of this table.

    Rows should already be partitioned by the column; each bucket is then one file.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
    table = spark.table(name)
    # Only the name goes: the files belong to the folder, and the table read here knows its buckets.
    spark.sql(f"DROP TABLE {name}")
    return table

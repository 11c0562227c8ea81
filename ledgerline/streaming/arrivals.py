"""Landed fact rows as streams, held by run until their run is complete.

Each stream takes in the files that landed since it last ran and puts their
rows into one folder per run below its own saved progress. A batch that is
repeated after a stop writes its folders anew, so every row is held once. When
a run is complete, only its own folders are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import folders
from ledgerline.sources.landing import FACT_SCHEMAS

FILES_PER_BATCH = 1000


class Arrivals:
    """Rows of the fact tables that have landed and are not applied yet."""

    def __init__(self, spark: SparkSession, landing_dir: str, root: str):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        self.root = root

    def _held(self, table: str) -> str:
        return f"{self.root}/{table}/held"

    def take_in(self, table: str) -> None:
        """Hold all rows of a landed table that no earlier call has taken in."""
        stream = (self.spark.readStream.schema(FACT_SCHEMAS[table]).option("maxFilesPerTrigger", FILES_PER_BATCH)
                  .parquet(f"{self.landing_dir}/{table}*.parquet"))

        def hold(batch: DataFrame, batch_id: int) -> None:
            path = f"{self._held(table)}/batch={batch_id}"
            batch.write.mode("overwrite").partitionBy("run_id").parquet(path)
            folders.written_here(path)
            for run in folders.names(self.spark, path):
                folders.written_here(f"{path}/{run}")

        query = (stream.writeStream.foreachBatch(hold).trigger(availableNow=True)
                 .option("checkpointLocation", f"{self.root}/{table}/progress").start())
        query.awaitTermination()

    def rows(self, table: str) -> DataFrame:
        """Held rows; a filter on ``run_id`` reads only that run's folders."""
        folders.make(self.spark, self._held(table))
        return folders.read(self.spark, FACT_SCHEMAS[table], self._held(table)).select(*FACT_SCHEMAS[table].names)

    def release(self, table: str, applied: DataFrame) -> None:
        """Remove the held rows of applied runs, given by ``run_id``."""
        held = self._held(table)
        runs = [(int(run.removeprefix("run_id=")), f"{held}/{batch}/{run}") for batch in folders.names(self.spark, held)
                for run in folders.names(self.spark, f"{held}/{batch}") if run.removeprefix("run_id=").isdigit()]
        if runs:
            done = self.spark.createDataFrame(runs, "run_id bigint, folder string").join(applied, "run_id", "left_semi")
            unneeded = {r.folder for r in done.collect()}
            # A batch whose runs are all applied goes as a whole: one removal instead of one per run.
            for batch in folders.names(self.spark, held):
                of_batch = {f"{held}/{batch}/{run}" for run in folders.names(self.spark, f"{held}/{batch}")}
                if of_batch and of_batch <= unneeded and not folders.remove_unneeded(self.spark, [f"{held}/{batch}"]):
                    unneeded -= of_batch
            folders.remove_unneeded(self.spark, sorted(unneeded))

"""Stored tables that grow step by step, for jobs that may stop half-way and run again.

Every step writes its rows in a folder of its own below each table, then a marker. Only steps
with a marker are read. A step that failed has none, so the next attempt has the same number and
overwrites what was left. One job at a time may write to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StepTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, path: str):
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def last(self) -> int:
        """Number of the last finished step, or -1."""
        files, folder = self._path("_finished")
        return max((int(f.getPath().getName()) for f in files.listStatus(folder)), default=-1) if files.exists(folder) else -1

    def write(self, table: str, step: int, rows: DataFrame) -> DataFrame:
        """Store the rows that a step adds to a table; returns them as stored."""
        path = f"{self.root}/{table}/step={step}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, step: int) -> None:
        files, marker = self._path(f"_finished/{step}")
        files.create(marker, True).close()

    def read(self, table: str, schema: str | T.StructType, first: int = 0) -> DataFrame:
        """Rows of all finished steps from ``first`` on."""
        last, (files, folder) = self.last(), self._path(table)
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if last < 0 or not files.exists(folder):
            return self.spark.createDataFrame([], fields)
        rows = self.spark.read.schema(T.StructType([*fields.fields, T.StructField("step", T.IntegerType())])).parquet(folder.toString())
        return rows.filter(F.col("step").between(first, last)).drop("step")


class RunningSums:
    """Sums by key to which every step adds.

    A step stores its own changes only; every ``MERGE``-th stores all sums so far. So a reading covers
    fewer than ``MERGE`` steps, however many there were.
    """

    MERGE = 16

    def __init__(self, store: StepTables, table: str, key: str, **sums: str):
        self.store, self.table, self.key, self.sums = store, table, key, sums
        self.schema = ", ".join([f"{key} long"] + [f"{name} {kind}" for name, kind in sums.items()])

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in self.sums.items()])

    def read(self) -> DataFrame:
        """One row for each key that any finished step has named; a sum of nothing but nulls is null."""
        last = self.store.last()
        return self._summed(self.store.read(self.table, self.schema, last - last % self.MERGE))

    def add(self, step: int, changes: DataFrame) -> None:
        """Store what a step adds; ``changes`` may have several rows for a key."""
        changes = self._summed(changes)
        if step and step % self.MERGE == 0:
            changes = self._summed(self.read().unionByName(changes))
        self.store.write(self.table, step, changes)

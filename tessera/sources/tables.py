"""Table access: named Parquet tables in a folder, and snapshot writes.

A store is a folder of Parquet tables. Jobs never modify a table in place:
a change is written as a new snapshot folder and read back, which also cuts
the lineage of long operator chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table ``{data_dir}/{name}.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add rows to a table folder, keeping duplicates; returns the whole table."""
    return write_snapshot(df, path, mode="append")


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str], sets: dict) -> DataFrame:
    """Change columns of matching rows.

    ``changes`` must hold at most one row per key. ``sets`` maps a target column to
    a Column over the joined row (target columns as ``t.<name>``, change columns as
    ``c.<name>``). Unmatched rows keep their values; the row set is unchanged.
    """
    marked = changes.withColumn("__matched", F.lit(True))
    joined = target.alias("t").join(marked.alias("c"), on=[F.col(f"t.{k}") == F.col(f"c.{k}") for k in key],
                                    how="left")
    out = []
    for name in target.columns:
        if name in sets:
            out.append(F.when(F.col("c.__matched"), sets[name]).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return joined.select(*out)


def delete_where(target: DataFrame, predicate) -> DataFrame:
    """Remove rows where ``predicate`` is true; an unknown test keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))

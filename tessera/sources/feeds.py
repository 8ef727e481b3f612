"""CSV feeds: exports that change no value, and lenient reading by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Stands for a cell without anything, not even quotes, while a file is read. No text holds it.
_NOTHING = "\x00nothing\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV files: null as nothing between commas, an empty text as two quotes."""
    df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write.options(**_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, casts: dict[str, str], sep: str = ",") -> DataFrame:
    """Read headered CSV with every column as text, then ``try_cast`` the named columns.

    Texts keep their blanks, quotes and line breaks; a cell without anything is null, one with two quotes
    an empty text. ``casts`` maps a column to a Spark SQL type; text that does not parse becomes
    null instead of failing the job. Integral targets go through a decimal so that '8.7' reads as 8.
    As texts may hold line breaks, a file is read by one task: large feeds come as several files.
    """
    header = spark.read.option("header", True).option("sep", sep).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = spark.read.schema(schema).options(**_FORMAT, sep=sep, multiLine=True, nullValue=_NOTHING, emptyValue="").csv(path)
    cols = []
    for c in header:
        target, text = casts.get(c), F.col(f"`{c}`")
        if target is None:
            cols.append(text)
        elif target in ("int", "bigint", "smallint"):
            cols.append(F.trim(text).try_cast("decimal(38,12)").try_cast(target).alias(c))
        else:
            cols.append(F.trim(text).try_cast(target).alias(c))
    return raw.select(*cols)

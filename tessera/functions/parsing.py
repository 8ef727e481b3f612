"""Lenient parsing of text fields from raw feeds: unreadable text becomes null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = "decimal(38,12)"


def parse_decimal_text(col: Column) -> Column:
    """Trimmed text read as an exact decimal number, else null."""
    text = F.trim(col)
    return F.when(text != F.lit(""), text.try_cast(_NUMBER))


def parse_double_text(col: Column) -> Column:
    """Trimmed text read as a decimal number, returned as a double; else null."""
    return parse_decimal_text(col).cast("double")


def parse_truncated_int(col: Column) -> Column:
    """Trimmed text read as a number and truncated toward zero ('8.7' -> 8), else null."""
    return parse_decimal_text(col).try_cast("int")


def unreadable(col: Column, parsed: Column) -> Column:
    """True when the text holds something other than blanks but could not be read."""
    return col.isNotNull() & (F.trim(col) != F.lit("")) & parsed.isNull()

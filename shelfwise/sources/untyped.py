"""Tables without a declared schema: column types found from all their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import read_csv

#: Types in the order in which they are tried; the last one fits everything.
TYPES = ("boolean", "bigint", "double", "date", "string")
_BIT = {name: 1 << k for k, name in enumerate(TYPES)}

# Whole numbers are taken as such only if they keep their text: codes like 007 stay strings.
_WHOLE = r"^(?:0|-?[1-9]\d*)$"
_FRACTION = r"^(?:-?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?|-?Infinity|NaN)$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"


def read_untyped_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A headed CSV file with every column as text, under the rules of :func:`read_csv`."""
    names = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8").csv(path).columns
    return read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in names]), multiline)


def _fitting(value: Column, dates: bool) -> Column:
    """The types that a value fits, one bit each; null for null, which fits any."""
    number = F.when(value.rlike(_WHOLE), F.when(value.try_cast("bigint").isNotNull(), _BIT["bigint"] | _BIT["double"]).otherwise(0))
    number = number.when(value.rlike(_FRACTION) & ~value.rlike(r"^-?0\d"), _BIT["double"])
    day = value.rlike(_DAY) & value.try_cast("date").isNotNull() if dates else F.lit(False)
    return F.when(value.isNotNull(), F.when(value.isin("true", "false"), _BIT["boolean"]).when(day, _BIT["date"])
                  .otherwise(F.coalesce(number, F.lit(0))).bitwiseOR(F.lit(_BIT["string"])))


def find_types(texts: DataFrame, dates: bool = True) -> dict[str, str]:
    """For each text column the first type of :data:`TYPES` that fits all its values; a column of nulls is a string.

    Every task keeps the set of types that are still possible per column, and the sets are intersected:
    one pass, one row per task, and the last row counts as much as the first. ``dates=False`` leaves dates as text.
    """
    places = [F.bit_and(_fitting(F.col(f"`{c}`"), dates)).alias(str(k)) for k, c in enumerate(texts.columns)]
    possible = texts.agg(*places).first()
    return {c: next(t for t in TYPES if (possible[k] or _BIT["string"]) & _BIT[t]) for k, c in enumerate(texts.columns)}


def with_types(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """``texts`` with each column cast to its type."""
    return texts.select(*(F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()))


def type_report(spark: SparkSession, types: dict[str, dict[str, str]]) -> DataFrame:
    """(table_name, column_name, position, type) from the types of several tables."""
    rows: Sequence[tuple] = [(table, c, k, t) for table, columns in types.items() for k, (c, t) in enumerate(columns.items(), start=1)]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, position INT, type STRING")

"""Read the raw retail tables from a folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import RAW_SCHEMAS, TABLE_NAMES


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Read headed, comma separated UTF-8 text with a declared schema.

    Fields are quoted with double quotes and inner quotes are doubled; an empty
    field is null and surrounding spaces are kept. Any value that does not parse as its declared type fails
    the read (FAILFAST), and header names must match the schema. Files stay
    splittable unless ``multiline`` is set for fields that hold line breaks.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("encoding", "UTF-8")
            .option("dateFormat", "yyyy-MM-dd")
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table, read with its declared schema (Parquet or CSV)."""
    schema = RAW_SCHEMAS[name]
    path = table_path(source_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported source format: {fmt}")


def read_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """The raw tables by name, lazily."""
    return {name: read_table(spark, source_dir, name, fmt) for name in names}

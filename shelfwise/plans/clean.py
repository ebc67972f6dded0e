"""Cleaning stage: fill oil price gaps, then keep distinct rows of every table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.profile import null_counts, union_all
from shelfwise.operators.timeseries import ARRIVAL_COL, fill_linear_by_position, with_arrival_order
from shelfwise.sources.schemas import TABLE_NAMES
from shelfwise.session import run_together
from shelfwise.sources.tables import read_tables

#: Rows of one date are filled in blocks of at most 2**ARRIVAL_BLOCK_BITS rows.
ARRIVAL_BLOCK_BITS = 16


def fill_oil_prices(oil: DataFrame) -> DataFrame:
    """The oil table with its price gaps filled; repeated rows kept, no dates added.

    Rows are ordered by date, ties in arrival order. A missing price between
    two known ones is interpolated by row position; trailing gaps take the
    last known price and leading gaps the first one. Nothing runs before the
    prices are used: the series is cut by date, and within a date by blocks of arrival.
    """
    tagged = with_arrival_order(oil)
    stretch = F.struct("date", F.shiftright(ARRIVAL_COL, ARRIVAL_BLOCK_BITS).alias("block"))
    return fill_linear_by_position(tagged, "dcoilwtico", ["date", ARRIVAL_COL], stretch).drop(ARRIVAL_COL)


def oil_price_filled(oil: DataFrame) -> DataFrame:
    """Distinct (date, dcoilwtico) rows of the filled oil table."""
    return fill_oil_prices(oil).distinct()


def impute(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with oil prices filled, before de-duplication."""
    out = dict(raw)
    out["oil_prices"] = fill_oil_prices(raw["oil_prices"])
    return out


# Columns that identify a store: rows equal there are exact copies, so one row per
# store number equals the distinct rows. Knowing that key lets the optimizer drop the
# store join from plans that use no store column, as it can no longer add rows.
COPY_KEYS = {"stores": ("store_nbr",)}


def distinct_rows(name: str, df: DataFrame) -> DataFrame:
    """Distinct rows of a raw table (nulls equal), keyed on its copy key where it has one.

    Other tables use a plain distinct: a hash aggregate on all columns, combined
    map-side, beats grouping on an id with first() of a string column, which
    must fall back to a sort-based aggregate.
    """
    key = COPY_KEYS.get(name)
    return df.dropDuplicates(list(key)) if key else df.distinct()


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Impute oil prices, then reduce each table to its distinct rows (nulls equal).

    Sales are brought together by store and day first. Copies meet there too, and the join with
    the ticket counts finds the rows in place, so the largest table is shuffled once, not twice.
    """
    tables = impute(raw)
    if "store_sales" in tables:
        tables["store_sales"] = tables["store_sales"].repartition("store_nbr", "date")
    return {name: distinct_rows(name, df) for name, df in tables.items()}


def null_audit(imputed: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every column after imputation, one row per (table, column)."""
    return union_all([null_counts(imputed[name], name) for name in imputed])


def cleaning_report(raw: dict[str, DataFrame], imputed: dict[str, DataFrame],
                    cleaned: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows_before, rows_after, rows_removed, nulls_imputed.

    nulls_imputed is, for oil, the null prices before filling minus those
    after it, both counted before de-duplication; 0 elsewhere.
    """
    parts = []
    for name in raw:
        parts.append(raw[name].agg(F.count(F.lit(1)).alias("rows_before"))
                     .select(F.lit(name).alias("table_name"), "rows_before",
                             F.lit(0).cast("bigint").alias("rows_after"),
                             F.lit(0).cast("bigint").alias("nulls_imputed")))
        parts.append(cleaned[name].agg(F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_before"),
                             "rows_after", F.lit(0).cast("bigint").alias("nulls_imputed")))
    parts.append(raw["oil_prices"].agg(F.count_if(F.col("dcoilwtico").isNull()).alias("nulls_imputed"))
                 .select(F.lit("oil_prices").alias("table_name"), F.lit(0).cast("bigint").alias("rows_before"),
                         F.lit(0).cast("bigint").alias("rows_after"), "nulls_imputed"))
    parts.append(imputed["oil_prices"].agg((-F.count_if(F.col("dcoilwtico").isNull())).alias("nulls_imputed"))
                 .select(F.lit("oil_prices").alias("table_name"), F.lit(0).cast("bigint").alias("rows_before"),
                         F.lit(0).cast("bigint").alias("rows_after"), "nulls_imputed"))
    summed = union_all(parts).groupBy("table_name").agg(
        F.sum("rows_before").cast("bigint").alias("rows_before"),
        F.sum("rows_after").cast("bigint").alias("rows_after"),
        F.sum("nulls_imputed").cast("bigint").alias("nulls_imputed"))
    return summed.select("table_name", "rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "nulls_imputed")


def write_clean_tables(cleaned: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Save each cleaned table as Parquet under ``out_dir``, replacing earlier output."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in cleaned}
    run_together([lambda n=n: cleaned[n].write.mode("overwrite").parquet(paths[n]) for n in cleaned])
    return paths


def read_clean_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the cleaned tables saved by :func:`write_clean_tables`."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")


def read_clean_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The cleaned tables saved by :func:`write_clean_tables`."""
    return {name: read_clean_table(spark, out_dir, name) for name in TABLE_NAMES}


def run_clean(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Clean, save the five tables and the null audit, and return the cleaning report.

    The filled oil table feeds the saved table, the audit and the report, so it
    is kept (memory, spilling to disk) while the stage runs instead of being
    filled three times.
    """
    imputed = impute(raw)
    filled_oil = imputed["oil_prices"].persist(StorageLevel.MEMORY_AND_DISK)
    imputed["oil_prices"] = filled_oil
    try:
        cleaned = {name: distinct_rows(name, df) for name, df in imputed.items()}
        run_together([lambda: write_clean_tables(cleaned, out_dir),
                      lambda: null_audit(imputed).coalesce(1).write.mode("overwrite")
                      .json(f"{out_dir.rstrip('/')}/_null_audit")])
        saved = read_clean_tables(spark, out_dir)
        report = cleaning_report(raw, imputed, saved)
        rows = report.collect()
    finally:
        filled_oil.unpersist()
    return spark.createDataFrame(rows, report.schema)


def oil_price_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The oil table as the cleaning stage leaves it."""
    return oil_price_filled(read_tables(spark, source_dir, names=("oil_prices",))["oil_prices"])


# DuckDB statement of the same cleaning, as named common table expressions over the raw tables.
CLEAN_TABLES_SQL_CTES = """
oil_arrival AS (
  SELECT date, dcoilwtico, row_number() OVER () AS arrival FROM oil_prices
),
oil_positioned AS (
  SELECT date, dcoilwtico, row_number() OVER (ORDER BY date, arrival) - 1 AS pos FROM oil_arrival
),
oil_neighbours AS (
  SELECT date, dcoilwtico, pos,
    last_value(CASE WHEN dcoilwtico IS NOT NULL THEN pos END IGNORE NULLS) OVER w_prev AS p0,
    last_value(dcoilwtico IGNORE NULLS) OVER w_prev AS v0,
    first_value(CASE WHEN dcoilwtico IS NOT NULL THEN pos END IGNORE NULLS) OVER w_next AS p1,
    first_value(dcoilwtico IGNORE NULLS) OVER w_next AS v1
  FROM oil_positioned
  WINDOW w_prev AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
oil_imputed AS (
  SELECT date,
    CASE WHEN dcoilwtico IS NOT NULL THEN dcoilwtico
         WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
         ELSE coalesce(v0, v1) END AS dcoilwtico
  FROM oil_neighbours
),
clean_oil AS (SELECT DISTINCT * FROM oil_imputed),
clean_sales AS (SELECT DISTINCT * FROM store_sales),
clean_stores AS (SELECT DISTINCT * FROM stores),
clean_transactions AS (SELECT DISTINCT * FROM store_transactions),
clean_holidays AS (SELECT DISTINCT * FROM holiday_events)
"""

OIL_PRICE_FILLED_SQL = f"WITH {CLEAN_TABLES_SQL_CTES} SELECT date, dcoilwtico FROM clean_oil"

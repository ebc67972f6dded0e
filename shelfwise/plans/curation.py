"""Keeping tables in shape: quarantine of bad fact rows, merging sales updates,
and the wide table saved in year and month folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.merge import merge_latest
from shelfwise.plans.checks import invalid_sales_rows
from shelfwise.plans.clean import clean_tables
from shelfwise.plans.wide import consolidate
from shelfwise.session import scratch_dir, source_output_dir
from shelfwise.sources.schemas import STORE_SALES
from shelfwise.sources.tables import read_tables

SALES_KEY = ("date", "store_nbr", "family")


def quarantine_invalid_rows(sales: DataFrame, stores: DataFrame, path: str) -> DataFrame:
    """Save the failing (row, reason) pairs as a quarantine table and return it."""
    invalid_sales_rows(sales, stores).write.mode("overwrite").parquet(path)
    return sales.sparkSession.read.parquet(path)


def invalid_sales_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "stores"))
    return quarantine_invalid_rows(t["store_sales"], t["stores"],
                                   source_output_dir(spark, source_dir, "quarantine"))


def id_batches(sales: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into ``n_batches`` arriving batches by ascending id range."""
    bounds = sales.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["lo"] is None:
        return [sales]
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, -(-(hi - lo + 1) // n_batches))
    return [sales.where((F.col("id") >= lo + i * step) & (F.col("id") < lo + (i + 1) * step))
            for i in range(n_batches)]


MONTH_KEY = "month_key"


def _month_key() -> F.Column:
    return (F.year("date") * 100 + F.month("date")).alias(MONTH_KEY)


def current_sales(spark: SparkSession, target_path: str) -> DataFrame:
    """The sales table kept at ``target_path``: per key, the row with the largest id merged so far."""
    log = spark.read.parquet(target_path).select(*STORE_SALES.fieldNames())
    return merge_latest(None, log, SALES_KEY, "id")


def merge_sales_batch(spark: SparkSession, batch: DataFrame, target_path: str) -> None:
    """Upsert ``batch`` into the table at ``target_path`` by (date, store_nbr, family), larger ids winning.

    Only rows that are new or replace an older one are appended, in folders by month; nothing is
    rewritten, and of the table only keys and ids in the months of the batch are read. A batch
    merged before adds no row.
    """
    arriving = merge_latest(None, batch.select(*STORE_SALES.fieldNames()), SALES_KEY, "id").withColumn(MONTH_KEY, _month_key())
    try:
        log = spark.read.parquet(target_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        months = arriving.select(MONTH_KEY).distinct()  # at most one row per calendar month
        known = log.join(F.broadcast(months), MONTH_KEY, "left_semi").groupBy(*SALES_KEY).agg(F.max("id").alias("_known"))
        arriving = arriving.join(known, list(SALES_KEY), "left").where("_known is null or id > _known").drop("_known")
    # Even file sizes, also when one month holds most of the rows.
    arriving.hint("rebalance", F.col(MONTH_KEY)).write.mode("append").partitionBy(MONTH_KEY).parquet(target_path)


def compact_sales(spark: SparkSession, target_path: str, new_path: str) -> None:
    """Write the current table without its replaced rows to ``new_path``, to take the place of the old one."""
    (current_sales(spark, target_path).withColumn(MONTH_KEY, _month_key()).repartitionByRange(MONTH_KEY, "date", "store_nbr")
     .write.partitionBy(MONTH_KEY).parquet(new_path))


def merge_sales_updates_job(spark: SparkSession, source_dir: str, n_batches: int = 4) -> DataFrame:
    """Treat store_sales as batches arriving in id order and merge them into a new current sales table."""
    target = scratch_dir(spark, "current-sales")
    for batch in id_batches(read_tables(spark, source_dir, names=("store_sales",))["store_sales"], n_batches):
        merge_sales_batch(spark, batch, target)
    return current_sales(spark, target)


def in_date_order(facts: DataFrame) -> DataFrame:
    """Rows range-partitioned on (date, id), so that each task covers a contiguous stretch of days.

    It then writes one or two monthly folders, even when a single day holds most of the rows.
    """
    return facts.repartitionByRange("date", "id")


def write_by_month(wide: DataFrame, path: str) -> DataFrame:
    """Save rows in date order in one folder per (year, month); returns (year, month, rows) of the saved copy."""
    (wide.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))
    saved = wide.sparkSession.read.parquet(path)
    return saved.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows")).orderBy("year", "month")


def write_wide_by_month(wide: DataFrame, path: str) -> DataFrame:
    """Save the wide table, in any order, by :func:`write_by_month`."""
    return write_by_month(in_date_order(wide), path)


def wide_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table in date order. Fact rows are put in order before the columns of stores and days are added."""
    return consolidate(clean_tables(read_tables(spark, source_dir)), in_date_order)


def wide_table_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_by_month(wide_by_date(spark, source_dir), source_output_dir(spark, source_dir, "wide_by_month"))

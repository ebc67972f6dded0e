"""The nineteen business results over the wide table, saved as JSON datasets.

One grouping-sets aggregation reduces the wide table to three saved roll-ups
(see ``plans.rollups``) and every result is a small job over them, so the
wide table is scanned once rather than nineteen times. ``DIRECT_RESULTS`` computes each result straight
from wide rows: the per-row answer the roll-up path must equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import holidays, oil, promotions, sales, tickets
from shelfwise.plans.rollups import all_rollups, results_from_rollups, saved_rollups
from shelfwise.plans.wide import wide_from_source, write_wide
from shelfwise.session import run_together, source_output_dir
from shelfwise.sources.results import (RESULT_SCHEMAS, read_json_result, read_schema_registry,
                                       write_json_result, write_schema_registry)

# The nineteen results, in the order they are computed and reported.
BUNDLE_RESULTS = (
    "sales_by_family", "top_stores", "bottom_stores", "avg_sales_by_city", "avg_sales_by_state",
    "sales_by_year", "sales_by_month", "holiday_vs_normal", "holiday_window_by_family",
    "holiday_sensitivity", "promotion_level_pivot", "promotion_uplift", "oil_sales_corr",
    "oil_sales_monthly", "oil_lag_corr", "oil_corr_by_city", "store_ticket", "top_ticket_stores",
    "bottom_ticket_stores",
)

# Each result computed directly from the wide table.
DIRECT_RESULTS = {
    "sales_by_family": sales.sales_by_family,
    "top_stores": sales.top_stores,
    "bottom_stores": sales.bottom_stores,
    "avg_sales_by_city": sales.avg_sales_by_city,
    "avg_sales_by_state": sales.avg_sales_by_state,
    "sales_by_year": sales.sales_by_year,
    "sales_by_month": sales.sales_by_month,
    "holiday_vs_normal": holidays.holiday_vs_normal,
    "holiday_window_by_family": holidays.holiday_window_by_family,
    "holiday_sensitivity": holidays.holiday_sensitivity,
    "promotion_level_pivot": promotions.promotion_level_pivot,
    "promotion_uplift": promotions.promotion_uplift,
    "oil_sales_corr": oil.oil_sales_corr,
    "oil_sales_monthly": oil.oil_sales_monthly,
    "oil_lag_corr": oil.oil_lag_corr,
    "oil_corr_by_city": oil.oil_corr_by_city,
    "store_ticket": tickets.store_ticket,
    "top_ticket_stores": lambda wide: tickets.top_ticket_stores(tickets.store_ticket(wide)),
    "bottom_ticket_stores": lambda wide: tickets.bottom_ticket_stores(tickets.store_ticket(wide)),
}


def write_analysis_bundle(spark: SparkSession, wide: DataFrame, folder: str) -> DataFrame:
    """Compute and save the nineteen results under ``folder``; return (result_name, row_count).

    The wide table is reduced to three saved roll-ups first; every result is
    then a small job over them, and the nineteen writes run concurrently.
    """
    return write_results(spark, all_rollups(wide), folder)


def write_results(spark: SparkSession, rollups: DataFrame, folder: str) -> DataFrame:
    """Save the nineteen results of the wide table whose roll-ups are given; return (result_name, row_count)."""
    results = results_from_rollups(*saved_rollups(rollups))
    schemas = {n: results[n].schema for n in BUNDLE_RESULTS}
    run_together([lambda n=n: write_json_result(results[n], folder, n) for n in BUNDLE_RESULTS]
                 + [lambda: write_schema_registry(spark, folder, schemas)], max_workers=20)
    return saved_line_counts(spark, folder)


def saved_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(result_name, row_count) of saved results in one scan: each JSON line is one row."""
    paths = [f"{folder.rstrip('/')}/{name}" for name in BUNDLE_RESULTS]
    lines = (spark.read.text(paths)
             .select(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("result_name"))
             .groupBy("result_name").agg(F.count(F.lit(1)).alias("row_count")))
    names = spark.createDataFrame([(n,) for n in BUNDLE_RESULTS], "result_name STRING")
    return (names.join(lines, "result_name", "left")
            .select("result_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The saved results, each read with its declared schema (the pivot with its saved one)."""
    saved = read_schema_registry(spark, folder)
    out = {}
    for name in BUNDLE_RESULTS:
        if name not in saved:
            raise FileNotFoundError(f"result {name} is missing under {folder}")
        schema = RESULT_SCHEMAS.get(name, saved[name])
        out[name] = read_json_result(spark, folder, name, schema)
    return out


def bundle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(result_name, row_count) of the saved results, reading every field so bad values fail."""
    frames = [df.agg(F.count(F.struct(*df.columns)).alias("row_count"))
              .select(F.lit(name).alias("result_name"), F.col("row_count").cast("bigint"))
              for name, df in read_bundle(spark, folder).items()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def analysis_bundle_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and consolidate the raw tables, save the wide table, then save and count the nineteen results."""
    out = source_output_dir(spark, source_dir, "bundle")
    write_wide(wide_from_source(spark, source_dir), f"{out}/wide")
    return write_analysis_bundle(spark, spark.read.parquet(f"{out}/wide"), f"{out}/results")


def results_json_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the bundle for these tables, then read every result back typed and count its rows."""
    out = source_output_dir(spark, source_dir, "bundle")
    analysis_bundle_job(spark, source_dir)
    return bundle_counts(spark, f"{out}/results")

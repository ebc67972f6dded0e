"""Sales totals, rankings and trends over the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import decimal_zero, exact_sum, exact_total, safe_ratio, pct_change
from shelfwise.operators.ranking import bottom_k_listed_high_to_low, rank_within, top_k
from shelfwise.plans.sqlparts import mean_sql, pct_sql, sum_sql, total_sql
from shelfwise.plans.wide import mean_sales, over_wide, store_days_from_source, wide_from_source


def sales_by_family(wide: DataFrame) -> DataFrame:
    """Total sales per product family, largest first (ties by family)."""
    return (wide.groupBy("family").agg(exact_sum("sales").alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("family")))


def store_totals(wide: DataFrame) -> DataFrame:
    """Total sales per store number, including stores missing from the store list."""
    return wide.groupBy("store_nbr").agg(exact_sum("sales").alias("total_sales"))


def top_stores(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest totals, highest first, ties by store number."""
    return top_k(store_totals(wide), [F.desc("total_sales"), F.asc("store_nbr")], k)


def bottom_stores(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the lowest totals, listed from higher to lower so the lowest is last."""
    return bottom_k_listed_high_to_low(store_totals(wide), "total_sales", "store_nbr", k)


def avg_sales_by(wide: DataFrame, key: str) -> DataFrame:
    """Mean sales per wide row for each value of ``key``, highest first, nulls last."""
    return (wide.groupBy(key).agg(mean_sales(wide).alias("avg_sales"))
            .orderBy(F.desc_nulls_last("avg_sales"), F.asc(key)))


def avg_sales_by_city(wide: DataFrame) -> DataFrame:
    return avg_sales_by(wide, "city")


def avg_sales_by_state(wide: DataFrame) -> DataFrame:
    return avg_sales_by(wide, "state")


def _monthly_totals(wide: DataFrame) -> DataFrame:
    """Exact decimal totals per (year, month): the base of the yearly and seasonal views."""
    return (wide.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(exact_total("sales").alias("_total")))


def sales_by_year(wide: DataFrame) -> DataFrame:
    """Total sales per calendar year, in year order."""
    return (wide.groupBy(F.year("date").alias("year")).agg(exact_sum("sales").alias("total_sales"))
            .orderBy("year"))


def sales_by_month(wide: DataFrame) -> DataFrame:
    """Total sales per (year, month), chronologically."""
    return (wide.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(exact_sum("sales").alias("total_sales")).orderBy("year", "month"))


def sales_by_month_of_year(wide: DataFrame) -> DataFrame:
    """Seasonality: total sales per calendar month summed over all years."""
    return (_monthly_totals(wide).groupBy("month")
            .agg(exact_sum("_total").alias("total_sales")).orderBy("month"))


def family_month_sales(wide: DataFrame) -> DataFrame:
    """Total sales per (family, year, month): the series behind family trend charts."""
    return (wide.groupBy("family", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(exact_sum("sales").alias("total_sales")))


def store_family_totals(wide: DataFrame) -> DataFrame:
    """Total sales and wide-row count per (store, family)."""
    return wide.groupBy("store_nbr", "family").agg(
        exact_sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("row_count"))


def sales_by_store_type_cluster(wide: DataFrame) -> DataFrame:
    """Total and mean sales and distinct stores per (store type, cluster); nulls form groups."""
    return wide.groupBy("type", "cluster").agg(
        exact_sum("sales").alias("total_sales"), mean_sales(wide).alias("avg_sales"),
        F.count_distinct("store_nbr").alias("n_stores"))


def store_type_month_sales(wide: DataFrame) -> DataFrame:
    """Total and mean sales per (store type, year, month), to follow store formats over time."""
    return (wide.groupBy("type", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(exact_sum("sales").alias("total_sales"), mean_sales(wide).alias("avg_sales")))


def store_rank_within_state(wide: DataFrame) -> DataFrame:
    """Each store's total and its rank in its state (1 = highest; ties share, next rank skips).

    Ranked over range partitions, so a state holding most stores is still
    spread over many tasks.
    """
    totals = wide.groupBy("state", "store_nbr").agg(exact_sum("sales").alias("total_sales"))
    return rank_within(totals, "state", "total_sales", "rank_in_state")


def family_share_of_store(wide: DataFrame) -> DataFrame:
    """Each family's share of its store's total sales (null when the store total is 0)."""
    totals = wide.groupBy("store_nbr", "family").agg(exact_total("sales").alias("_total"))
    store_total = F.sum("_total").over(Window.partitionBy("store_nbr"))
    return (totals.withColumn("_store_total", F.coalesce(store_total, decimal_zero()))
            .select("store_nbr", "family",
                    F.coalesce(F.col("_total"), decimal_zero()).cast("double").alias("total_sales"),
                    F.col("_store_total").cast("double").alias("store_total"),
                    safe_ratio(F.coalesce(F.col("_total"), decimal_zero()),
                               F.col("_store_total")).alias("share")))


def yoy_growth_by_family(wide: DataFrame) -> DataFrame:
    """Total sales per (family, year) beside the previous year's total and the growth in percent."""
    totals = (wide.groupBy("family", F.year("date").alias("year"))
              .agg(exact_sum("sales").alias("total_sales")))
    # A frame of years, not a join of the totals with themselves, which would build the wide table twice.
    year_before = Window.partitionBy("family").orderBy("year").rangeBetween(-1, -1)
    known = F.col("family").isNotNull() & F.col("year").isNotNull()
    return (totals.withColumn("prev_total", F.when(known, F.max("total_sales").over(year_before)))
            .select("family", "year", "total_sales", "prev_total",
                    pct_change("total_sales", "prev_total").alias("growth_pct")))


def sales_rollup_state_city(wide: DataFrame) -> DataFrame:
    """Totals per (state, city), per state and overall, told apart by ``level``.

    City totals are reduced first, so the roll-up only expands that small table.
    """
    cities = wide.groupBy("state", "city").agg(exact_total("sales").alias("_total"))
    rolled = cities.rollup("state", "city").agg(
        F.coalesce(F.sum("_total"), decimal_zero()).cast("double").alias("total_sales"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
             .when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "state", "city", "total_sales")


def approx_store_count_by_city(wide: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct selling stores per city, from mergeable HLL sketches.

    With 2^14 buckets the relative error is about 0.8 %; small counts stay
    exact because the sketch keeps individual values until it fills.
    """
    return wide.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("store_nbr", lg_config_k)).alias("stores_estimate"))


# Runners over a folder of raw tables.

def sales_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_family(wide_from_source(spark, source_dir))


def top_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_stores(store_days_from_source(spark, source_dir))


def bottom_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bottom_stores(store_days_from_source(spark, source_dir))


def avg_sales_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_sales_by_city(store_days_from_source(spark, source_dir))


def avg_sales_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_sales_by_state(store_days_from_source(spark, source_dir))


def sales_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_year(store_days_from_source(spark, source_dir))


def sales_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_month(store_days_from_source(spark, source_dir))


def sales_by_month_of_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_month_of_year(store_days_from_source(spark, source_dir))


def family_month_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return family_month_sales(wide_from_source(spark, source_dir))


def store_family_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_family_totals(wide_from_source(spark, source_dir))


def sales_by_store_type_cluster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_store_type_cluster(store_days_from_source(spark, source_dir))


def store_type_month_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_type_month_sales(store_days_from_source(spark, source_dir))


def store_rank_within_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_rank_within_state(store_days_from_source(spark, source_dir))


def family_share_of_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return family_share_of_store(wide_from_source(spark, source_dir))


def yoy_growth_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return yoy_growth_by_family(wide_from_source(spark, source_dir))


def sales_rollup_state_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup_state_city(store_days_from_source(spark, source_dir))


def approx_store_count_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_store_count_by_city(store_days_from_source(spark, source_dir))


# DuckDB statements of the same results.

SALES_BY_FAMILY_SQL = over_wide(f"""
SELECT family, {sum_sql('sales')} AS total_sales FROM wide GROUP BY family
ORDER BY total_sales DESC, family""")

TOP_STORES_SQL = over_wide(f"""
SELECT store_nbr, {sum_sql('sales')} AS total_sales FROM wide GROUP BY store_nbr
ORDER BY total_sales DESC, store_nbr LIMIT 10""")

BOTTOM_STORES_SQL = over_wide(f"""
SELECT * FROM (
  SELECT store_nbr, {sum_sql('sales')} AS total_sales FROM wide GROUP BY store_nbr
  ORDER BY total_sales, store_nbr LIMIT 10)
ORDER BY total_sales DESC, store_nbr DESC""")

AVG_SALES_BY_CITY_SQL = over_wide(f"""
SELECT city, {mean_sql('sales')} AS avg_sales FROM wide GROUP BY city
ORDER BY avg_sales DESC NULLS LAST, city""")

AVG_SALES_BY_STATE_SQL = over_wide(f"""
SELECT state, {mean_sql('sales')} AS avg_sales FROM wide GROUP BY state
ORDER BY avg_sales DESC NULLS LAST, state""")

SALES_BY_YEAR_SQL = over_wide(f"""
SELECT CAST(year(date) AS INTEGER) AS year, {sum_sql('sales')} AS total_sales FROM wide
GROUP BY 1 ORDER BY 1""")

SALES_BY_MONTH_SQL = over_wide(f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {sum_sql('sales')} AS total_sales
FROM wide GROUP BY 1, 2 ORDER BY 1, 2""")

SALES_BY_MONTH_OF_YEAR_SQL = over_wide(f"""
SELECT CAST(month(date) AS INTEGER) AS month, {sum_sql('sales')} AS total_sales FROM wide
GROUP BY 1 ORDER BY 1""")

FAMILY_MONTH_SALES_SQL = over_wide(f"""
SELECT family, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {sum_sql('sales')} AS total_sales
FROM wide GROUP BY 1, 2, 3""")

STORE_FAMILY_TOTALS_SQL = over_wide(f"""
SELECT store_nbr, family, {sum_sql('sales')} AS total_sales, COUNT(*) AS row_count
FROM wide GROUP BY store_nbr, family""")

SALES_BY_STORE_TYPE_CLUSTER_SQL = over_wide(f"""
SELECT type, cluster, {sum_sql('sales')} AS total_sales, {mean_sql('sales')} AS avg_sales,
       COUNT(DISTINCT store_nbr) AS n_stores
FROM wide GROUP BY type, cluster""")

STORE_TYPE_MONTH_SALES_SQL = over_wide(f"""
SELECT type, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {sum_sql('sales')} AS total_sales, {mean_sql('sales')} AS avg_sales
FROM wide GROUP BY 1, 2, 3""")

STORE_RANK_WITHIN_STATE_SQL = over_wide(f"""
SELECT state, store_nbr, total_sales,
       CAST(rank() OVER (PARTITION BY state ORDER BY total_sales DESC) AS INTEGER) AS rank_in_state
FROM (SELECT state, store_nbr, {sum_sql('sales')} AS total_sales FROM wide GROUP BY state, store_nbr)""")

FAMILY_SHARE_OF_STORE_SQL = over_wide(f"""
SELECT store_nbr, family, CAST(COALESCE(t, 0) AS DOUBLE) AS total_sales,
       CAST(store_t AS DOUBLE) AS store_total,
       CAST(COALESCE(t, 0) AS DOUBLE) / NULLIF(CAST(store_t AS DOUBLE), 0) AS share
FROM (
  SELECT store_nbr, family, t,
         COALESCE(SUM(t) OVER (PARTITION BY store_nbr), 0) AS store_t
  FROM (SELECT store_nbr, family, {total_sql('sales')} AS t FROM wide GROUP BY store_nbr, family))""")

YOY_GROWTH_BY_FAMILY_SQL = over_wide(f"""
, totals AS (
  SELECT family, CAST(year(date) AS INTEGER) AS year, {sum_sql('sales')} AS total_sales
  FROM wide GROUP BY 1, 2)
SELECT a.family, a.year, a.total_sales, b.total_sales AS prev_total,
       {pct_sql('a.total_sales', 'b.total_sales')} AS growth_pct
FROM totals a LEFT JOIN totals b ON a.family = b.family AND a.year = b.year + 1""")

SALES_ROLLUP_STATE_CITY_SQL = over_wide(f"""
SELECT CASE GROUPING(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, {sum_sql('sales')} AS total_sales
FROM wide GROUP BY ROLLUP (state, city)""")

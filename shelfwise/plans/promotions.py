"""Promotion effects: mean sales by promotion level, uplift, and elasticity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import exact_mean, exact_sum, pct_change
from shelfwise.plans.sqlparts import mean_sql, pct_sql
from shelfwise.session import saved
from shelfwise.plans.wide import over_wide, wide_from_source
from shelfwise.plans.clean import distinct_rows
from shelfwise.sources.tables import read_tables


def promotion_level_pivot(wide: DataFrame) -> DataFrame:
    """One row per family, one column per distinct promotion count holding the mean sales.

    Means are reduced per (family, count) first and saved, so the pivot only
    reshapes that small table and the wide table is read once. The distinct
    counts name the columns, however many there are, so they are looked up first.
    Rows with an unknown count feed no column but keep their family listed.
    """
    spark = wide.sparkSession
    means = saved(spark, wide.groupBy("family", "onpromotion").agg(exact_mean("sales").alias("_avg")), "promotion-levels")
    values = [r[0] for r in means.where(F.col("onpromotion").isNotNull()).select("onpromotion")
              .distinct().orderBy("onpromotion").collect()]
    return means.groupBy("family").pivot("onpromotion", values).agg(F.first("_avg"))


def _uplift(wide: DataFrame, key: str) -> DataFrame:
    promoted = F.col("onpromotion") > 0
    unpromoted = F.col("onpromotion") == 0
    return (wide.groupBy(key).agg(
        exact_mean(F.when(promoted, F.col("sales"))).alias("promo_avg"),
        exact_mean(F.when(unpromoted, F.col("sales"))).alias("no_promo_avg"))
        .withColumn("pct_change", pct_change("promo_avg", "no_promo_avg")))


def promotion_uplift(wide: DataFrame) -> DataFrame:
    """Per family, mean sales with and without promotion and the uplift in percent."""
    return _uplift(wide, "family").orderBy(F.desc_nulls_last("pct_change"), F.asc("family"))


def promotion_uplift_by_store(wide: DataFrame) -> DataFrame:
    """The same uplift per store."""
    return _uplift(wide, "store_nbr")


def promotion_lift_by_store_type(wide: DataFrame) -> DataFrame:
    """Per (store type, family): mean sales with and without promotion and the uplift in percent.

    Shows in which store formats promotions pay for which families; rows of
    stores missing from the store list form the null type.
    """
    promoted = F.col("onpromotion") > 0
    unpromoted = F.col("onpromotion") == 0
    return (wide.groupBy("type", "family").agg(
        exact_mean(F.when(promoted, F.col("sales"))).alias("promo_avg"),
        exact_mean(F.when(unpromoted, F.col("sales"))).alias("no_promo_avg"))
        .withColumn("pct_change", pct_change("promo_avg", "no_promo_avg")))


def family_promo_elasticity(sales: DataFrame) -> DataFrame:
    """Per family, least-squares line of ln(1 + sales) on ln(1 + promotion count).

    Uses distinct rows with known, non-negative sales and a known count.
    Slope, intercept and r2 are null when x is constant or there are fewer
    than two rows.
    """
    rows = (distinct_rows("store_sales", sales)
            .where(F.col("sales").isNotNull() & (F.col("sales") >= 0) & F.col("onpromotion").isNotNull())
            .select("family", F.log1p(F.col("onpromotion").cast("double")).alias("x"),
                    F.log1p(F.col("sales")).alias("y")))
    stats = rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("_sxx"), F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    slope = F.when(F.col("n") >= 2, F.try_divide(F.col("_sxy"), F.col("_sxx")))
    return (stats.withColumn("slope", slope)
            .select("family", "n", "slope",
                    (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"),
                    F.when(F.col("slope").isNotNull(),
                           F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy")))
                    .alias("r2")))


def family_promo_share_by_month(sales: DataFrame) -> DataFrame:
    """Per family and month, the share of fact rows and of sales on promotion; rows with an unknown count are left out."""
    rows = distinct_rows("store_sales", sales)
    promo, known = F.col("onpromotion") > 0, F.col("onpromotion") >= 0
    return rows.groupBy("family", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.try_divide(F.count_if(promo), F.count_if(known)).alias("promo_row_share"),
        F.try_divide(exact_sum(F.when(promo, F.col("sales"))), exact_sum(F.when(known, F.col("sales")))).alias("promo_sales_share"))


def family_promo_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return family_promo_share_by_month(read_tables(spark, source_dir, names=("store_sales",))["store_sales"])


def promotion_level_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_level_pivot(wide_from_source(spark, source_dir))


def promotion_uplift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_uplift(wide_from_source(spark, source_dir))


def promotion_uplift_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_uplift_by_store(wide_from_source(spark, source_dir))


def promotion_lift_by_store_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_lift_by_store_type(wide_from_source(spark, source_dir))


def family_promo_elasticity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return family_promo_elasticity(read_tables(spark, source_dir, names=("store_sales",))["store_sales"])


def _uplift_sql(key: str) -> str:
    return f"""
SELECT {key}, promo_avg, no_promo_avg, {pct_sql('promo_avg', 'no_promo_avg')} AS pct_change FROM (
  SELECT {key}, {mean_sql('CASE WHEN onpromotion > 0 THEN sales END')} AS promo_avg,
         {mean_sql('CASE WHEN onpromotion = 0 THEN sales END')} AS no_promo_avg
  FROM wide GROUP BY {key})"""


PROMOTION_UPLIFT_SQL = over_wide(_uplift_sql("family") + "\nORDER BY pct_change DESC NULLS LAST, family")

PROMOTION_UPLIFT_BY_STORE_SQL = over_wide(_uplift_sql("store_nbr"))

PROMOTION_LIFT_BY_STORE_TYPE_SQL = over_wide(_uplift_sql("type, family"))

FAMILY_PROMO_ELASTICITY_SQL = """
WITH r AS (
  SELECT family, ln(1 + CAST(onpromotion AS DOUBLE)) AS x, ln(1 + sales) AS y
  FROM (SELECT DISTINCT * FROM store_sales)
  WHERE sales IS NOT NULL AND sales >= 0 AND onpromotion IS NOT NULL),
s AS (
  SELECT family, COUNT(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         avg(x) AS mx, avg(y) AS my
  FROM r GROUP BY family),
f AS (SELECT *, CASE WHEN n >= 2 THEN sxy / NULLIF(sxx, 0) END AS slope FROM s)
SELECT family, n, slope, my - slope * mx AS intercept,
       CASE WHEN slope IS NOT NULL THEN sxy * sxy / NULLIF(sxx * syy, 0) END AS r2
FROM f"""

FAMILY_PROMO_SHARE_BY_MONTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales)
SELECT family, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  count(*) FILTER (WHERE onpromotion > 0) / nullif(count(*) FILTER (WHERE onpromotion >= 0), 0) AS promo_row_share,
  CAST(coalesce(sum(CAST(sales AS DECIMAL(38,6))) FILTER (WHERE onpromotion > 0), 0) AS DOUBLE)
    / nullif(CAST(coalesce(sum(CAST(sales AS DECIMAL(38,6))) FILTER (WHERE onpromotion >= 0), 0) AS DOUBLE), 0) AS promo_sales_share
FROM s GROUP BY ALL
"""

"""Oil price against sales: monthly series, correlations, lags and daily pairing.

Monthly series have one row per month, so a window over a whole series is
bounded by the calendar, not by the data volume. Daily series likewise have
one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import exact_sum, pearson
from shelfwise.operators.timeseries import lagged_pairs
from shelfwise.plans.clean import distinct_rows, CLEAN_TABLES_SQL_CTES, oil_price_filled
from shelfwise.plans.sqlparts import pearson_sql, sum_sql
from shelfwise.plans.wide import mean_over_rows, over_wide, store_days_from_source
from shelfwise.sources.tables import read_tables

LAGS = tuple(range(7))


def monthly_sales_oil(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., year, month): total sales and the mean oil price over the wide rows.

    The oil mean is row-weighted: each day weighs as much as its number of
    wide rows, which differs from averaging the oil table.
    """
    return (wide.groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(exact_sum("sales").alias("total_sales"), mean_over_rows(wide, "dcoilwtico").alias("avg_oil_price")))


def oil_sales_monthly(wide: DataFrame) -> DataFrame:
    return monthly_sales_oil(wide).orderBy("year", "month")


def oil_sales_corr(wide: DataFrame) -> DataFrame:
    """One row: correlation of monthly total sales with the monthly mean oil price."""
    return monthly_sales_oil(wide).agg(pearson("total_sales", "avg_oil_price").alias("correlation"))


def oil_lag_corr(wide: DataFrame, first_year: int = 2015, last_year: int = 2016,
                 lags: Sequence[int] = LAGS) -> DataFrame:
    """Correlation of monthly sales with the oil price k months earlier, one row per lag.

    Months are kept within the years, then numbered by position, so a missing
    month is skipped over and the first k months have no partner.
    """
    # A month's figures depend only on its own rows, so rows outside the period are
    # dropped before aggregating; the date range reaches the Parquet scan as a filter.
    in_period = F.col("date").between(F.lit(f"{first_year:04d}-01-01").cast("date"),
                                      F.lit(f"{last_year:04d}-12-31").cast("date"))
    months = monthly_sales_oil(wide.where(in_period))
    pairs = lagged_pairs(months, "total_sales", "avg_oil_price", ["year", "month"], lags)
    found = pairs.groupBy("lag_months").agg(pearson("total_sales", "avg_oil_price").alias("correlation"))
    every_lag = wide.sparkSession.createDataFrame([(int(k),) for k in lags], "lag_months int")
    return every_lag.join(found, "lag_months", "left").orderBy("lag_months")


def strongest_oil_lag(lag_corr: DataFrame) -> DataFrame:
    """The lag with the largest absolute correlation (ties to the smaller lag); none if all are null."""
    return (lag_corr.where(F.col("correlation").isNotNull())
            .orderBy(F.desc(F.abs("correlation")), F.asc("lag_months")).limit(1)
            .select("lag_months", "correlation"))


def oil_corr_by_city(wide: DataFrame) -> DataFrame:
    """Per city, correlation over all its months; most negative first, nulls last."""
    return (monthly_sales_oil(wide, ["city"]).groupBy("city")
            .agg(pearson("total_sales", "avg_oil_price").alias("correlation"))
            .orderBy(F.asc_nulls_last("correlation"), F.asc("city")))


def oil_lag_corr_by_city(wide: DataFrame, first_year: int = 2015, last_year: int = 2016,
                         lags: Sequence[int] = LAGS) -> DataFrame:
    """Per city and lag, the correlation of oil_lag_corr over that city's months.

    Every city of the wide table gets one row per lag; a city without months
    in the period gets null correlations.
    """
    months = (monthly_sales_oil(wide, ["city"])
              .withColumn("_in_period", F.col("year").between(first_year, last_year)))
    pairs = lagged_pairs(months.withColumn("_sales", F.when(F.col("_in_period"), F.col("total_sales"))),
                         "_sales", "avg_oil_price", ["year", "month"], lags,
                         partition_by=["city", "_in_period"])
    return (pairs.groupBy("city", "lag_months")
            .agg(pearson("_sales", "avg_oil_price").alias("correlation")))


def daily_sales_with_oil(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Chain-wide daily sales beside that exact day's filled oil price (mean of two prices)."""
    daily = distinct_rows("store_sales", sales).groupBy("date").agg(exact_sum("sales").alias("total_sales"))
    price = oil_price_filled(oil).groupBy("date").agg(F.avg("dcoilwtico").alias("oil_price"))
    return daily.join(price, "date", "left")


def sales_with_last_oil_price(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Each daily sales total with the latest known oil price on or before that day.

    Both sides are reduced to one row per date, merged into one timeline and
    the last price is carried forward; that timeline has one row per day.
    """
    daily = distinct_rows("store_sales", sales).groupBy("date").agg(exact_sum("sales").alias("total_sales"))
    prices = (oil.distinct().where(F.col("dcoilwtico").isNotNull())
              .groupBy("date").agg(F.avg("dcoilwtico").alias("oil_price")))
    timeline = (daily.select("date", "total_sales", F.lit(None).cast("double").alias("oil_price"),
                             F.lit(1).alias("_is_sales"))
                .unionByName(prices.select("date", F.lit(None).cast("double").alias("total_sales"),
                                           "oil_price", F.lit(0).alias("_is_sales"))))
    upto = Window.orderBy("date", "_is_sales").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("_is_sales") == 0, F.struct(F.col("date").alias("d"), F.col("oil_price").alias("p"))),
                  ignorenulls=True).over(upto)
    return (timeline.withColumn("_last", last).where(F.col("_is_sales") == 1)
            .select("date", "total_sales", F.col("_last.d").alias("oil_date"), F.col("_last.p").alias("oil_price")))


def oil_sales_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oil_sales_monthly(store_days_from_source(spark, source_dir))


def oil_sales_corr_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oil_sales_corr(store_days_from_source(spark, source_dir))


def oil_lag_corr_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oil_lag_corr(store_days_from_source(spark, source_dir))


def strongest_oil_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return strongest_oil_lag(oil_lag_corr(store_days_from_source(spark, source_dir)))


def oil_corr_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oil_corr_by_city(store_days_from_source(spark, source_dir))


def oil_lag_corr_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oil_lag_corr_by_city(store_days_from_source(spark, source_dir))


def daily_sales_with_oil_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "oil_prices"))
    return daily_sales_with_oil(t["store_sales"], t["oil_prices"])


def sales_with_last_oil_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "oil_prices"))
    return sales_with_last_oil_price(t["store_sales"], t["oil_prices"])


_MONTHLY_SQL = f"""
, monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         {sum_sql('sales')} AS total_sales, avg(dcoilwtico) AS avg_oil_price
  FROM wide GROUP BY 1, 2)
"""

OIL_SALES_MONTHLY_SQL = over_wide(_MONTHLY_SQL + "SELECT * FROM monthly ORDER BY year, month")

OIL_SALES_CORR_SQL = over_wide(_MONTHLY_SQL + f"SELECT {pearson_sql('total_sales', 'avg_oil_price')} AS correlation "
                               "FROM monthly")

OIL_LAG_CORR_SQL = over_wide(_MONTHLY_SQL + f"""
, period AS (SELECT *, row_number() OVER (ORDER BY year, month) AS pos FROM monthly
             WHERE year BETWEEN 2015 AND 2016),
lags AS (SELECT CAST(k AS INTEGER) AS lag_months FROM range(0, 7) t(k)),
expanded AS (SELECT *, CAST(unnest(range(0, 7)) AS INTEGER) AS lag_months FROM period),
pairs AS (SELECT a.lag_months, a.total_sales, b.avg_oil_price
          FROM expanded a LEFT JOIN period b ON b.pos = a.pos - a.lag_months)
SELECT l.lag_months, c.correlation FROM lags l LEFT JOIN (
  SELECT lag_months, {pearson_sql('total_sales', 'avg_oil_price')} AS correlation FROM pairs GROUP BY lag_months) c
  ON l.lag_months = c.lag_months
ORDER BY l.lag_months""")

STRONGEST_OIL_LAG_SQL = f"""
SELECT lag_months, correlation FROM ({OIL_LAG_CORR_SQL})
WHERE correlation IS NOT NULL ORDER BY abs(correlation) DESC, lag_months LIMIT 1"""

OIL_CORR_BY_CITY_SQL = over_wide(f"""
, city_monthly AS (
  SELECT city, year(date) AS year, month(date) AS month,
         {sum_sql('sales')} AS total_sales, avg(dcoilwtico) AS avg_oil_price
  FROM wide GROUP BY 1, 2, 3)
SELECT city, {pearson_sql('total_sales', 'avg_oil_price')} AS correlation FROM city_monthly GROUP BY city
ORDER BY correlation NULLS LAST, city""")

OIL_LAG_CORR_BY_CITY_SQL = over_wide(f"""
, city_monthly AS (
  SELECT city, year(date) AS year, month(date) AS month,
         {sum_sql('sales')} AS total_sales, avg(dcoilwtico) AS avg_oil_price
  FROM wide GROUP BY 1, 2, 3),
period AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY year, month) AS pos FROM city_monthly
           WHERE year BETWEEN 2015 AND 2016),
city_lags AS (SELECT city, CAST(unnest(range(0, 7)) AS INTEGER) AS lag_months
              FROM (SELECT DISTINCT city FROM city_monthly)),
expanded AS (SELECT *, CAST(unnest(range(0, 7)) AS INTEGER) AS lag_months FROM period),
pairs AS (SELECT a.city, a.lag_months, a.total_sales, b.avg_oil_price
          FROM expanded a
          LEFT JOIN period b ON b.city IS NOT DISTINCT FROM a.city AND b.pos = a.pos - a.lag_months),
corr AS (SELECT city, lag_months, {pearson_sql('total_sales', 'avg_oil_price')} AS correlation
         FROM pairs GROUP BY city, lag_months)
SELECT c.city, c.lag_months, r.correlation
FROM city_lags c
LEFT JOIN corr r ON r.city IS NOT DISTINCT FROM c.city AND r.lag_months = c.lag_months""")

DAILY_SALES_WITH_OIL_SQL = f"""
WITH {CLEAN_TABLES_SQL_CTES}
SELECT d.date, d.total_sales, o.oil_price FROM
  (SELECT date, {sum_sql('sales')} AS total_sales FROM clean_sales GROUP BY date) d
  LEFT JOIN (SELECT date, avg(dcoilwtico) AS oil_price FROM clean_oil GROUP BY date) o ON d.date = o.date"""

SALES_WITH_LAST_OIL_PRICE_SQL = f"""
WITH daily AS (SELECT date, {sum_sql('sales')} AS total_sales FROM (SELECT DISTINCT * FROM store_sales) GROUP BY date),
prices AS (SELECT date, avg(dcoilwtico) AS oil_price FROM (SELECT DISTINCT * FROM oil_prices)
           WHERE dcoilwtico IS NOT NULL GROUP BY date)
SELECT d.date, d.total_sales, p.date AS oil_date, p.oil_price
FROM daily d ASOF LEFT JOIN prices p ON d.date >= p.date"""

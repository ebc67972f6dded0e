"""Data checks and descriptive views over the raw tables.

These read the tables as delivered (or their distinct rows where a check
says so) and never the wide table, so they stay free of the holiday fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.exprs import decimal_zero, exact_mean, exact_total, safe_ratio
from shelfwise.operators.profile import duplicate_counts, null_counts, table_profile, union_all
from shelfwise.operators.timeseries import day_number, ewma_by_group
from shelfwise.plans.sqlparts import mean_sql
from shelfwise.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from shelfwise.plans.clean import COPY_KEYS, distinct_rows
from shelfwise.sources.tables import read_tables

# Columns that tell copies when rows are only counted: sales rows equal in id are copies.
COUNT_KEYS = {**COPY_KEYS, "store_sales": ("id",)}

_HLL_LG_K = 14  # 2^14 sketch buckets: about 0.8 % relative error


def duplicate_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows with an identical twin (all copies counted) and the surplus copies."""
    return union_all([duplicate_counts(raw[name], name, COUNT_KEYS.get(name)) for name in raw])


def null_counts_by_column(raw: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, with the table's row count."""
    return union_all([null_counts(raw[name], name) for name in raw])


def profile_raw_tables(raw: dict[str, DataFrame]) -> DataFrame:
    """One profile row per table; the sales date range is filled for store_sales only."""
    return union_all([table_profile(raw[name], name, "date" if name == "store_sales" else None,
                                    COUNT_KEYS.get(name)) for name in raw])


def sales_date_range(sales: DataFrame) -> DataFrame:
    """First and last sales date, distinct sales days, and the span in days."""
    return sales.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count_distinct("date").alias("n_days")).select(
        "first_date", "last_date", "n_days",
        (F.datediff("last_date", "first_date") + 1).alias("span_days"))


def store_first_last_sale(sales: DataFrame) -> DataFrame:
    """Per store: first and last sales day, active days and the share of days in between with sales."""
    return (sales.groupBy("store_nbr").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_days"))
        .withColumn("coverage", safe_ratio("active_days", F.datediff("last_date", "first_date") + 1)))


def store_closure_days(sales: DataFrame) -> DataFrame:
    """Per store, the days between its first and last sales row on which it has none."""
    after = Window.partitionBy("store_nbr").orderBy("date")
    gaps = sales.select("store_nbr", "date").distinct().withColumn("next", F.lead("date").over(after)).where(
        F.date_diff("next", "date") > 1)
    return gaps.select("store_nbr", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"))


def store_closure_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_closure_days(_sales(spark, source_dir))


def zero_sales_share_by_family(sales: DataFrame) -> DataFrame:
    """Per family: rows with known sales, rows with exactly zero sales, and their share."""
    return (distinct_rows("store_sales", sales).groupBy("family").agg(
        F.count("sales").alias("n_rows"), F.count_if(F.col("sales") == 0).alias("zero_rows"))
        .withColumn("zero_share", safe_ratio("zero_rows", "n_rows")))


def conflicting_sales_keys(sales: DataFrame) -> DataFrame:
    """(date, store, family) keys with two or more distinct rows, their id range and sales values."""
    return (distinct_rows("store_sales", sales).groupBy("date", "store_nbr", "family").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.array_sort(F.collect_set("sales")).alias("sales_values"))
        .where(F.col("n_versions") >= 2))


def restated_sales_share_by_month(sales: DataFrame) -> DataFrame:
    """Per (year, month): distinct fact rows, rows restating an earlier (date, store, family)
    under a new id, and their share, to watch how much late correction each month gets."""
    versions = (distinct_rows("store_sales", sales).groupBy("date", "store_nbr", "family")
                .agg(F.count(F.lit(1)).alias("_v")))
    return (versions.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("_v").alias("n_rows"), F.sum(F.col("_v") - 1).alias("restated_rows"))
            .withColumn("restated_share", safe_ratio("restated_rows", "n_rows")))


def family_catalog(sales: DataFrame) -> DataFrame:
    """Per family: distinct stores and days, rows, first and last date."""
    return distinct_rows("store_sales", sales).groupBy("family").agg(
        F.count_distinct("store_nbr").alias("n_stores"), F.count_distinct("date").alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def weekday_profile_by_family(sales: DataFrame) -> DataFrame:
    """Mean sales and row count per family and weekday (1 = Monday ... 7 = Sunday)."""
    return (distinct_rows("store_sales", sales)
            .groupBy("family", (F.weekday("date") + 1).alias("weekday"))
            .agg(exact_mean("sales").alias("avg_sales"), F.count(F.lit(1)).alias("row_count")))


def missing_transaction_days(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Store-days with sales but no ticket count ('no_transactions'), or the reverse ('no_sales').

    Both key sets go through one grouped pass instead of a full outer join.
    """
    days = (sales.select("store_nbr", "date", F.lit(1).alias("_s"), F.lit(0).alias("_t"))
            .unionByName(transactions.select("store_nbr", "date", F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    flags = days.groupBy("store_nbr", "date").agg(F.max("_s").alias("_s"), F.max("_t").alias("_t"))
    return (flags.where(F.col("_s") != F.col("_t"))
            .select("store_nbr", "date",
                    F.when(F.col("_s") == 1, F.lit("no_transactions")).otherwise(F.lit("no_sales")).alias("issue")))


INVALID_REASONS = ("null_sales", "negative_sales", "unknown_store", "null_promotion")


def invalid_sales_rows(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per distinct fact row and failed check: id, date, store_nbr, reason."""
    known = stores.select("store_nbr").distinct().withColumn("_known", F.lit(True))
    checked = distinct_rows("store_sales", sales).join(known, "store_nbr", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("sales").isNull(), F.lit("null_sales")),
        F.when(F.col("sales") < 0, F.lit("negative_sales")),
        F.when(F.col("_known").isNull(), F.lit("unknown_store")),
        F.when(F.col("onpromotion").isNull(), F.lit("null_promotion"))))
    return checked.select("id", "date", "store_nbr", F.explode(reasons).alias("reason"))


def approx_distinct_store_days(sales: DataFrame) -> DataFrame:
    """Per store, an HLL sketch estimate of its distinct sales days."""
    return sales.groupBy("store_nbr").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(day_number("date"), _HLL_LG_K)).alias("active_days_estimate"))


def sales_quantiles_by_family(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per family: rows with known sales and approximate 50th and 90th percentiles.

    ``percentile_approx`` keeps a mergeable summary per group, with rank
    error about 1 / accuracy of the row count.
    """
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (distinct_rows("store_sales", sales).where(F.col("sales").isNotNull()).groupBy("family")
            .agg(F.count("sales").alias("n"), q.alias("_q"))
            .select("family", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def daily_store_sales(sales: DataFrame) -> DataFrame:
    """Exact daily totals per (store, date) over distinct rows, as decimals (0 when all null)."""
    return (distinct_rows("store_sales", sales).groupBy("store_nbr", "date")
            .agg(F.coalesce(exact_total("sales"), decimal_zero()).alias("_daily")))


def rolling_28d_sales_by_store(sales: DataFrame, days: int = 28) -> DataFrame:
    """Per store and sales day: the day's total and the total over the trailing calendar days.

    The window holds one store's days, a length the calendar bounds.
    """
    w = Window.partitionBy("store_nbr").orderBy(day_number("date")).rangeBetween(-(days - 1), 0)
    return daily_store_sales(sales).select(
        "store_nbr", "date", F.col("_daily").cast("double").alias("daily_sales"),
        F.sum("_daily").over(w).cast("double").alias(f"rolling_{days}d"))


def sales_ewma_by_store(sales: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Per store, daily sales smoothed as s = alpha * daily + (1 - alpha) * previous s over its sales days."""
    daily = daily_store_sales(sales).select("store_nbr", "date", F.col("_daily").cast("double").alias("daily_sales"))
    return ewma_by_group(daily, "store_nbr", "date", "daily_sales", alpha, out="smoothed")


def duplicate_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_row_counts(read_tables(spark, source_dir))


def null_counts_by_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_counts_by_column(read_tables(spark, source_dir))


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_tables(spark, source_dir, names=("store_sales",))["store_sales"]


def sales_date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_range(_sales(spark, source_dir))


def store_first_last_sale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_first_last_sale(_sales(spark, source_dir))


def zero_sales_share_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zero_sales_share_by_family(_sales(spark, source_dir))


def conflicting_sales_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_sales_keys(_sales(spark, source_dir))


def restated_sales_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restated_sales_share_by_month(_sales(spark, source_dir))


def family_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return family_catalog(_sales(spark, source_dir))


def weekday_profile_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_profile_by_family(_sales(spark, source_dir))


def missing_transaction_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "store_transactions"))
    return missing_transaction_days(t["store_sales"], t["store_transactions"])


def approx_distinct_store_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_store_days(_sales(spark, source_dir))


def sales_quantiles_by_family_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_quantiles_by_family(_sales(spark, source_dir))


def rolling_28d_sales_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_28d_sales_by_store(_sales(spark, source_dir))


def sales_ewma_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_ewma_by_store(_sales(spark, source_dir))


def _per_table_sql(template: str) -> str:
    return "\nUNION ALL\n".join(
        template.format(name=name, cols=", ".join(RAW_SCHEMAS[name].fieldNames())) for name in TABLE_NAMES)


DUPLICATE_ROW_COUNTS_SQL = _per_table_sql(
    "SELECT '{name}' AS table_name, CAST(COALESCE(SUM(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS duplicated_rows, "
    "CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS surplus_rows "
    "FROM (SELECT COUNT(*) AS c FROM {name} GROUP BY {cols})")


SALES_DATE_RANGE_SQL = """
SELECT min(date) AS first_date, max(date) AS last_date, COUNT(DISTINCT date) AS n_days,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days
FROM store_sales"""

STORE_FIRST_LAST_SALE_SQL = """
SELECT store_nbr, min(date) AS first_date, max(date) AS last_date, COUNT(DISTINCT date) AS active_days,
       CAST(COUNT(DISTINCT date) AS DOUBLE) / NULLIF(CAST(max(date) - min(date) + 1 AS DOUBLE), 0) AS coverage
FROM store_sales GROUP BY store_nbr"""

STORE_CLOSURE_DAYS_SQL = """
WITH span AS (SELECT store_nbr, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM store_sales GROUP BY store_nbr)
SELECT * FROM span ANTI JOIN store_sales USING (store_nbr, date)
"""

ZERO_SALES_SHARE_BY_FAMILY_SQL = """
SELECT family, COUNT(sales) AS n_rows, COUNT(*) FILTER (WHERE sales = 0) AS zero_rows,
       CAST(COUNT(*) FILTER (WHERE sales = 0) AS DOUBLE) / NULLIF(CAST(COUNT(sales) AS DOUBLE), 0) AS zero_share
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY family"""

CONFLICTING_SALES_KEYS_SQL = """
SELECT date, store_nbr, family, COUNT(*) AS n_versions, min(id) AS min_id, max(id) AS max_id,
       list_sort(list(DISTINCT sales) FILTER (WHERE sales IS NOT NULL)) AS sales_values
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY date, store_nbr, family HAVING COUNT(*) >= 2"""

RESTATED_SALES_SHARE_BY_MONTH_SQL = """
WITH v AS (SELECT date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM store_sales) GROUP BY date, store_nbr, family)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       SUM(n) AS n_rows, SUM(n - 1) AS restated_rows,
       CAST(SUM(n - 1) AS DOUBLE) / NULLIF(CAST(SUM(n) AS DOUBLE), 0) AS restated_share
FROM v GROUP BY 1, 2"""

FAMILY_CATALOG_SQL = """
SELECT family, COUNT(DISTINCT store_nbr) AS n_stores, COUNT(DISTINCT date) AS n_days, COUNT(*) AS n_rows,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY family"""

WEEKDAY_PROFILE_BY_FAMILY_SQL = f"""
SELECT family, CAST(isodow(date) AS INTEGER) AS weekday, {mean_sql('sales')} AS avg_sales, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM store_sales) GROUP BY 1, 2"""

MISSING_TRANSACTION_DAYS_SQL = """
WITH s AS (SELECT DISTINCT store_nbr, date FROM store_sales),
t AS (SELECT DISTINCT store_nbr, date FROM store_transactions)
SELECT store_nbr, date, 'no_transactions' AS issue FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT store_nbr, date, 'no_sales' AS issue FROM (SELECT * FROM t EXCEPT SELECT * FROM s)"""

INVALID_SALES_ROWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
k AS (SELECT DISTINCT store_nbr FROM stores),
c AS (SELECT s.*, k.store_nbr IS NOT NULL AS known FROM s LEFT JOIN k ON s.store_nbr = k.store_nbr)
SELECT id, date, store_nbr, 'null_sales' AS reason FROM c WHERE sales IS NULL
UNION ALL SELECT id, date, store_nbr, 'negative_sales' FROM c WHERE sales < 0
UNION ALL SELECT id, date, store_nbr, 'unknown_store' FROM c WHERE NOT known
UNION ALL SELECT id, date, store_nbr, 'null_promotion' FROM c WHERE onpromotion IS NULL"""

ROLLING_28D_SALES_BY_STORE_SQL = """
WITH daily AS (SELECT store_nbr, date, COALESCE(SUM(CAST(sales AS DECIMAL(38,6))), 0) AS d
               FROM (SELECT DISTINCT * FROM store_sales) GROUP BY store_nbr, date)
SELECT store_nbr, date, CAST(d AS DOUBLE) AS daily_sales,
       CAST(SUM(d) OVER (PARTITION BY store_nbr ORDER BY date
                         RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_28d
FROM daily"""

"""Tickets: sales per transaction by store, and its monthly view without fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import decimal_zero, exact_total, pearson, safe_ratio
from shelfwise.operators.ranking import top_k
from shelfwise.operators.timeseries import fill_linear_by_key
from shelfwise.plans.sqlparts import pearson_sql, sum_sql
from shelfwise.plans.wide import over_wide, store_days_from_source
from shelfwise.plans.clean import distinct_rows
from shelfwise.sources.tables import read_tables



def store_ticket(wide: DataFrame) -> DataFrame:
    """Per store: total sales over all wide rows, transactions summed once per distinct
    (store, date, transactions) triple, and their ratio (null when no transactions).

    Sales keep the holiday fan-out while transactions do not, as the
    published figures do. One grouped pass at (store, date, transactions)
    grain feeds both totals, so the wide table is read once.
    """
    per_triple = (wide.groupBy("store_nbr", "date", "transactions")
                  .agg(exact_total("sales").alias("_sales")))
    per_store = per_triple.groupBy("store_nbr").agg(
        F.coalesce(F.sum("_sales"), decimal_zero()).cast("double").alias("total_sales"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("total_transactions"))
    return per_store.withColumn("avg_ticket", safe_ratio("total_sales", "total_transactions"))


def top_ticket_stores(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k highest tickets, highest first, nulls last, ties by store."""
    return top_k(tickets, [F.desc_nulls_last("avg_ticket"), F.asc("store_nbr")], k)


def bottom_ticket_stores(tickets: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest tickets, lowest first, nulls last, ties by store."""
    return top_k(tickets, [F.asc_nulls_last("avg_ticket"), F.asc("store_nbr")], k)


def transactions_sales_corr(tickets: DataFrame) -> DataFrame:
    """One row: correlation across stores of total transactions and total sales."""
    return tickets.agg(pearson("total_sales", "total_transactions").alias("correlation"))


def store_ticket_monthly(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per (store, year, month) from distinct raw rows, no holiday fan-out.

    Transactions count once per distinct (date, transactions) row of the
    store, only on days the store has fact rows.
    """
    daily = distinct_rows("store_sales", sales).groupBy("store_nbr", "date").agg(exact_total("sales").alias("_sales"))
    tickets = (transactions.distinct().groupBy("store_nbr", "date")
               .agg(F.sum("transactions").alias("_tx")))
    monthly = (daily.join(tickets, ["store_nbr", "date"], "left")
               .groupBy("store_nbr", F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.coalesce(F.sum("_sales"), decimal_zero()).cast("double").alias("total_sales"),
                    F.coalesce(F.sum("_tx"), F.lit(0)).cast("bigint").alias("total_transactions")))
    return monthly.withColumn("avg_ticket", safe_ratio("total_sales", "total_transactions"))


def store_transactions_filled(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """A ticket count for every store and day on which it has rows in either table, with ``is_filled`` where it was missing.

    A missing count lies on the line between the store's nearest known ones, by the number of its days between
    them; before the first and after the last it is theirs. Stores without any count keep nulls.
    """
    known = transactions.distinct().groupBy("store_nbr", "date").agg(F.sum("transactions").cast("double").alias("known"))
    days = (known.withColumn("transactions", F.col("known"))
            .join(sales.select("store_nbr", "date").distinct(), ["store_nbr", "date"], "full"))
    filled = fill_linear_by_key(days, "transactions", ["store_nbr"], ["date"])
    return filled.select("store_nbr", "date", "transactions", (F.col("known").isNull() & F.col("transactions").isNotNull()).alias("is_filled"))


def store_ticket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_ticket(store_days_from_source(spark, source_dir))


def top_ticket_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_ticket_stores(store_ticket(store_days_from_source(spark, source_dir)))


def bottom_ticket_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bottom_ticket_stores(store_ticket(store_days_from_source(spark, source_dir)))


def transactions_sales_corr_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transactions_sales_corr(store_ticket(store_days_from_source(spark, source_dir)))


def store_ticket_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "store_transactions"))
    return store_ticket_monthly(t["store_sales"], t["store_transactions"])


_TICKET_SQL = f"""
, ticket AS (
  SELECT s.store_nbr, s.total_sales, CAST(COALESCE(t.total_tx, 0) AS BIGINT) AS total_transactions,
         s.total_sales / NULLIF(CAST(COALESCE(t.total_tx, 0) AS DOUBLE), 0) AS avg_ticket
  FROM (SELECT store_nbr, {sum_sql('sales')} AS total_sales FROM wide GROUP BY store_nbr) s
  JOIN (SELECT store_nbr, SUM(transactions) AS total_tx
        FROM (SELECT DISTINCT store_nbr, date, transactions FROM wide) GROUP BY store_nbr) t
    ON s.store_nbr = t.store_nbr)
"""

STORE_TICKET_SQL = over_wide(_TICKET_SQL + "SELECT * FROM ticket")

TOP_TICKET_STORES_SQL = over_wide(_TICKET_SQL + "SELECT * FROM ticket ORDER BY avg_ticket DESC NULLS LAST, "
                                  "store_nbr LIMIT 10")

BOTTOM_TICKET_STORES_SQL = over_wide(_TICKET_SQL + "SELECT * FROM ticket ORDER BY avg_ticket ASC NULLS LAST, "
                                     "store_nbr LIMIT 10")

TRANSACTIONS_SALES_CORR_SQL = over_wide(_TICKET_SQL + f"SELECT {pearson_sql('total_sales', 'total_transactions')} "
                                        "AS correlation FROM ticket")

STORE_TICKET_MONTHLY_SQL = """
WITH daily AS (SELECT store_nbr, date, SUM(CAST(sales AS DECIMAL(38,6))) AS s
               FROM (SELECT DISTINCT * FROM store_sales) GROUP BY store_nbr, date),
tickets AS (SELECT store_nbr, date, SUM(transactions) AS tx
            FROM (SELECT DISTINCT * FROM store_transactions) GROUP BY store_nbr, date),
monthly AS (
  SELECT d.store_nbr, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
         CAST(COALESCE(SUM(d.s), 0) AS DOUBLE) AS total_sales, CAST(COALESCE(SUM(t.tx), 0) AS BIGINT) AS total_transactions
  FROM daily d LEFT JOIN tickets t ON d.store_nbr = t.store_nbr AND d.date = t.date
  GROUP BY 1, 2, 3)
SELECT *, total_sales / NULLIF(CAST(total_transactions AS DOUBLE), 0) AS avg_ticket FROM monthly"""


def store_transactions_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, names=("store_sales", "store_transactions"))
    return store_transactions_filled(t["store_sales"], t["store_transactions"])


STORE_TRANSACTIONS_FILLED_SQL = """
WITH counts AS (
  SELECT store_nbr, date, CAST(sum(transactions) AS DOUBLE) AS known FROM (SELECT DISTINCT * FROM store_transactions) GROUP BY ALL
),
days AS (
  SELECT store_nbr, date, known, row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS i
  FROM (SELECT store_nbr, date FROM store_sales UNION SELECT store_nbr, date FROM store_transactions) LEFT JOIN counts USING (store_nbr, date)
),
near AS (
  SELECT *, max(CASE WHEN known IS NOT NULL THEN i END) OVER (PARTITION BY store_nbr ORDER BY i) AS i0,
    min(CASE WHEN known IS NOT NULL THEN i END) OVER (PARTITION BY store_nbr ORDER BY i DESC) AS i1
  FROM days
)
SELECT n.store_nbr, n.date,
  CASE WHEN n.known IS NOT NULL THEN n.known WHEN i0 IS NULL THEN b.known WHEN i1 IS NULL THEN a.known
       ELSE a.known + (b.known - a.known) * (n.i - i0) / (i1 - i0) END AS transactions,
  n.known IS NULL AND (i0 IS NOT NULL OR i1 IS NOT NULL) AS is_filled
FROM near n LEFT JOIN days a ON a.store_nbr = n.store_nbr AND a.i = i0 LEFT JOIN days b ON b.store_nbr = n.store_nbr AND b.i = i1
"""

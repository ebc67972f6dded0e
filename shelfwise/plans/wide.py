"""Consolidation: the cleaned fact table joined with stores, tickets, oil and holidays.

Every join is a left join that keeps all fact rows and repeats a row once
per match, so a date with n calendar rows yields n copies of each fact row
(a repeated store, store-day or oil date does the same). The analyses count
those copies on purpose.

No join carries a broadcast hint: the planner broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, adaptive
execution re-checks that against the real size at run time, and larger sides
take a sort-merge join (with skewed partitions split). The multiplying
holiday join comes last so earlier joins see the fewest rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import exact_total
from shelfwise.plans.clean import CLEAN_TABLES_SQL_CTES, clean_tables, read_clean_tables
from shelfwise.sources.schemas import WIDE_COLUMNS
from shelfwise.sources.tables import read_tables


def _joined(facts: DataFrame, cleaned: dict[str, DataFrame], lay_out: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    holidays = cleaned["holiday_events"].withColumnRenamed("type", "type_right")
    return (lay_out(facts.join(cleaned["store_transactions"], ["store_nbr", "date"], "left"))
            .join(cleaned["stores"], "store_nbr", "left")
            .join(cleaned["oil_prices"], "date", "left")
            .join(holidays, "date", "left"))


def consolidate(cleaned: dict[str, DataFrame], lay_out: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The wide table, with the holiday ``type`` renamed ``type_right``.

    ``lay_out`` may partition the fact rows anew. It gets them before stores, oil and holidays are
    joined, so that their long texts and the copies they make need not move.
    """
    return _joined(cleaned["store_sales"], cleaned, lay_out).select(*WIDE_COLUMNS)


def consolidate_store_days(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The wide table summed per store and day before the joins.

    Every join is on store and date, so all fact rows of a store-day match the same rows. Summing
    them first moves one row per store-day through the joins instead of one per product family.
    ``sales`` is their exact total, ``n_sales`` the number of known sales in it and ``n_rows`` the
    number of fact rows. Analyses that need no id, family or promotion give the same results on it.
    """
    facts = cleaned["store_sales"].groupBy("store_nbr", "date").agg(
        exact_total("sales").alias("sales"), F.count("sales").alias("n_sales"), F.count(F.lit(1)).alias("n_rows"))
    return _joined(facts, cleaned)


def mean_sales(wide: DataFrame) -> Column:
    """Mean of the known sales of a group, over fact rows or store-days."""
    known = F.sum("n_sales") if "n_sales" in wide.columns else F.count("sales")
    return F.try_divide(exact_total("sales").cast("double"), known)


def mean_over_rows(wide: DataFrame, value: str) -> Column:
    """Mean of ``value`` in which each fact row weighs the same, over fact rows or store-days."""
    rows = F.col("n_rows") if "n_rows" in wide.columns else F.lit(1)
    return F.try_divide(F.sum(F.col(value) * rows), F.sum(F.when(F.col(value).isNotNull(), rows)))


def wide_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw tables, clean and consolidate them, lazily."""
    return consolidate(clean_tables(read_tables(spark, source_dir)))


def store_days_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw tables, clean them and consolidate them per store and day, lazily."""
    return consolidate_store_days(clean_tables(read_tables(spark, source_dir)))


def wide_from_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Consolidate cleaned tables saved by the cleaning stage."""
    return consolidate(read_clean_tables(spark, clean_dir))


def write_wide(wide: DataFrame, path: str) -> None:
    """Save the wide table as Parquet, replacing earlier output."""
    wide.write.mode("overwrite").parquet(path)


# DuckDB statement of the wide table, as common table expressions over the raw tables.
WIDE_TABLE_SQL_CTES = CLEAN_TABLES_SQL_CTES + """,
wide AS (
  SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion,
         st.city, st.state, st.type, st.cluster,
         t.transactions,
         o.dcoilwtico,
         h.type AS type_right, h.locale, h.locale_name, h.description, h.transferred
  FROM clean_sales s
  LEFT JOIN clean_stores st ON s.store_nbr = st.store_nbr
  LEFT JOIN clean_transactions t ON s.store_nbr = t.store_nbr AND s.date = t.date
  LEFT JOIN clean_oil o ON s.date = o.date
  LEFT JOIN clean_holidays h ON s.date = h.date
)
"""


def over_wide(select_sql: str) -> str:
    """A statement that reads the wide table ``wide`` defined from the raw tables."""
    return f"WITH {WIDE_TABLE_SQL_CTES}\n{select_sql}"


CONSOLIDATE_WIDE_SQL = over_wide("SELECT * FROM wide")

"""Upkeep of the saved wide table and its results as sales arrive, without reprocessing what is there.

An arrival costs its own rows: those with unseen ids are joined with the side tables and appended to
their months, and their roll-ups are kept beside those of earlier arrivals. The nineteen results come
from the roll-ups of all arrivals together, so old wide rows are never read again.

An arrival counts once its name stands in the list of arrivals, which is written last. What an
interrupted one left behind is not read, and the same rows can simply be delivered again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exprs import exact_sum
from shelfwise.plans.bundle import write_results
from shelfwise.plans.clean import clean_tables, read_clean_table, write_clean_tables
from shelfwise.plans.rollups import all_rollups, merged_rollups
from shelfwise.plans.wide import consolidate, over_wide
from shelfwise.session import saved
from shelfwise.sources.schemas import TABLE_NAMES

SIDE_TABLES = tuple(n for n in TABLE_NAMES if n != "store_sales")
PLACE = ("year", "month", "arrival")


def unseen(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``rows`` whose id is not in ``known``.

    Ids take little room in a file and much in memory, so going by file size the planner would broadcast
    millions of them through Spark's driver. The hint has both sides shuffled instead.
    """
    return rows.join(known.hint("merge"), "id", "left_anti")


@dataclass(frozen=True)
class KeptWide:
    """A wide table kept up to date under the folder ``root``. One process at a time may add to it."""

    spark: SparkSession
    root: str

    def start(self, side_tables: dict[str, DataFrame]) -> None:
        """Begin with no arrivals, and clean and save the four tables that each will be joined with. Fails if there are arrivals."""
        self.spark.createDataFrame([], "arrival STRING").write.parquet(f"{self.root}/arrivals")
        write_clean_tables(clean_tables({n: side_tables[n] for n in SIDE_TABLES}), f"{self.root}/clean")

    def _arrivals(self) -> DataFrame:
        return self.spark.read.schema("arrival STRING").parquet(f"{self.root}/arrivals")

    def _kept(self, name: str) -> DataFrame:
        """Rows of complete arrivals."""
        return self.spark.read.parquet(f"{self.root}/{name}").join(self._arrivals(), "arrival", "left_semi")

    def wide(self) -> DataFrame:
        """The wide table so far, with the ``year``, ``month`` and ``arrival`` of each row. Fails before the first arrival."""
        return self._kept("wide")

    def add(self, sales: DataFrame) -> bool:
        """Bring the wide table up to date with arrived ``sales``; False if all their ids were there already.

        Rows equal in id are copies. Only the ids of the months that ``sales`` touches are read.
        """
        place = {"year": F.year("date"), "month": F.month("date")}
        rows = saved(self.spark, sales.distinct().withColumns(place), "arrived-sales")
        if not self._arrivals().isEmpty():
            touched = [r[0] for r in rows.select(F.col("year") * 12 + F.col("month")).distinct().collect()]  # bounded by the calendar
            known = self.wide().where((F.col("year") * 12 + F.col("month")).isin(touched)).select("id")
            rows = saved(self.spark, unseen(rows, known), "new-sales")
        if rows.isEmpty():
            return False

        name = uuid.uuid4().hex
        sides = {n: read_clean_table(self.spark, f"{self.root}/clean", n) for n in SIDE_TABLES}
        new = consolidate({"store_sales": rows.drop(*place), **sides}).withColumns({**place, "arrival": F.lit(name)})
        # Even file sizes, also when one month holds most of the rows.
        (new.hint("rebalance", F.col("year"), F.col("month"))
         .write.mode("append").partitionBy(*PLACE).parquet(f"{self.root}/wide"))
        arrived = self.spark.read.parquet(f"{self.root}/wide").where(F.col("arrival") == name)
        all_rollups(arrived).withColumn("arrival", F.lit(name)).write.mode("append").partitionBy("arrival").parquet(f"{self.root}/rollups")
        self.spark.createDataFrame([(name,)], "arrival STRING").coalesce(1).write.mode("append").parquet(f"{self.root}/arrivals")
        return True

    def write_results(self) -> DataFrame:
        """Replace the nineteen saved results by those of the wide table so far; return (result_name, row_count)."""
        return write_results(self.spark, merged_rollups(self._kept("rollups")), f"{self.root}/results")

    def months(self) -> DataFrame:
        """(year, month, wide_rows, total_sales) of the wide table so far."""
        return self.wide().groupBy("year", "month").agg(F.count(F.lit(1)).alias("wide_rows"), exact_sum("sales").alias("total_sales"))


WIDE_MONTHS_SQL = over_wide("""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS wide_rows,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_sales
FROM wide GROUP BY ALL
""")

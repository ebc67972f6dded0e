"""The nineteen business results from three shared roll-ups of the wide table.

Sales are summed as exact decimals, so partial sums and counts add up to the
same totals and means as a pass over every wide row. One grouping-sets
aggregation reads the wide table once and yields three roll-ups:

- month roll-up: (family, year, month, national-holiday flag, promotion count)
- store-day roll-up: (store_nbr, city, state, date, transactions)
- family-day roll-up: (family, date) with whether any row that day is flagged

Each roll-up is saved as Parquet in a scratch folder under the shared
checkpoint root, which also cuts the lineage, and the results are small
queries over them. The functions in ``plans.sales``, ``plans.holidays`` and the
other analysis modules compute the same results straight from wide rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import decimal_zero, exact_total, national_holiday, pct_change, pearson, safe_ratio
from shelfwise.operators.ranking import bottom_k_listed_high_to_low, top_k
from shelfwise.operators.timeseries import event_offsets, lagged_pairs
from shelfwise.plans.holidays import WINDOW_OFFSETS
from shelfwise.plans.oil import LAGS
from shelfwise.session import scratch_dir


# The three grouping sets over the wide table, by name.
ROLLUP_SETS = {
    "month": ("family", "year", "month", "_flag", "onpromotion"),
    "store_day": ("store_nbr", "city", "state", "date", "transactions"),
    "family_day": ("family", "date"),
}
_KEYS = ("family", "year", "month", "_flag", "onpromotion", "store_nbr", "city", "state", "date", "transactions")


def _set_id(keys: Sequence[str]) -> int:
    """grouping_id() of a grouping set: one bit per key column left out, first column highest."""
    return sum(1 << (len(_KEYS) - 1 - i) for i, c in enumerate(_KEYS) if c not in keys)


def all_rollups(wide: DataFrame) -> DataFrame:
    """The three roll-ups in one pass: a single scan and one shuffle of partial aggregates.

    Each row carries ``_set``, the grouping id of its grouping set.
    """
    base = wide.select(*[c for c in _KEYS if c not in ("year", "month", "_flag")],
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       national_holiday().alias("_flag"), national_holiday().alias("_flag_value"),
                       "sales", "dcoilwtico")
    return base.groupingSets([list(keys) for keys in ROLLUP_SETS.values()], *_KEYS).agg(
        exact_total("sales").alias("_total"), F.count("sales").alias("_n"),
        F.sum("dcoilwtico").alias("_oil_sum"), F.count("dcoilwtico").alias("_oil_n"),
        F.max("_flag_value").alias("_flagged"), F.grouping_id().alias("_set"))


def split_rollups(rollups: DataFrame) -> dict[str, DataFrame]:
    """The roll-up rows of each grouping set, with that set's key columns."""
    measures = {"month": ("_total", "_n", "_oil_sum", "_oil_n"),
                "store_day": ("_total", "_n", "_oil_sum", "_oil_n"),
                "family_day": ("_total", "_n", "_flagged")}
    return {name: rollups.where(F.col("_set") == _set_id(keys)).select(*keys, *measures[name])
            for name, keys in ROLLUP_SETS.items()}


def _total(when: Column | None = None) -> Column:
    part = F.col("_total") if when is None else F.when(when, F.col("_total"))
    return F.coalesce(F.sum(part), decimal_zero()).cast("double")


def _mean(when: Column | None = None) -> Column:
    total = F.col("_total") if when is None else F.when(when, F.col("_total"))
    n = F.col("_n") if when is None else F.when(when, F.col("_n"))
    return F.try_divide(F.sum(total).cast("double"), F.sum(n))


def _oil_mean() -> Column:
    return F.try_divide(F.sum("_oil_sum"), F.sum("_oil_n"))


def results_from_rollups(month: DataFrame, store_day: DataFrame, family_day: DataFrame,
                         k: int = 10, first_year: int = 2015, last_year: int = 2016) -> dict[str, DataFrame]:
    """The nineteen results, keyed by name, from the three roll-ups."""
    out: dict[str, DataFrame] = {}
    flag = F.col("_flag")
    out["sales_by_family"] = (month.groupBy("family").agg(_total().alias("total_sales"))
                              .orderBy(F.desc("total_sales"), F.asc("family")))
    stores = store_day.groupBy("store_nbr").agg(_total().alias("total_sales"))
    out["top_stores"] = top_k(stores, [F.desc("total_sales"), F.asc("store_nbr")], k)
    out["bottom_stores"] = bottom_k_listed_high_to_low(stores, "total_sales", "store_nbr", k)
    for key, name in (("city", "avg_sales_by_city"), ("state", "avg_sales_by_state")):
        out[name] = (store_day.groupBy(key).agg(_mean().alias("avg_sales"))
                     .orderBy(F.desc_nulls_last("avg_sales"), F.asc(key)))
    out["sales_by_year"] = month.groupBy("year").agg(_total().alias("total_sales")).orderBy("year")
    out["sales_by_month"] = (month.groupBy("year", "month").agg(_total().alias("total_sales"))
                             .orderBy("year", "month"))
    out["holiday_vs_normal"] = month.groupBy(flag.alias("is_national_holiday")).agg(_mean().alias("avg_sales"))

    anchors = family_day.where(F.col("_flagged")).select("date").distinct()
    days = event_offsets(anchors, offsets=WINDOW_OFFSETS).select("date", "day_offset")
    out["holiday_window_by_family"] = (family_day.join(days, "date").groupBy("family", "day_offset")
                                       .agg(_mean().alias("avg_sales")).orderBy("family", "day_offset"))
    out["holiday_sensitivity"] = (month.groupBy("family").agg(
        _mean(flag).alias("holiday_avg"), _mean(~flag).alias("normal_avg"))
        .withColumn("pct_change", pct_change("holiday_avg", "normal_avg"))
        .orderBy(F.desc_nulls_last("pct_change"), F.asc("family")))

    levels = month.groupBy("family", "onpromotion").agg(_mean().alias("_avg"))
    values = [r[0] for r in levels.where(F.col("onpromotion").isNotNull()).select("onpromotion")
              .distinct().orderBy("onpromotion").collect()]
    out["promotion_level_pivot"] = levels.groupBy("family").pivot("onpromotion", values).agg(F.first("_avg"))
    promo, none = F.col("onpromotion") > 0, F.col("onpromotion") == 0
    out["promotion_uplift"] = (month.groupBy("family").agg(
        _mean(promo).alias("promo_avg"), _mean(none).alias("no_promo_avg"))
        .withColumn("pct_change", pct_change("promo_avg", "no_promo_avg"))
        .orderBy(F.desc_nulls_last("pct_change"), F.asc("family")))

    monthly = month.groupBy("year", "month").agg(_total().alias("total_sales"),
                                                 _oil_mean().alias("avg_oil_price"))
    out["oil_sales_monthly"] = monthly.orderBy("year", "month")
    out["oil_sales_corr"] = monthly.agg(pearson("total_sales", "avg_oil_price").alias("correlation")).coalesce(1)
    period = monthly.where(F.col("year").between(first_year, last_year))
    pairs = lagged_pairs(period, "total_sales", "avg_oil_price", ["year", "month"], LAGS)
    found = pairs.groupBy("lag_months").agg(pearson("total_sales", "avg_oil_price").alias("correlation"))
    every_lag = month.sparkSession.createDataFrame([(int(k_),) for k_ in LAGS], "lag_months int")
    out["oil_lag_corr"] = every_lag.join(found, "lag_months", "left").orderBy("lag_months")
    city_months = store_day.groupBy("city", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        _total().alias("total_sales"), _oil_mean().alias("avg_oil_price"))
    out["oil_corr_by_city"] = (city_months.groupBy("city")
                               .agg(pearson("total_sales", "avg_oil_price").alias("correlation"))
                               .orderBy(F.asc_nulls_last("correlation"), F.asc("city")))
    ticket = store_day.groupBy("store_nbr").agg(
        _total().alias("total_sales"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("total_transactions"))
    ticket = ticket.withColumn("avg_ticket", safe_ratio("total_sales", "total_transactions"))
    out["store_ticket"] = ticket
    out["top_ticket_stores"] = top_k(ticket, [F.desc_nulls_last("avg_ticket"), F.asc("store_nbr")], k)
    out["bottom_ticket_stores"] = top_k(ticket, [F.asc_nulls_last("avg_ticket"), F.asc("store_nbr")], k)
    return out


def merged_rollups(parts: DataFrame) -> DataFrame:
    """Roll-ups of several parts of the wide table as one, in the form of :func:`all_rollups`."""
    return parts.groupBy(*_KEYS, "_set").agg(
        F.sum("_total").cast(parts.schema["_total"].dataType).alias("_total"), F.sum("_n").alias("_n"),
        F.sum("_oil_sum").alias("_oil_sum"), F.sum("_oil_n").alias("_oil_n"), F.max("_flagged").alias("_flagged"))


def saved_rollups(rollups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The month, store-day and family-day roll-ups, computed in one pass and saved as Parquet
    (one folder per grouping set) in a fresh scratch folder."""
    spark = rollups.sparkSession
    folder = scratch_dir(spark, "rollups")
    rollups.write.partitionBy("_set").parquet(folder)
    parts = split_rollups(spark.read.parquet(folder))
    return parts["month"], parts["store_day"], parts["family_day"]

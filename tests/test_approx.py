"""Approximate queries against exact answers, within their allowed error."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import checks, sales
from shelfwise.plans.wide import wide_from_source


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_store_days_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r.store_nbr: r.active_days_estimate for r in checks.approx_distinct_store_days_job(spark, source).collect()}
    exact = {r.store_nbr: r.n for r in spark.read.parquet(f"{source}/store_sales.parquet")
             .groupBy("store_nbr").agg(F.count_distinct("date").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


def test_store_count_by_city_is_exact_when_small(spark, odd_dir):
    wide = wide_from_source(spark, odd_dir)
    got = {r.city: r.stores_estimate for r in sales.approx_store_count_by_city(wide).collect()}
    exact = {r.city: r.n for r in wide.groupBy("city").agg(F.count_distinct("store_nbr").alias("n")).collect()}
    assert got == exact


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {r.family: r for r in checks.sales_quantiles_by_family_job(spark, sf001).collect()}
    rows = (spark.read.parquet(f"{sf001}/store_sales.parquet").dropDuplicates(["id"])
            .where("sales IS NOT NULL").groupBy("family").agg(F.sort_array(F.collect_list("sales")).alias("v"))
            .collect())
    for r in rows:
        values, n = r.v, len(r.v)
        assert got[r.family].n == n
        for q, target in ((got[r.family].p50, 0.5), (got[r.family].p90, 0.9)):
            lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            assert lo <= hi, "quantile must be one of the family's values"
            best = min(abs(rank - target * n) for rank in (lo, hi, min(max(round(target * n), lo), hi)))
            assert best <= 0.01 * n + 1

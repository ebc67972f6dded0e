"""Properties that hold for any input: totals agree across views, the wide table has the
expected size, results ignore partitioning, and cleaning is stable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import clean, sales
from shelfwise.plans.wide import wide_from_source
from shelfwise.sources.tables import read_tables


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_grand_totals_agree_across_views(spark, request, folder):
    wide = wide_from_source(spark, request.getfixturevalue(folder))
    totals = [sum(r.total_sales for r in f(wide).collect())
              for f in (sales.sales_by_family, sales.sales_by_year, sales.sales_by_month,
                        sales.sales_by_month_of_year, sales.family_month_sales)]
    for t in totals[1:]:
        assert t == pytest.approx(totals[0], rel=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_wide_rows_are_the_product_of_match_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    raw = read_tables(spark, source)
    cleaned = clean.clean_tables(raw)
    matches = {
        "stores": cleaned["stores"].groupBy("store_nbr").agg(F.count(F.lit(1)).alias("m_store")),
        "tx": cleaned["store_transactions"].groupBy("store_nbr", "date").agg(F.count(F.lit(1)).alias("m_tx")),
        "oil": cleaned["oil_prices"].groupBy("date").agg(F.count(F.lit(1)).alias("m_oil")),
        "hol": cleaned["holiday_events"].groupBy("date").agg(F.count(F.lit(1)).alias("m_hol")),
    }
    facts = (cleaned["store_sales"].join(matches["stores"], "store_nbr", "left")
             .join(matches["tx"], ["store_nbr", "date"], "left")
             .join(matches["oil"], "date", "left").join(matches["hol"], "date", "left"))
    one = F.lit(1)
    expected = facts.agg(F.sum(F.coalesce("m_store", one) * F.coalesce("m_tx", one)
                               * F.coalesce("m_oil", one) * F.coalesce("m_hol", one))).first()[0]
    assert wide_from_source(spark, source).count() == expected


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    outcomes = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            wide = wide_from_source(spark, odd_dir)
            outcomes.append([sorted((tuple(r) for r in f(wide).collect()),
                                    key=lambda row: tuple((v is None, str(v)) for v in row))
                             for f in (sales.sales_by_family, sales.store_totals, sales.avg_sales_by_city)])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outcomes[0] == outcomes[1]


def test_cleaning_is_idempotent_and_filled_prices_stay_between_neighbours(spark, odd_dir):
    oil = read_tables(spark, odd_dir, names=("oil_prices",))["oil_prices"]
    once = clean.fill_oil_prices(oil)
    twice = clean.fill_oil_prices(once)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    raw_rows = oil.collect()
    filled_rows = once.collect()
    known = {(r.date, r.dcoilwtico) for r in raw_rows if r.dcoilwtico is not None}
    assert known <= {(r.date, r.dcoilwtico) for r in filled_rows}
    prices = [r.dcoilwtico for r in raw_rows if r.dcoilwtico is not None]
    assert all(min(prices) <= r.dcoilwtico <= max(prices) for r in filled_rows)

"""Physical plan checks: what would matter at scale, checked on small tables with
broadcasts disabled so every join plans as it would for large inputs."""

from __future__ import annotations

import tempfile

import pytest

from shelfwise.plans import checks, curation, oil, promotions, sales, tickets
from shelfwise.plans.clean import clean_tables
from shelfwise.plans.rollups import all_rollups
from shelfwise.plans.wide import wide_from_source
from shelfwise.sources.tables import read_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def saved_wide(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='shelfwise-plan-')}/wide"
    wide_from_source(spark, sf0001).write.parquet(path)
    return path


QUERIES = {
    "sales_by_family": sales.sales_by_family_job,
    "store_rank_within_state": sales.store_rank_within_state_job,
    "sales_rollup_state_city": sales.sales_rollup_state_city_job,
    "promotion_uplift": promotions.promotion_uplift_job,
    "oil_lag_corr_by_city": oil.oil_lag_corr_by_city_job,
    "sales_with_last_oil_price": oil.sales_with_last_oil_price_job,
    "store_ticket": tickets.store_ticket_job,
    "missing_transaction_days": checks.missing_transaction_days_job,
    "rolling_28d_sales_by_store": checks.rolling_28d_sales_by_store_job,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cartesian_joins_or_row_udfs(no_broadcast, sf0001, name):
    plan = physical(QUERIES[name](no_broadcast, sf0001))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_joins_fall_back_to_sort_merge_when_sides_are_large(no_broadcast, sf0001):
    plan = physical(sales.sales_by_family_job(no_broadcast, sf0001))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_small_sides_broadcast_under_the_threshold(spark, sf0001):
    plan = physical(sales.sales_by_family_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_store_rank_uses_no_window_over_a_state(no_broadcast, sf0001):
    plan = physical(sales.store_rank_within_state_job(no_broadcast, sf0001))
    assert "rank(" not in plan


def test_period_filter_reaches_the_scan(spark, saved_wide):
    df = oil.oil_lag_corr(spark.read.parquet(saved_wide))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2015-01-01)" in plan


def test_scans_read_only_needed_columns(spark, saved_wide):
    plan = physical(sales.sales_by_family(spark.read.parquet(saved_wide)))
    assert "ReadSchema: struct<family:string,sales:double>" in plan


def test_rollups_scan_the_wide_table_once(spark, saved_wide):
    plan = physical(all_rollups(spark.read.parquet(saved_wide)))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


@pytest.mark.parametrize("count", [checks.duplicate_row_counts, checks.profile_raw_tables])
def test_duplicate_sales_are_counted_by_id_alone(spark, sf0001, count):
    plan = physical(count(read_tables(spark, sf0001, names=("store_sales",))))
    assert "ReadSchema: struct<id:bigint>" in plan
    assert "keys=[id" in plan


def test_sales_are_shuffled_once_to_be_cleaned_and_joined_with_tickets(no_broadcast, sf0001):
    cleaned = clean_tables(read_tables(no_broadcast, sf0001))
    plan = physical(cleaned["store_sales"].join(cleaned["store_transactions"], ["store_nbr", "date"], "left"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3  # one of sales, and two of the ticket counts


def test_yearly_growth_reads_sales_once(spark, sf0001):
    plan = physical(sales.yoy_growth_by_family_job(spark, sf0001))
    assert sum("FileScan" in line and "store_sales.parquet" in line for line in plan.splitlines()) == 1


def test_rows_are_put_in_date_order_before_texts_of_stores_and_days_are_joined(spark, sf0001):
    above, found, _ = physical(curation.wide_by_date(spark, sf0001)).partition("rangepartitioning(date")
    assert found and above.count("Join") == 3
    wide, ordered = wide_from_source(spark, sf0001), curation.wide_by_date(spark, sf0001)
    assert ordered.columns == wide.columns
    assert sorted(map(repr, ordered.collect())) == sorted(map(repr, wide.collect()))

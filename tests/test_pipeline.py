"""The staged job: file round trips, failure rules, restarts and saved outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from shelfwise.plans import curation
from shelfwise.plans.bundle import BUNDLE_RESULTS, DIRECT_RESULTS, read_bundle, write_analysis_bundle
from shelfwise.plans.clean import clean_tables
from shelfwise.plans.wide import wide_from_source
from shelfwise.sources.schemas import TABLE_NAMES
from tests.helpers import assert_same_rows, spark_rows

PASSWORD_ENV = "SHELFWISE_TEST_DB_PASSWORD"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="shelfwise-test-")


def write_csv(spark, source_dir, csv_dir):
    for name in TABLE_NAMES:
        (spark.read.parquet(f"{source_dir}/{name}.parquet").coalesce(1).write
         .option("header", True).option("escape", '"').option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{csv_dir}/{name}.csv"))
    return csv_dir


def table_rows(spark, path):
    return spark_rows(spark.read.parquet(path))


def test_saved_results_equal_the_direct_computation(spark, odd_dir):
    """The roll-up path gives every result exactly as a pass over all wide rows does."""
    wide = wide_from_source(spark, odd_dir)
    folder = fresh_dir()
    counts = {r.result_name: r.row_count for r in write_analysis_bundle(spark, wide, folder).collect()}
    assert set(counts) == set(BUNDLE_RESULTS) and counts["oil_sales_corr"] == 1
    reloaded = read_bundle(spark, folder)
    for name in BUNDLE_RESULTS:
        direct = DIRECT_RESULTS[name](wide)
        assert reloaded[name].columns == direct.columns, name
        exact = not name.startswith("oil_")
        assert_same_rows(spark_rows(reloaded[name]), spark_rows(direct), rel=0 if exact else 1e-12)
        assert counts[name] == len(spark_rows(direct))


def test_wide_by_month_round_trip(spark, sf0001):
    wide = wide_from_source(spark, sf0001)
    path = f"{fresh_dir()}/w"
    per_month = curation.write_wide_by_month(wide, path)
    assert sum(r.rows for r in per_month.collect()) == wide.count()
    back = spark.read.parquet(path).drop("year", "month").select(*wide.columns)
    assert_same_rows(spark_rows(back), spark_rows(wide), rel=0)


def test_merge_batches_match_latest_id_per_key(spark, odd_dir, duck_odd):
    sales = spark.read.parquet(f"{odd_dir}/store_sales.parquet")
    expected = duck_odd.execute(
        "SELECT DISTINCT * FROM store_sales s WHERE id = (SELECT max(id) FROM store_sales t "
        "WHERE t.date = s.date AND t.store_nbr = s.store_nbr AND t.family = s.family)").fetchall()
    for n in (1, 3):
        target, batches = f"{fresh_dir()}/t", curation.id_batches(sales, n)
        for batch in batches:
            curation.merge_sales_batch(spark, batch, target)
        assert_same_rows(spark_rows(curation.current_sales(spark, target)), expected, rel=0)
        stored = spark.read.parquet(target).count()
        for batch in reversed(batches):  # merged before: nothing changes, on disk either
            curation.merge_sales_batch(spark, batch, target)
        assert spark.read.parquet(target).count() == stored
        assert_same_rows(spark_rows(curation.current_sales(spark, target)), expected, rel=0)
        curation.compact_sales(spark, target, f"{target}-compact")
        assert spark.read.parquet(f"{target}-compact").count() == len(expected)



def test_quarantine_lists_each_failed_check(spark, odd_dir, duck_odd):
    t = {n: spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in ("store_sales", "stores")}
    got = curation.quarantine_invalid_rows(t["store_sales"], t["stores"], f"{fresh_dir()}/q")
    from shelfwise.plans.checks import INVALID_SALES_ROWS_SQL
    assert_same_rows(spark_rows(got), duck_odd.execute(INVALID_SALES_ROWS_SQL).fetchall(), rel=0)

"""Hand-computed results on a tiny set of tables that exercises the tricky rules:
holiday fan-out, positional interpolation, the per-row holiday flag, the
asymmetric ticket and null handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import clean, oil, promotions, sales, tickets
from shelfwise.plans.checks import duplicate_row_counts, null_counts_by_column, profile_raw_tables, sales_ewma_by_store
from shelfwise.plans.wide import consolidate
from shelfwise.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up stores, prices and holidays, small enough to work every result out by hand.
    rows = {
        "store_sales": [
            (1, D(2015, 12, 24), 1, "A", 10.0, 0), (1, D(2015, 12, 24), 1, "A", 10.0, 0),
            (2, D(2015, 12, 25), 1, "A", 20.0, 2), (3, D(2015, 12, 26), 1, "A", 30.0, 0),
            (4, D(2015, 12, 28), 1, "A", 40.0, 1), (5, D(2015, 12, 25), 2, "B", 6.0, 0),
            (6, D(2015, 12, 26), 2, "B", 0.0, 0), (7, D(2015, 12, 28), 2, "B", 4.0, 0)],
        "stores": [(1, "Northtown", "North", "D", 1), (2, "Peñaville", "South", "B", 2)],
        "store_transactions": [(D(2015, 12, 24), 1, 5), (D(2015, 12, 25), 1, 10), (D(2015, 12, 28), 1, 10)],
        "oil_prices": [(D(2015, 12, 23), None), (D(2015, 12, 24), 30.0), (D(2015, 12, 25), None),
                       (D(2015, 12, 28), 40.0), (D(2015, 12, 29), None)],
        "holiday_events": [
            (D(2015, 12, 25), "Holiday", "National", "Country", "Feast", False),
            (D(2015, 12, 25), "Holiday", "Local", "Northtown", 'Town "big" day, east', False),
            (D(2015, 12, 26), "Work Day", "National", "Country", "Make-up day", False),
            (D(2015, 12, 28), "Holiday", "National", "Country", "Moved", True)],
    }
    return {name: spark.createDataFrame(rows[name], schemas.RAW_SCHEMAS[name]).coalesce(1) for name in rows}


@pytest.fixture(scope="module")
def wide(raw):
    return consolidate(clean.clean_tables(raw)).cache()


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_duplicates_count_every_copy(raw):
    got = as_dict(duplicate_row_counts(raw), "table_name", "duplicated_rows", "surplus_rows")
    assert got["store_sales"] == (2, 1)
    assert got["stores"] == (0, 0)


def test_oil_interpolates_by_position_then_fills_edges(raw):
    filled = clean.fill_oil_prices(raw["oil_prices"]).orderBy("date").collect()
    assert [r.dcoilwtico for r in filled] == [30.0, 30.0, 35.0, 40.0, 40.0]


def test_profile_and_null_counts(raw):
    got = {r.table_name: r for r in profile_raw_tables(raw).collect()}
    sold, prices = got["store_sales"], got["oil_prices"]
    assert (sold.row_count, sold.column_count, sold.duplicates) == (8, 6, 2)
    assert (sold.date_min, sold.date_max, prices.date_min) == ("2015-12-24", "2015-12-28", None)
    assert (sold.types["date"], sold.types["sales"], sold.types["family"]) == ("date", "double", "string")
    assert set(sold.nulls.values()) == {0} and prices.nulls == {"date": 0, "dcoilwtico": 3}
    counts = {(r.table_name, r.column_name): (r.null_count, r.row_count) for r in null_counts_by_column(raw).collect()}
    assert len(counts) == 22
    assert {k: v for k, v in counts.items() if v[0]} == {("oil_prices", "dcoilwtico"): (3, 5)}


def test_cleaning_report_and_null_audit(spark, raw, tmp_path):
    # One store loses its city, which cleaning leaves as it is.
    given = raw | {"stores": raw["stores"].withColumn("city", F.when(F.col("store_nbr") == 1, F.col("city")))}
    report = {r[0]: tuple(r)[1:] for r in clean.run_clean(spark, given, str(tmp_path)).select(
        "table_name", "rows_before", "rows_after", "rows_removed", "nulls_imputed").collect()}
    assert report == {"store_sales": (8, 7, 1, 0), "stores": (2, 2, 0, 0), "store_transactions": (3, 3, 0, 0),
                      "oil_prices": (5, 5, 0, 3), "holiday_events": (4, 4, 0, 0)}
    audit = {(r.table_name, r.column_name): r.null_count for r in spark.read.json(f"{tmp_path}/_null_audit").collect()}
    assert len(audit) == 22 and {k: n for k, n in audit.items() if n} == {("stores", "city"): 1}


def test_smoothed_sales_follow_the_recurrence(raw):
    got = {(r.store_nbr, r.date.day): r.smoothed for r in sales_ewma_by_store(raw["store_sales"], alpha=0.5).collect()}
    assert got == pytest.approx({(1, 24): 10.0, (1, 25): 15.0, (1, 26): 22.5, (1, 28): 31.25, (2, 25): 6.0, (2, 26): 3.0, (2, 28): 3.5})


def test_wide_table_keeps_fanout_and_null_oil(wide):
    assert wide.count() == 9
    assert wide.where("dcoilwtico IS NULL").count() == 2
    assert wide.columns == list(schemas.WIDE_COLUMNS)


def test_sales_by_family_includes_fanout(wide):
    assert [tuple(r) for r in sales.sales_by_family(wide).collect()] == [("A", 120.0), ("B", 16.0)]


def test_promotion_pivot_has_a_column_per_value(wide):
    pivot = promotions.promotion_level_pivot(wide)
    assert pivot.columns == ["family", "0", "1", "2"]
    got = as_dict(pivot, "family", "0", "1", "2")
    assert got["A"] == (20.0, 40.0, 20.0)
    assert got["B"] == (4.0, None, None)


def test_promotion_uplift_nulls(wide):
    got = as_dict(promotions.promotion_uplift(wide), "family", "promo_avg", "no_promo_avg", "pct_change")
    assert got["A"] == pytest.approx((80 / 3, 20.0, 100 / 3))
    assert got["B"] == (None, 4.0, None)


def test_monthly_oil_mean_is_row_weighted(wide):
    row = oil.oil_sales_monthly(wide).collect()[0]
    assert (row.year, row.month, row.total_sales) == (2015, 12, 136.0)
    assert row.avg_oil_price == pytest.approx(250 / 7)


def test_ticket_is_asymmetric_and_null_without_transactions(wide):
    got = as_dict(tickets.store_ticket(wide), "store_nbr", "total_sales", "total_transactions", "avg_ticket")
    assert got[1] == (120.0, 25, 4.8)
    assert got[2] == (16.0, 0, None)


def test_top_and_bottom_stores(wide):
    assert [tuple(r) for r in sales.top_stores(wide, 1).collect()] == [(1, 120.0)]
    assert [tuple(r) for r in sales.bottom_stores(wide, 2).collect()] == [(1, 120.0), (2, 16.0)]

"""Corner cases of the rules, on tiny made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans import bundle, clean, oil, promotions, sales, tickets
from shelfwise.plans.wide import consolidate
from shelfwise.sources import schemas

D = dt.date


def tables(spark, **rows):
    """Raw tables from the given rows; tables not given are empty. All rows are made up."""
    return {name: spark.createDataFrame(rows.get(name, []), schemas.RAW_SCHEMAS[name]).coalesce(1)
            for name in schemas.TABLE_NAMES}


def wide_of(spark, **rows):
    return consolidate(clean.clean_tables(tables(spark, **rows)))


def test_empty_tables_give_empty_or_null_results(spark):
    wide = wide_of(spark)
    for name, fn in bundle.DIRECT_RESULTS.items():
        rows = fn(wide).collect()
        if name == "oil_lag_corr":
            assert [(r.lag_months, r.correlation) for r in rows] == [(k, None) for k in range(7)]
        elif name == "oil_sales_corr":
            assert [r.correlation for r in rows] == [None]
        else:
            assert rows == [], name


def test_all_null_prices_stay_null(spark):
    raw = tables(spark, oil_prices=[(D(2016, 1, 4), None), (D(2016, 1, 5), None), (D(2016, 1, 5), None)])
    assert [r.dcoilwtico for r in clean.oil_price_filled(raw["oil_prices"]).collect()] == [None, None]


def test_several_nulls_in_a_row_and_a_repeated_date(spark):
    raw = tables(spark, oil_prices=[(D(2016, 1, 4), 10.0), (D(2016, 1, 5), None), (D(2016, 1, 5), None),
                                    (D(2016, 1, 6), None), (D(2016, 1, 7), 50.0)])
    filled = [r.dcoilwtico for r in clean.fill_oil_prices(raw["oil_prices"]).orderBy("date", "dcoilwtico").collect()]
    assert filled == [10.0, 20.0, 30.0, 40.0, 50.0]


SALES = [(1, D(2016, 3, 1), 1, "A", 5.0, 0), (2, D(2016, 3, 1), 2, "A", 5.0, 0),
         (3, D(2016, 3, 1), 3, "A", 9.0, 0), (4, D(2016, 3, 2), 4, "B", 0.0, 0),
         (5, D(2016, 3, 2), 4, "B", 0.0, 3), (6, D(2016, 3, 2), 5, "C", None, None)]


def test_top_k_breaks_ties_on_store_and_copes_with_few_stores(spark):
    wide = wide_of(spark, store_sales=SALES)
    assert [r.store_nbr for r in sales.top_stores(wide, 2).collect()] == [3, 1]
    # Totals 5, 5, 9, 0, 0: the three smallest are 4, 5 and then 1 (the tie at 5 goes to the lower number).
    assert [r.store_nbr for r in sales.bottom_stores(wide, 3).collect()] == [1, 5, 4]
    assert len(sales.top_stores(wide, 50).collect()) == 5


def test_zero_baseline_gives_null_change(spark):
    wide = wide_of(spark, store_sales=SALES)
    got = {r.family: r for r in promotions.promotion_uplift(wide).collect()}
    assert got["B"].no_promo_avg == 0.0 and got["B"].promo_avg == 0.0 and got["B"].pct_change is None
    assert got["C"].promo_avg is None and got["C"].no_promo_avg is None


def test_store_without_transactions_has_null_ticket(spark):
    wide = wide_of(spark, store_sales=SALES, store_transactions=[(D(2016, 3, 1), 1, 4), (D(2016, 3, 1), 1, 4)])
    got = {r.store_nbr: (r.total_transactions, r.avg_ticket) for r in tickets.store_ticket(wide).collect()}
    assert got[1] == (4, 1.25)
    assert got[2] == (0, None)


def test_lags_skip_a_missing_month(spark):
    months = [D(2015, m, 15) for m in (1, 2, 3, 5, 6)]  # April is missing
    rows = [(i, d, 1, "A", float(10 * (i + 1) + (i % 2)), 0) for i, d in enumerate(months)]
    prices = [(d, float(p)) for d, p in zip(months, (3.0, 1.0, 4.0, 1.0, 5.0))]
    wide = wide_of(spark, store_sales=rows, oil_prices=prices)
    got = {r.lag_months: r.correlation for r in oil.oil_lag_corr(wide).collect()}
    assert set(got) == set(range(7))
    assert got[4] is None and got[5] is None and got[6] is None
    # Sales 10, 21, 30, 41, 50 by position; lag 1 pairs each month with the previous row's price.
    assert got[1] == pytest.approx(_corr([21.0, 30.0, 41.0, 50.0], [3.0, 1.0, 4.0, 1.0]))
    assert got[0] == pytest.approx(_corr([10.0, 21.0, 30.0, 41.0, 50.0], [3.0, 1.0, 4.0, 1.0, 5.0]))


def _corr(y, x):
    my, mx = sum(y) / len(y), sum(x) / len(x)
    sxy = sum((a - my) * (b - mx) for a, b in zip(y, x))
    sxx = sum((b - mx) ** 2 for b in x)
    syy = sum((a - my) ** 2 for a in y)
    return sxy / (sxx * syy) ** 0.5

"""Operators checked against brute-force Python on small made-up series, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.exprs import pearson
from shelfwise.operators.timeseries import fill_linear_by_position, lagged_pairs


def brute_fill(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if before and after:
            i0, i1 = before[-1], after[0]
            out.append(values[i0] + (values[i1] - values[i0]) * (i - i0) / (i1 - i0))
        elif before:
            out.append(values[before[-1]])
        elif after:
            out.append(values[after[0]])
        else:
            out.append(None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_fill_matches_brute_force_across_ranges(spark, seed, partitions):
    rng = random.Random(seed)
    n = 400
    values = [None if rng.random() < 0.35 else round(rng.uniform(10, 100), 2) for _ in range(n)]
    values[:5] = [None] * 5
    values[-4:] = [None] * 4
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos long, v double").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = [r.v for r in fill_linear_by_position(df, "v", ["pos"]).orderBy("pos").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for a, b in zip(got, brute_fill(values)):
        assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_fill_all_null_stays_null(spark):
    df = spark.createDataFrame([(i, None) for i in range(5)], "pos long, v double")
    assert [r.v for r in fill_linear_by_position(df, "v", ["pos"]).collect()] == [None] * 5


def test_fill_empty_table(spark):
    df = spark.createDataFrame([], "pos long, v double")
    assert fill_linear_by_position(df, "v", ["pos"]).count() == 0


def brute_corr(pairs):
    pairs = [(y, x) for y, x in pairs if y is not None and x is not None]
    if len(pairs) < 2:
        return None
    my = sum(y for y, _ in pairs) / len(pairs)
    mx = sum(x for _, x in pairs) / len(pairs)
    sxy = sum((y - my) * (x - mx) for y, x in pairs)
    sxx = sum((x - mx) ** 2 for _, x in pairs)
    syy = sum((y - my) ** 2 for y, _ in pairs)
    return None if sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)


def test_lagged_correlation_on_a_known_series(spark):
    x = [1, 3, 2, 5, 4]
    y = [5, 2, 6, 4, 10]
    df = spark.createDataFrame([(i, float(y[i]), float(x[i])) for i in range(5)], "t int, y double, x double")
    pairs = lagged_pairs(df, "y", "x", ["t"], range(5))
    got = {r.lag_months: r.c for r in pairs.groupBy("lag_months").agg(pearson("y", "x").alias("c")).collect()}
    assert got[0] == pytest.approx(0.106600, abs=1e-6)
    assert got[1] == pytest.approx(1.0)
    assert got[2] == pytest.approx(-0.327327, abs=1e-6)
    assert got[3] == pytest.approx(1.0)
    assert got[4] is None
    for k in range(5):
        expected = brute_corr([(y[i], x[i - k] if i - k >= 0 else None) for i in range(5)])
        assert (got[k] is None and expected is None) or got[k] == pytest.approx(expected)


def test_correlation_drops_null_pairs_and_constant_is_null(spark):
    df = spark.createDataFrame([(9.0, None), (2.0, 1.0), (3.0, 2.0), (5.0, 4.0)], "y double, x double")
    assert df.agg(pearson("y", "x")).first()[0] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "y double, x double")
    assert const.agg(pearson("y", "x")).first()[0] is None


def test_exact_sum_does_not_depend_on_partitioning(spark):
    from shelfwise.functions.exprs import exact_sum
    rng = random.Random(7)
    data = [(rng.randint(0, 3), round(rng.uniform(-50, 5000), 3)) for _ in range(3000)]
    df = spark.createDataFrame(data, "k int, v double")
    results = {tuple(sorted(tuple(r) for r in df.repartition(n).groupBy("k").agg(exact_sum("v")).collect()))
               for n in (1, 5, 17)}
    assert len(results) == 1
    assert df.where(F.col("v").isNull()).count() == 0


@pytest.mark.parametrize("partitions", [1, 5])
def test_global_position_is_a_dense_order(spark, partitions):
    from shelfwise.operators.timeseries import with_global_position
    df = spark.createDataFrame([(i, (i * 7919) % 1000) for i in range(1000)], "id long, k long")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = sorted((r.position, r.k) for r in with_global_position(df, ["k"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [p for p, _ in got] == list(range(1000))
    assert [k for _, k in got] == sorted(k for _, k in got)

"""Filling many series at once against filling them one by one."""

import random

import pytest

from shelfwise.operators.timeseries import fill_linear_by_key
from tests.helpers import assert_same_rows, spark_rows


def slow_fill(values):
    known = [i for i, v in enumerate(values) if v is not None]
    out = []
    for i, v in enumerate(values):
        before, after = max((k for k in known if k <= i), default=None), min((k for k in known if k >= i), default=None)
        if v is None and before is not None and after is not None:
            v = values[before] + (values[after] - values[before]) * (i - before) / (after - before)
        elif v is None and known:
            v = values[after if before is None else before]
        out.append(v)
    return out


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_one_long_series_and_thousands_of_short_ones(spark, monkeypatch, partitions):
    rng = random.Random(9)
    series = {("long", 1): 4_000, ("gap", 1): 3_000, ("empty", 1): 500, (None, None): 30, ("", 2): 1}
    series |= {(f"s{k}", k % 3): rng.randint(1, 4) for k in range(2_000)}
    rows, expected = [], []
    for (name, part), n in series.items():
        some = {"long": 0.2, "empty": 0}.get(name, 0.5)
        values = [rng.uniform(0, 9) if rng.random() < some else None for _ in range(n)]
        if name == "gap":  # a gap that spans several ranges
            values = [1.0] + [None] * (n - 2) + [7.0]
        rows += [(name, part, i, v) for i, v in enumerate(values)]
        expected += [(name, part, i, v) for i, v in enumerate(slow_fill(values))]
    rng.shuffle(rows)
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        made = fill_linear_by_key(spark.createDataFrame(rows, "name string, part int, day int, v double"), "v", ["name", "part"], ["day"])
        assert_same_rows(spark_rows(made), expected)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "name string, day int, v double")
    assert fill_linear_by_key(empty, "v", ["name"], ["day"]).count() == 0

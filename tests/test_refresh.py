"""A wide table kept up to date over arrivals against one built at once."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import refresh
from shelfwise.plans.bundle import BUNDLE_RESULTS, read_bundle, write_analysis_bundle
from shelfwise.plans.refresh import WIDE_MONTHS_SQL, KeptWide, unseen
from shelfwise.plans.wide import wide_from_source
from shelfwise.sources.schemas import WIDE_COLUMNS
from shelfwise.sources.tables import read_tables
from tests.helpers import assert_same_rows, spark_rows
from tests.test_pipeline import fresh_dir
from tests.test_plans import physical


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def splits(sales):
    middle = sales.approxQuantile("id", [0.5], 0.0)[0]
    return {"by id": [sales.where(F.col("id") <= middle), sales.where(F.col("id") > middle)],
            "overlapping, out of order": [sales.where(F.crc32(F.col("id").cast("string")) % 5 >= 2), sales.where(F.crc32(F.col("id").cast("string")) % 5 <= 2)]}


@pytest.mark.parametrize("split", ["by id", "overlapping, out of order"])
def test_any_split_gives_the_same_tables(spark, odd_dir, duck_odd, split):
    tables = read_tables(spark, odd_dir)
    kept = KeptWide(spark, fresh_dir())
    kept.start(tables)
    for batch in splits(tables["store_sales"])[split]:
        assert kept.add(batch)
    whole = wide_from_source(spark, odd_dir)
    assert_same_rows(spark_rows(kept.wide().select(*WIDE_COLUMNS)), spark_rows(whole))
    assert_same_rows(spark_rows(kept.months()), duck_odd.sql(WIDE_MONTHS_SQL).fetchall())
    kept.write_results()
    folder = fresh_dir()
    write_analysis_bundle(spark, whole, folder)
    made, expected = read_bundle(spark, f"{kept.root}/results"), read_bundle(spark, folder)
    for name in BUNDLE_RESULTS:
        assert made[name].columns == expected[name].columns
        assert_same_rows(spark_rows(made[name]), spark_rows(expected[name]))


def test_only_new_rows_are_written(spark, sf0001):
    tables = read_tables(spark, sf0001)
    kept = KeptWide(spark, fresh_dir())
    kept.start(tables)
    sales = tables["store_sales"]
    old = sales.where("date < '2016-01-01'")
    assert kept.add(old)
    before = files(kept.root)
    assert not kept.add(old) and not kept.add(old.limit(0))
    assert files(kept.root) == before
    late = sales.where("date between '2015-03-01' and '2015-03-31'").limit(3).withColumn("id", F.col("id") + 10 ** 9)
    assert kept.add(late.unionByName(old.limit(5)))
    after = files(kept.root)
    assert before.items() <= after.items()
    assert {p.split("/wide/")[1].split("/arrival")[0] for p in after.keys() - before.keys() if "/wide/" in p} == {"year=2015/month=3"}


def test_interrupted_arrival_is_delivered_again(spark, sf0001, monkeypatch):
    tables = read_tables(spark, sf0001)
    kept = KeptWide(spark, fresh_dir())
    kept.start(tables)
    first, second = splits(tables["store_sales"])["by id"]
    kept.add(first)
    rows = kept.wide().count()

    def stop(wide):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "all_rollups", stop)
        with pytest.raises(RuntimeError, match="made-up failure"):
            kept.add(second)
    assert kept.wide().count() == rows
    assert kept.add(second)
    assert kept.wide().count() == wide_from_source(spark, sf0001).count()


def test_known_ids_are_not_broadcast(spark):
    found = unseen(spark.range(9), spark.range(5))
    assert "Broadcast" not in physical(found)
    assert sorted(r.id for r in found.collect()) == [5, 6, 7, 8]

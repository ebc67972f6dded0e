"""Manifests against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import merkle

SCHEMA = "id long, source string, text string, size_in_shop int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(leaves, arity):
    """The top digest, and for every leaf its siblings level by level."""
    level, members = list(leaves), [[i] for i in range(len(leaves))]
    siblings = [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(at, min(at + arity, len(level))) for at in range(0, len(level), arity)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    siblings[leaf].append("".join(level[other] for other in run if other != node))
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        level = [h(*(level[node] for node in run)) for run in runs]
    return level[0], siblings


def slow_manifest(rows, arity):
    leaves = sorted(((r[1], r[0], slow_leaf(*r)) for r in rows),
                    key=lambda x: (x[0] is not None, (x[0] or "").encode(), x[1] is not None, x[1] or 0, x[2]))
    groups = {}
    for source, number, leaf in leaves:
        groups.setdefault(source, []).append((number, leaf))
    trees = [slow_tree([leaf for _, leaf in members], arity) for members in groups.values()]
    root, above = slow_tree([top for top, _ in trees], arity)
    return sorted((str(number), leaf, top, root, h(*own, *up))
                  for members, (top, siblings), up in zip(groups.values(), trees, above)
                  for (number, leaf), own in zip(members, siblings))


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_manifest_matches_trees_built_node_by_node(spark, monkeypatch, arity):
    monkeypatch.setattr(merkle, "PLACES", 7)  # so that one group spans several pieces
    rows = [(i, "big", f"téxt {i}\n", i % 4) for i in range(50)]
    rows += [(100, None, "no source", 1), (101, None, None, None), (None, "big", "no id", 1), (102, "", "", 0), (103, "alone", "x" * 50_000, 2)]
    rows += [(104, "Ähre", "same", 1)] * 3 + [(200 + i, f"small{i}", "t", 1) for i in range(8)]
    items = spark.createDataFrame(rows, SCHEMA).repartition(5)
    items = items.withColumn("digest", merkle.row_digest(items.columns))
    made = merkle.manifest(spark, items, "source", ["id"], arity)
    made = made.select(F.coalesce(F.col("id").cast("string"), F.lit("None")).alias("id"), "digest", "subroot", "root",
                       merkle.proof_digest(F.col("path")).alias("proof"), merkle.fold(F.col("digest"), F.col("path")).alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in made) == slow_manifest(rows, arity)
    assert all(r.folded == r.root for r in made)


def test_changed_rows_lead_to_another_root(spark):
    rows = [(i, f"s{i % 3}", f"text {i}", 0) for i in range(20)]
    items = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("id") == 7, F.lit("made-up change for the test")).otherwise(F.col("text"))
    items = items.select("id", "source", merkle.row_digest(["id", "text"]).alias("digest"), merkle.row_digest(["id", changed]).alias("found"))
    made = merkle.manifest(spark, items, "source", ["id"], 3)
    wrong = made.where(merkle.fold(F.col("found"), F.col("path")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [7]


def test_one_row_and_no_rows(spark):
    items = spark.createDataFrame([(1, None, "a", 1)], SCHEMA).withColumn("digest", merkle.row_digest(["id"]))
    only = merkle.manifest(spark, items, "source", ["id"], 3).first()
    assert only.digest == only.subroot == only.root == slow_leaf(1) and only.path == []
    assert merkle.manifest(spark, items.where("false"), "source", ["id"], 3).count() == 0


def test_values_do_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), ("-", "-"), (None, None)], "x string, y string")
    assert rows.select(merkle.row_digest(["x", "y"])).distinct().count() == 7

"""Merkle trees over a dataset: one digest that stands for all rows, and for each row a proof that it belongs to them.

Rows are the leaves of one tree per group (such as a source), and the tops of these trees are the
leaves of a last one. A reader who holds the root can check a single row with its proof alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.timeseries import with_global_position
from shelfwise.session import saved

#: Neighbouring rows of a group that meet its tree's number in one join key.
PLACES = 100_000
PATH_TYPE = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values. Each is preceded by its length in bytes and null is '-', so different rows never read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is joined with the siblings along ``path``."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings along ``path``, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(items: DataFrame, group: str, order_by: Sequence[str]) -> DataFrame:
    """Rows with their tree (the position of its first row among all), place and size of the tree.

    A group is joined with its rows piece by piece, so that a large one is spread over many tasks.
    """
    rows = with_global_position(items, [F.asc_nulls_first(group), *(F.asc_nulls_first(c) for c in order_by)], "_position")
    rows = rows.withColumn("_piece", F.floor(F.col("_position") / PLACES))
    trees = rows.groupBy(F.col(group).alias("_group")).agg(F.min("_position").alias("tree"), F.count(F.lit(1)).alias("size"))
    last = F.col("tree") + F.col("size") - 1
    pieces = trees.withColumn("_in", F.explode(F.sequence(F.floor(F.col("tree") / PLACES), F.floor(last / PLACES))))
    return (rows.join(pieces, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_in")))
            .withColumn("place", F.col("_position") - F.col("tree")).drop("_position", "_piece", "_group", "_in"))


def _sibling(place: Column, shift: int, arity: int) -> Column:
    """The place whose sibling ``shift`` slots on, round the run, is ``place``."""
    if arity == 2:
        return place.bitwiseXOR(F.lit(1).cast("long"))
    slot = place % arity
    return place - slot + F.pmod(slot - shift, F.lit(arity))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests that stand ``before`` and ``after`` them in their run of siblings."""
    slot, names = F.col("place") % arity, [f"_sibling_{shift}" for shift in range(1, arity)]
    out = nodes
    for shift, name in enumerate(names, start=1):
        others = nodes.select("tree", _sibling(F.col("place"), shift, arity).alias("place"),
                              F.struct(slot.alias("slot"), "digest").alias(name))
        out = out.join(others, ["tree", "place"], "left")
    siblings = F.array_sort(F.filter(F.array(*names), lambda s: s.isNotNull()))

    def joined(wanted: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.filter(siblings, wanted), lambda s: s["digest"]), "")

    return out.withColumns({"before": joined(lambda s: s["slot"] < slot), "after": joined(lambda s: s["slot"] > slot)}).drop(*names)


def _rooted(spark: SparkSession, leaves: DataFrame, arity: int, onward: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` (tree, place, size, digest and others) with a path of siblings, and what ``onward`` adds to the top of their tree.

    Level by level, nodes meet their siblings in joins on their places, and the first node of each run
    emits the parent. The way back joins every node with its parent. A node has a place of its own, so
    no join key is frequent, and levels shrink by ``arity``, so all together cost little more than the first.
    """
    tall = leaves.agg(F.max("size")).first()[0] or 1
    levels, nodes = [], leaves
    tops = [leaves.where("size = 1").select("tree", F.lit(1).alias("level"), "digest")]
    while tall > 1 or not levels:
        levels.append(saved(spark, _with_siblings(nodes, arity), "merkle-level"))
        first = levels[-1].where((F.col("place") % arity == 0) & (F.col("size") > 1))
        parents = first.select("tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
                               F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        tops.append(parents.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        nodes, tall = parents.where("size > 1"), -(-tall // arity)

    above = saved(spark, onward(reduce(DataFrame.unionByName, tops)), "merkle-tops")
    added = [c for c in above.columns if c not in ("tree", "level", "path")]
    tops_at = lambda level: above.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("parent"), "path", *added)
    parents = tops_at(len(levels))
    for level in reversed(range(len(levels))):
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH_TYPE))
        below = (levels[level].withColumn("parent", F.floor(F.col("place") / arity)).join(parents, ["tree", "parent"])
                 .withColumn("path", F.concat(own, "path")))
        if level:
            parents = tops_at(level).unionByName(below.select("tree", F.col("place").alias("parent"), "path", *added))
    return below.drop("parent", "before", "after", "place", "size")


def manifest(spark: SparkSession, items: DataFrame, group: str, order_by: Sequence[str], arity: int = 2) -> DataFrame:
    """``items`` with the top of their group's tree (``subroot``), the ``root`` of all and their ``path`` to it.

    ``items`` has a column ``digest``, and no other columns named ``tree``, ``place``, ``size``, ``level``,
    ``parent``, ``path``, ``before``, ``after``, ``subroot`` or ``root``. In a group, rows ascend by
    ``order_by`` (nulls first) and then by digest, so equal rows are interchangeable. Every ``arity``
    neighbours get a parent, the last run also with fewer, until one node remains. Groups ascend by name,
    the null group first. A lone row is its own subroot, a lone subroot is the root, and no rows give no rows.
    """

    def over_groups(tops: DataFrame) -> DataFrame:
        tops = saved(spark, tops, "merkle-groups")
        named = tops.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), "digest")
        placed = with_global_position(named, ["_tree"], "place").withColumns(
            {"tree": F.lit(0).cast("long"), "size": F.lit(tops.count()).cast("long")})
        rooted = _rooted(spark, placed, arity, lambda top: top.select(
            "tree", "level", F.array().cast(PATH_TYPE).alias("path"), F.col("digest").alias("root")))
        return rooted.select(F.col("_tree").alias("tree"), F.col("_level").alias("level"), "path", F.col("digest").alias("subroot"), "root")

    leaves = saved(spark, _placed(items, group, [*order_by, "digest"]), "merkle-leaves")
    return _rooted(spark, leaves, arity, over_groups).drop("tree")

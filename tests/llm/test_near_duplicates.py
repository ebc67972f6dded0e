"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import close_links, near_duplicate_groups, without_near_duplicates


def slow_fingerprint(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in low.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(60)] + ["The", "x" * 90, "\x1cq"]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one two"), (6, "One\tTwo ")]
    for base in range(6):
        words = rng.choices(vocabulary, k=400)
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(400)] = "changed"
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [rows[-1], (None, "alone here"), (900, "y z " * 2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    prints = [slow_fingerprint(t) for _, t in rows]
    groups = slow_groups(prints)
    lowest = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    expected = sorted(((r[0], f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, groups)), key=str)
    for paired in (64, 1):
        got = near_duplicate_groups(spark, docs, paired=paired)
        assert sorted(map(tuple, got.collect()), key=str) == expected
    assert near_duplicate_groups(spark, docs.limit(0)).collect() == []
    left = without_near_duplicates(spark, docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == sorted({g for g in lowest.values() if g})


def test_a_copy_does_not_take_other_texts_of_its_id_along(spark):
    rows = [(2, "one text that was there before"), (5, "something else altogether"), (5, "one text that was there before"), (None, "without an id")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string")
    assert sorted(map(tuple, without_near_duplicates(spark, docs).collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)


@pytest.mark.parametrize("paired", [1, 8, 10_000])
def test_links_join_exactly_the_close_fingerprints(spark, paired):
    rng = random.Random(5)
    values = set()
    for _ in range(5):
        centre = rng.getrandbits(64)
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_links(spark, spark.createDataFrame([(v,) for v in signed], "fingerprint long"), paired=paired)
    roots = {r["node"]: r["root"] for r in connected_components(spark, links).collect()}
    got = [roots.get(v, v) for v in signed]
    groups = slow_groups(values)
    assert [got.index(g) for g in got] == [groups.index(g) for g in groups]


def test_long_chain_is_one_component(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(spark, links).collect()
    assert len(roots) == 501 and {r["root"] for r in roots} == {0}

"""Near-duplicate documents by SimHash fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import SPACED, WordBlock, as_bytes, word_blocks, xxh64
from shelfwise.session import saved

SEED = 42
#: References: the empty fingerprint, and one with two bits set for each of the 32 bit pairs.
REFERENCES = [0, *(3 << k for k in range(0, 64, 2))]
#: Up to this many fingerprints with one key are compared pair by pair.
PAIRED = 64


def _shingles(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-joined shingles of all documents in order, and their number per document."""
    keep = np.zeros(len(block.data) + 1, np.int8)
    keep[block.starts] += 1
    keep[block.ends + 1] -= 1
    data = block.data.copy()
    data[block.ends] = 0x20
    data = data[np.cumsum(keep[:-1]).astype(bool)]
    length = block.ends - block.starts + 1
    starts = np.cumsum(length) - length
    n_words = np.diff(block.first)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    first = np.repeat(block.first[:-1], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(first + size, np.repeat(block.first[1:], counts)) - 1
    return xxh64(data, starts[first], starts[last] + length[last] - 1, SEED), counts


def simhash(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """A 64-bit fingerprint per text: each bit is set if it is set in over half of the shingle hashes."""
    out = np.zeros(len(texts), np.uint64)
    for block in word_blocks(texts, SPACED, lower=True):
        hashes, counts = _shingles(block, shingle_words)
        filled = np.flatnonzero(counts)
        if len(filled):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int64)
            major = np.packbits(votes * 2 > counts[filled, None], axis=1, bitorder="little")
            out[block.begin + filled] = major.view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) per row. A text without words, or null, has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhash(as_bytes(batch.column(1)), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivot_keys(max_bits: int) -> Column:
    """Keys of which two fingerprints that differ in at most ``max_bits`` bits share at least one.

    The distance to a two-bit reference, less that to the empty one, depends on those two bits
    alone. With the references dealt into ``max_bits + 3`` groups, close fingerprints have equal
    values throughout three groups at least.
    """
    inner = [F.get("distances", F.lit(j)) - F.get("distances", F.lit(0)) for j in range(1, len(REFERENCES))]
    groups = [inner[g::max_bits + 3] for g in range(max_bits + 3)]
    return F.array(*(F.xxhash64(F.lit(k), *(c for g in trio for c in g))
                     for k, trio in enumerate(combinations(groups, 3))))


def close_links(spark: SparkSession, distinct: DataFrame, max_bits: int = 2, paired: int = PAIRED) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` (even) differing bits, directly or by steps.

    Every fingerprint gets its distances to the references once. Fingerprints sharing a key built
    from them are candidates; a pair is discarded when any distance differs by more than
    ``max_bits``, which the triangle inequality rules out for close ones, and survivors are
    verified. A key with more than ``paired`` fingerprints would make too many pairs. Its members
    are linked through the values halfway between them instead: two fingerprints are within
    ``max_bits`` exactly when some value is within half of that of both.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and at least 2")
    table = distinct.select("fingerprint", F.array(*(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(r)))).cast("tinyint") for r in REFERENCES)).alias("distances"))
    keyed = table.select("fingerprint", "distances", F.explode(_pivot_keys(max_bits)).alias("key"))
    sizes = saved(spark, keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "pivot-keys")

    shared = keyed.join(sizes.where(F.col("n") <= paired).select("key"), "key")
    a, b = shared.alias("a"), shared.alias("b")
    apart = F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.array_max(apart) <= max_bits)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    pairs = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    crowded = keyed.join(sizes.where(F.col("n") > paired).select("key"), "key").select("fingerprint").distinct()
    flips = [_signed(reduce(int.__xor__, (1 << k for k in bits), 0))
             for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    around = crowded.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    lowest = around.groupBy("between").agg(F.min("fingerprint").alias("b"))
    steps = around.join(lowest, "between").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return pairs.unionByName(steps).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2, paired: int = PAIRED) -> DataFrame:
    """Per row: its id, its fingerprint as 16 hex digits, and the smallest id of its group.

    Texts are lower-cased (A-Z), cut at ASCII white space and hashed in shingles of
    ``shingle_words`` words. Documents belong to one group when a chain of fingerprints, each
    within ``max_bits`` of the next, joins them. Copies share a fingerprint and are handled once.
    Null and wordless texts share fingerprint zero. Repeated rows stay repeated; null ids are
    never a group's smallest id unless it has no other.
    """
    prints = saved(spark, fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = connected_components(spark, close_links(spark, distinct, max_bits, paired))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, once each.

    Rows that share an id but not their text are told apart by text. Rows without an id stay.
    """
    # Rows without an id come last, so that they are no group's smallest one.
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    keyed = docs.select(key.alias("row_key"), F.col(text_col).alias("text"))
    groups = saved(spark, near_duplicate_groups(spark, keyed, "row_key", "text", **options).select(
        "row_key.id", "row_key.text_key", (F.col("row_key") != F.col("component_id")).alias("copied")), "near-duplicates")
    copies = groups.where("copied").select("id", "text_key")
    left = docs.join(copies, (docs[id_col] == copies["id"]) & (F.xxhash64(docs[text_col]) == copies["text_key"]), "left_anti")
    repeated = groups.where("id is not null").groupBy("id", "text_key").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates([id_col, text_col])

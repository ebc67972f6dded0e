"""Removal of passages that already stand elsewhere in a corpus, found by doubling repeated windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import saved
from shelfwise.llm.words import SPACED, WordBlock, as_bytes, pair_hashes, window_hashes, word_blocks, word_hashes

#: The table of repeated half windows that tasks receive has 2**FILTER_BITS bits at most: 64 MB.
FILTER_BITS = 29
#: Bits in that table for each repeated half, as long as it stays under its limit.
BITS_PER_HALF = 128
#: Half windows at this many places or more are hot: the windows around them are compared in two rounds.
HOT = 10_000
SALTS = 64
_TEXT_KEY = 0x7FFFFFFF
#: Turns the hashes of words into others, from which windows get a second hash that owes nothing to the first.
_SECOND = np.uint64(0xA0761D6478BD642F)


def _windows(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of ``size`` words: its start, its hash, and the place of its anchor.

    The anchor is the half window with the smallest hash, the first of equals. Equal windows have
    equal anchors at equal distances, and neighbouring windows mostly share theirs.
    """
    halves = window_hashes(word_hashes(block), size // 2)
    starts = block.windows(size)
    if not len(starts):
        return starts, halves[:0], starts
    anchors = starts + np.lib.stride_tricks.sliding_window_view(halves, size // 2 + 1)[starts].argmin(axis=1)
    return starts, halves, anchors


def _repeated_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of the half windows that stand as an anchor at two places or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(as_bytes(batch.column(0)), SPACED):
                _, halves, anchors = _windows(block, size)
                yield pa.RecordBatch.from_arrays([pa.array(halves[np.unique(anchors)].view(np.int64))], ["half"])

    return docs.select("text").mapInArrow(run, "half long").groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def _bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of 2**bits bits, set at the leading bits of each hash; Spark merges it before it is fetched."""
    words = hashes.select(F.shiftrightunsigned("half", 64 - bits).alias("slot")).select(
        F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _text_key(text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit(_TEXT_KEY))


def _is_set(table: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    slots = hashes >> np.uint64(64 - bits)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def later_windows(spark: SparkSession, docs: DataFrame, size: int, filter_bits: int = FILTER_BITS, hot: int = HOT,
                  hash_bits: int = 64) -> DataFrame:
    """(id, text_key, starts): windows of ``docs(id, text)`` whose words also stand at an earlier place.

    Only windows around a repeated half window are extended to full length and compared. The table
    of repeated halves grows with their number, up to 2**``filter_bits`` bits; it may let others
    through, never hold any back. Windows are equal if ``hash_bits`` bits of one hash and 32 of another are:
    of 10**13 different windows, no two are likely to agree in all 96. All but the first of equal
    windows are later ones. Where a half stands at ``hot`` places or more,
    its windows are first compared in ``SALTS`` parts, and the first of each part once more.
    """
    halves = saved(spark, _repeated_anchors(docs, size), "repeated-halves")
    filter_bits = min(filter_bits, max(6, (BITS_PER_HALF * halves.count()).bit_length()))
    repeated = spark.sparkContext.broadcast(_bit_table(halves, filter_bits))
    crowded = spark.sparkContext.broadcast(_bit_table(halves.where(F.col("n") >= hot), filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for block in word_blocks(texts, SPACED):
                starts, halves, anchors = _windows(block, size)
                chosen = _is_set(repeated.value, halves[anchors], filter_bits)
                starts, anchors = starts[chosen], anchors[chosen]
                if not len(starts):
                    continue
                doc = np.searchsorted(block.first, starts, side="right") - 1
                keys = np.zeros(len(block.first), np.int64)
                for k in np.unique(doc).tolist():
                    keys[k] = (xxhash.xxh64_intdigest(texts[block.begin + k], 42) & _TEXT_KEY) << 32
                first = pair_hashes(halves[starts], halves[starts + size // 2]) >> np.uint64(64 - hash_bits)
                second = window_hashes(word_hashes(block) * _SECOND ^ _SECOND, size)[starts] >> np.uint64(32)
                salts = _is_set(crowded.value, halves[anchors], filter_bits) * (1 + (keys[doc] >> 32) % SALTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first.view(np.int64)), pa.array(second.astype(np.uint32).view(np.int32)),
                     batch.column(0).take(pa.array(doc + block.begin)), pa.array(keys[doc] | (starts - block.first[doc])),
                     pa.array(salts.astype(np.int8))], schema.names)

    schema = T.StructType([T.StructField("hash", T.LongType()), T.StructField("second", T.IntegerType()), docs.schema["id"],
                           T.StructField("place", T.LongType()), T.StructField("salt", T.ByteType())])
    windows = docs.select("id", "text").mapInArrow(run, schema)
    in_part = windows.withColumn("n", F.rank().over(Window.partitionBy("hash", "second", "salt").orderBy("id", "place")))
    firsts = in_part.where((F.col("salt") > 0) & (F.col("n") == 1)).select("hash", "second", "id", "place")
    across = firsts.withColumn("n", F.rank().over(Window.partitionBy("hash", "second").orderBy("id", "place")))
    later = in_part.where("n > 1").select("id", "place").unionByName(across.where("n > 1").select("id", "place"))
    return later.groupBy("id", F.shiftright("place", 32).alias("text_key")).agg(
        F.collect_list(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("starts"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             size: int = 20, filter_bits: int = FILTER_BITS, hot: int = HOT, hash_bits: int = 64) -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by single spaces.

    Words are cut at ASCII white space and compared as they are. A word goes if it lies in a run
    of ``size`` (even) words that also starts earlier: in a document with a smaller id, or earlier
    in its own. The first place of each passage stays whole. Windows are judged on the input.
    Null and empty texts have no words. A null id sorts first; rows that repeat an id are ordered
    by a hash of their text, and equal rows count as one document, each with the same result.
    """
    if size % 2 or size < 4:
        raise ValueError("size must be even and at least 4")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    later = later_windows(spark, plain, size, filter_bits, hot, hash_bits)
    joined = plain.join(later, plain["id"].eqNullSafe(later["id"]) & (_text_key(plain["text"]) == later["text_key"]), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            lists = batch.column(2)
            for k, text in enumerate(as_bytes(batch.column(1))):
                words = text.split()
                totals.append(len(words))
                if lists[k].is_valid:
                    starts = lists[k].values.to_numpy()
                    edge = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    return joined.select(plain["id"], "text", "starts").mapInArrow(run, schema)

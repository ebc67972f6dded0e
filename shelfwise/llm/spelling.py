"""Spelling variants: words one letter apart, grouped under the most frequent one.

Two words one edit apart have letter counts whose squared distance is at most two. A NumPy product of
count matrices gives that distance for a whole block of words at once, and only close pairs are compared
letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.skew import join_spread
from shelfwise.session import saved

#: Latin letters, the accented ones of western European languages included.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words of a block that are multiplied at once. Larger blocks are split, and the parts paired.
BLOCK_WORDS = 1_000
PAIR_TYPE = "word string, near string, near_n long"


def words_of(docs: DataFrame, keep: str, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """(keep, word) for every run of Latin letters of at least ``min_length``, A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    word = F.translate("_run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(keep, F.explode(runs).alias("_run")).select(keep, word.alias("word"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row per word and one column per character that occurs."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters, column = np.unique(codes, return_inverse=True)
    counts = np.zeros((len(words), len(letters)), np.float32)
    np.add.at(counts, (np.repeat(np.arange(len(words)), [len(w) for w in words]), column), 1)
    return counts


def _close_pairs(words: list[str], first: np.ndarray, across: bool) -> Iterator[tuple[int, int]]:
    """Places of words one edit apart; ``across`` takes only pairs of a word in ``first`` and one outside it."""
    counts = _letter_counts(words)
    rows, columns = (np.flatnonzero(first), np.flatnonzero(~first)) if across else (np.arange(len(words)),) * 2
    squares = (counts * counts).sum(axis=1)
    distance = squares[rows, None] + squares[None, columns] - 2 * counts[rows] @ counts[columns].T
    for i, j in zip(*np.nonzero(distance <= 2)):
        a, b = rows[i], columns[j]
        if (across or a < b) and one_edit_apart(words[a], words[b]):
            yield a, b


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[tuple[str, str, int]] = []
        for by_start, shorter, low, high, members in zip(*(column.to_pylist() for column in batch.columns)):
            words = [m["word"] for m in members]
            for a, b in _close_pairs(words, np.array([m["part"] == low for m in members]), low < high):
                half = shorter // 2
                if min(len(words[a]), len(words[b])) == shorter and (by_start or words[a][:half] != words[b][:half]):
                    found += [(words[a], words[b], members[b]["n"]), (words[b], words[a], members[a]["n"])]
        columns = list(zip(*found)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                         ["word", "near", "near_n"])


def near_words(spark: SparkSession, vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words in ``vocabulary`` (word, n) that are one edit apart, each way round.

    One edit leaves the first or the second half of the shorter word as it is. So words are blocked by
    length and half: each joins the blocks of its own length and, as the longer word, of one less.
    A pair that meets in two blocks is taken from the one of the first halves.
    """
    length = F.length("word")
    shorter = F.explode(F.array(length, length - 1)).alias("shorter")
    halves = vocabulary.select("word", "n", shorter).where("shorter > 0").select(
        "word", "n", "shorter", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_start"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    rest = F.col("shorter") - half
    keys = ["shorter", "by_start", "half"]
    blocked = halves.withColumn("half", F.when(F.col("by_start"), F.substring("word", F.lit(1), half))
                                .otherwise(F.substring("word", length - rest + 1, rest)))
    large = blocked.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = join_spread(blocked, large, keys, ["word"]).withColumns({"part": F.pmod(F.xxhash64("word"), parts), "parts": parts})
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = (dealt.withColumn("other", other)
              .groupBy(*keys, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
              .agg(F.collect_list(F.struct("word", "n", "part")).alias("members")).where(F.size("members") > 1))
    return blocks.select("by_start", "shorter", "low", "high", "members").mapInArrow(_near_words, PAIR_TYPE)


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): the last form on the way from each word. Every round doubles the steps taken."""
    steps = saved(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = saved(spark, steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "forms")


def spelling_variants(spark: SparkSession, words: DataFrame, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word with at least ``min_count`` rows in ``words``.

    ``n_near`` counts the listed words one edit apart. ``form`` is the most frequent of them (the first
    in code-point order among equals) if it is at least ``ratio`` times as frequent as the word, else null.
    ``root`` is the end of the chain of forms, the word itself if it has none; with a ratio above
    one, counts grow along a chain, so it ends. Null and empty words are left out.
    """
    counted = words.where(F.length("word") > 0).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = saved(spark, counted.where(F.col("n") >= min_count), "vocabulary")
    best = near_words(spark, vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    known = vocabulary.join(best, "word", "left")
    common = -F.col("best.less") >= ratio * F.col("n")
    known = saved(spark, known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(spark, known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))

"""Licence phrases and notices in documents, found by diagonals of matching word runs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.license_texts import NOTICES, PHRASES
from shelfwise.llm.words import ALPHANUMERIC, as_bytes, window_hashes, word_blocks, word_hashes

#: Words in the runs that are looked up for notices.
RUN = 4
#: Inserted or missing words that a notice may have between matching runs.
SLACK = 8
#: Share of a notice's runs that must be found.
COVERAGE = 0.6
#: Stands first in every document's runs and matches a row of its own, so that documents without a licence stay.
_PRESENT = 0


def _runs(text: str, n: int) -> list[int]:
    block = next(word_blocks([text.encode()], ALPHANUMERIC, lower=True))
    return window_hashes(word_hashes(block), n).view(np.int64).tolist()


def _n_words(text: str) -> int:
    return len(next(word_blocks([text.encode()], ALPHANUMERIC, lower=True)).starts)


def template_positions(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """(hash, template, label, phrase, size, runs, at): every run of the templates; a phrase is one run of all its words."""
    rows = [(_PRESENT, -1, "", False, 0, 1, 0)]
    for k, (phrase, label) in enumerate(phrases.items()):
        n = _n_words(phrase)
        rows.append((_runs(phrase, n)[0], k, label, True, n, 1, 0))
    for k, (label, text) in enumerate(notices.items(), len(phrases)):
        runs = _runs(text, RUN)
        rows += [(h, k, label, False, RUN, len(runs), at) for at, h in enumerate(runs)]
    return spark.createDataFrame(rows, "hash long, template int, label string, phrase boolean, size int, runs int, at int")


def _document_runs(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(id, text_key, n_words, size, hashes): all runs of each size, one row per document and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for block in word_blocks(texts, ALPHANUMERIC, lower=True):
                words, n_docs = word_hashes(block), len(block.first) - 1
                n_words = np.diff(block.first)
                keys = [xxhash.xxh3_64_intdigest(t) >> 1 for t in texts[block.begin:block.begin + n_docs]]
                for size in sizes:
                    hashes = window_hashes(words, size) if size else np.full(n_docs, _PRESENT, np.uint64)
                    counts = np.maximum(n_words - size + 1, 0) if size else np.ones(n_docs, np.int64)
                    chosen = hashes[block.windows(size)] if size else hashes
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)),
                                                     pa.array(chosen.view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(block.begin, n_docs), pa.array(keys, pa.int64()), pa.array(n_words.astype(np.int64)),
                         pa.array(np.full(n_docs, size, np.int32)), lists], ["id", "text_key", "n_words", "size", "hashes"])

    schema = T.StructType([docs.schema["id"], T.StructField("text_key", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("size", T.IntegerType()), T.StructField("hashes", T.ArrayType(T.LongType()))])
    return docs.select("id", "text").mapInArrow(run, schema)


def scan_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Per row: id, ``n_words`` and ``found``, the places of phrases and notices in order of their start.

    All runs of words are joined to the runs of the templates. Matches with one offset between
    document and template form a diagonal; a notice with words put in or left out matches on
    neighbouring diagonals, which are merged. A notice counts if ``COVERAGE`` of its runs match
    within a stretch of about its length; a phrase must match whole. Where notices overlap, as those
    of two versions of a licence do, the one with most matching runs counts, of equals the one
    that is matched most fully. Each place has ``label``,
    ``phrase``, ``start`` and ``end`` (words from 0) and ``coverage``. Words are runs of ASCII
    letters, digits and non-ASCII characters, lower-cased (A-Z). Null and empty texts have none.
    Equal rows each get the same result.
    """
    templates = template_positions(spark, phrases, notices)
    sizes = sorted({r["size"] for r in templates.select("size").distinct().collect()})
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = _document_runs(plain, sizes).select("id", "text_key", "n_words", "size", F.posexplode("hashes").alias("pos", "hash"))
    # The templates are fixed texts of a few hundred words.
    hits = runs.join(F.broadcast(templates), ["hash", "size"])
    document = ["id", "text_key", "n_words"]
    template = ["template", "label", "phrase", "runs", "size"]
    diagonals = hits.groupBy(*document, *template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"), F.min("pos").alias("start"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*document, *template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("phrase"), 0).otherwise(SLACK)
    merged = diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "group", F.sum("apart").over(in_order)).groupBy(*document, *template, "group").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("matched"), F.min("start").alias("start"),
        F.max("last").alias("last"), F.max("n").alias("n"))
    coverage = F.col("matched") / F.col("runs")
    fits = (coverage >= COVERAGE) & (F.col("last") - F.col("start") < F.col("runs") + 2 * SLACK)
    # Notices that overlap, directly or by others, form a stretch of the text; phrases take no part in this.
    by_start = Window.partitionBy(*document).orderBy("start", "template", "group")
    reach = F.max(F.when(F.col("notice"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fit = F.struct("matched", "coverage")
    rivals = (merged.withColumns({"coverage": coverage, "end": F.col("last") + F.col("size"), "fits": fits & (F.col("template") >= 0)})
              .withColumn("notice", F.col("fits") & ~F.col("phrase"))
              .withColumn("begins", (F.col("notice") & (F.col("start") >= F.coalesce(reach, F.lit(0)))).cast("int"))
              .withColumn("stretch", F.sum("begins").over(by_start))
              .withColumn("best", F.max(F.when(F.col("notice"), fit)).over(Window.partitionBy(*document, "stretch"))))
    counts = F.col("fits") & (F.col("phrase") | (fit == F.col("best")))
    place = F.struct("start", "end", "label", "phrase", "coverage")
    listed = rivals.groupBy(*document).agg(
        F.array_sort(F.collect_list(F.when(counts, place))).alias("found"),
        F.max(F.when(F.col("template") < 0, F.col("n"))).alias("copies"))
    return listed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(F.col("id").alias(id_col), "n_words", "found")

"""Preparation of a text corpus: from raw documents to token ids.

Each stage takes all that the one before it kept, and is written to shared storage before the
next one starts, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, contamination, language, near_duplicates, pseudonyms
from shelfwise.session import saved
from shelfwise.llm.queries import surrogate_key


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told. Those without a single letter go, and no others, also if no document has a label."""
    sample = language.labelled_sample(docs, F.lit(True), "doc_id", "lang", language.SAMPLE_ROWS)
    model = language.fit_language_model(sample)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(spark, docs, model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(spark, docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return contamination.without_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return pseudonyms.replace_personal_data(spark, docs, surrogate_key())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and a digest of the text they decode to."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Saved in between, so that a task runs one Python process at a time, not one for each direction.
    ids = saved(spark, bpe.encode(spark, docs, vocabulary, keep=["doc_id", "lang", "source"]), "token-ids")
    return bpe.decode(spark, ids, vocabulary).select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data replacement", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus jobs over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (bpe, contamination, language, licenses, near_duplicates, pseudonyms, repeated_passages, search, sharding,
                           url_reputation, web_archive)
from shelfwise.session import scratch_dir

#: Environment variable with the key of the surrogates. Without it every run draws a key of its own.
SURROGATE_KEY = "SHELFWISE_SURROGATE_KEY"
SHARDS = [f"shard-{k:03d}" for k in range(128)]
#: Hosts and paths with a fixed verdict, whatever the reputation.
URL_RULES = [url_reputation.Rule("net", "/", "block"), url_reputation.Rule("example.net", "/en/", "allow"),
             url_reputation.Rule("example.com", "/de/", "block"), url_reputation.Rule("org", "/fr/", "allow")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def surrogate_key() -> str:
    return os.environ.get(SURROGATE_KEY) or secrets.token_hex(32)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(spark, _table(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shard out of 128."""
    return sharding.assign_shards(spark, _table(spark, source_dir, "documents"), ["doc_id"], SHARDS)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document. The model learns from labelled documents that are not held out."""
    docs = _table(spark, source_dir, "documents")
    sample = language.labelled_sample(docs, ~language.held_out(), "doc_id", "lang", language.SAMPLE_ROWS)
    found = language.identify_languages(spark, docs, language.fit_language_model(sample), keep=["doc_id"])
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items these come from."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(spark, docs, _table(spark, source_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded and decoded; the vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded_digests(spark, _table(spark, source_dir, "documents"), bpe.load_vocabulary(path))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan_licenses(spark, _table(spark, source_dir, "documents"))
    phrases = F.filter("found", lambda p: p["phrase"])
    starts = F.transform(phrases, lambda p: p["start"].cast("long"))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("found")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda p: p["coverage"])), F.lit(0.0)).alias("score"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of 20 words from an earlier place, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(spark, _table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back, and describe each page's record."""
    path = scratch_dir(spark, "archives")
    pages = _table(spark, source_dir, "pages")
    web_archive.write_archives(spark, pages, path)
    records = web_archive.read_archives(spark, path)
    key = pages.schema["page_id"].dataType
    read = F.col("payload").isNotNull()
    return records.select(
        F.col("record_id").cast(key).alias("page_id"),
        F.when(read, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type",
        F.col("refers_to").cast(key).alias("refers_to"))


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return pseudonyms.replace_personal_data(spark, _table(spark, source_dir, "documents"), surrogate_key())


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth one, taken as a query."""
    docs = _table(spark, source_dir, "documents")
    return search.search(spark, docs, docs.where(F.col("doc_id") % 50 == 0), k=10)


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with a verdict on its URL, by rules first and then by what labelled documents tell of its host."""
    pages = _table(spark, source_dir, "pages")
    outcomes = url_reputation.outcomes_from_texts(pages, _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")

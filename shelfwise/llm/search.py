"""Exact top-k BM25 search by block-max WAND over inverted indexes, one for each shard."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import SLICE_ROWS, add_columns
from shelfwise.llm.words import ALPHANUMERIC, as_bytes, word_blocks, word_hashes
from shelfwise.session import saved, scratch_dir

K1, B = 1.2, 0.75
#: A shard is closed at this many documents, or at this many postings.
SHARD_ROWS, SHARD_POSTINGS = 8_192, 1_000_000
#: Terms of the queries that tasks receive at a time: 8 MB.
QUERY_TERMS = 500_000
#: Neighbouring documents that share one upper bound for each term.
BLOCK = 128
#: Blocks passed before the lowest scores to beat are raised again.
STRIDE = 32
#: Terms in at least this share of a shard's documents are common: what they add to each document is one matrix product.
COMMON = 1 / 12
#: Queries that are answered together, and the terms that they have at most, unless a single one has more.
TOGETHER, TOGETHER_TERMS = 64, 16_384
#: Terms looked up at a time to score documents in full.
LOOKUPS = 500_000
#: Room for rounding when a bound is compared with a score; common terms are added up in single precision.
_SLACK = 1 - 1e-5

_VECTOR = [T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.IntegerType()))]


class Best(NamedTuple):
    """The best documents found so far for one query, best first."""

    scores: np.ndarray
    ids: np.ndarray

    def floor(self, k: int) -> float:
        return self.scores[-1] if len(self.scores) == k else 0.0

    def merged(self, scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(-scores[order], kind="stable")][:k]
        return Best(scores[order], ids[order])


class Group(NamedTuple):
    """Queries that are answered together, as one row for each term of each query."""

    queries: np.ndarray
    #: Places of the terms among the distinct terms of all groups.
    terms: np.ndarray
    weights: np.ndarray


def grouped(terms: pa.ListArray, weights: pa.ListArray) -> tuple[np.ndarray, list[Group]]:
    """The distinct terms of all queries, and the queries in groups, in order. Each query's terms ascend."""
    distinct, places = np.unique(terms.flatten().to_numpy(), return_inverse=True)
    values, sizes = weights.flatten().to_numpy(), np.diff(terms.offsets.to_numpy())
    ends, groups, first = np.cumsum(sizes), [], 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, min(first + TOGETHER, np.searchsorted(ends, begin + TOGETHER_TERMS, "right")))
        own = slice(begin, ends[last - 1])
        groups.append(Group(np.repeat(np.arange(last - first), sizes[first:last]), places[own], values[own]))
        first = last
    return distinct, groups


def _term_counts(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct terms of each text, as hashes, and how often each occurs."""
    terms, counts = [], []
    for block in word_blocks(as_bytes(texts), ALPHANUMERIC, lower=True):
        hashes = word_hashes(block).view(np.int64)
        for a, b in zip(block.first[:-1], block.first[1:], strict=True):
            found, n = np.unique(hashes[a:b], return_counts=True)
            terms.append(found)
            counts.append(n)
    return terms, counts


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)


def _vectors(texts: pa.Array) -> list[pa.Array]:
    terms, counts = _term_counts(texts)
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(t) for t in terms]))).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(_joined(terms, np.int64))), pa.ListArray.from_arrays(offsets, pa.array(_joined(counts, np.int32)))]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the given ranges, one after another, and before them the range that each is from."""
    after = np.cumsum(ends - starts)
    total = after[-1] if len(after) else 0
    # Running sums take a fraction of the time of np.repeat over many short ranges.
    source = np.cumsum(np.bincount(after[:-1], minlength=total)[:total])
    return source, (ends - after)[source] + np.arange(total)


def _shard_row(ids: list[pa.Array], terms: list[np.ndarray], counts: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One shard: its documents, and the postings of each term in document order."""
    # Documents with the same most frequent term, mostly those in one language, become neighbours.
    order = np.argsort([t[np.argmax(c)] if len(t) else 0 for t, c in zip(terms, counts, strict=True)], kind="stable")
    lengths = np.array([counts[d].sum() for d in order], np.int64)
    term, count = _joined([terms[d] for d in order], np.int64), _joined([counts[d] for d in order], np.int32)
    doc = np.repeat(np.arange(len(order), dtype=np.int32), [len(terms[d]) for d in order])
    by_term = np.argsort(term, kind="stable")
    distinct, sizes = np.unique(term, return_counts=True)
    row = [pa.concat_arrays(ids).take(pa.array(order)), *map(pa.array, (lengths, distinct, sizes.astype(np.int32), doc[by_term], count[by_term]))]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in row], names)


def build_index(spark: SparkSession, docs: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of ``docs(id, text)``, saved. A task cuts the rows it reads into shards, so documents are not shuffled."""
    whole = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), T.StructField("lengths", T.ArrayType(T.LongType())),
                           T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("sizes", whole), T.StructField("docs", whole),
                           T.StructField("counts", whole)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, counts, postings = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, min(SLICE_ROWS, shard_rows)):
                part = batch.slice(at, min(SLICE_ROWS, shard_rows))
                found, n = _term_counts(part.column(1))
                size = sum(map(len, found))
                if ids and (len(terms) + len(found) > shard_rows or postings + size > SHARD_POSTINGS):
                    yield _shard_row(ids, terms, counts, schema.names)
                    ids, terms, counts, postings = [], [], [], 0
                ids.append(part.column(0))
                terms, counts, postings = terms + found, counts + n, postings + size
        if ids:
            yield _shard_row(ids, terms, counts, schema.names)

    # A row group per shard. Otherwise writers keep at least a hundred rows in memory, and readers take all rows of a group at once.
    return saved(spark, docs.select("id", "text").mapInArrow(run, schema), "search-index", {"parquet.block.row.count.limit": "1"})


class ShardIndex:
    """Postings of one shard by term and block of documents, with the largest impact in each block."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, sizes: np.ndarray, docs: np.ndarray,
                 counts: np.ndarray, mean_length: float) -> None:
        self.ids, self.terms, self.docs = ids, terms, docs
        self.impacts = counts * (K1 + 1) / (counts + (K1 * (1 - B + B * lengths / mean_length))[docs])
        term, block = np.repeat(np.arange(len(terms)), sizes), docs // BLOCK
        new = np.ones(len(docs), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        starts = np.flatnonzero(new)
        self.part = np.append(starts, len(docs))
        self.part_block = block[starts]
        self.part_max = np.maximum.reduceat(self.impacts, starts) if len(starts) else self.impacts
        self.first = np.searchsorted(starts, np.cumsum(np.append(0, sizes)))
        self.n_blocks = -(-len(ids) // BLOCK)
        common = np.flatnonzero(sizes >= max(1, COMMON * len(ids)))
        self.row = np.full(len(terms), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), self.n_blocks * BLOCK), np.float32)
        dense = np.flatnonzero(self.row[term] >= 0)
        self.common[self.row[term[dense]], docs[dense]] = self.impacts[dense]
        # The same postings by document and term, to score single documents in full. Small integers sort fastest.
        by_doc = np.argsort(docs.astype(np.min_scalar_type(len(ids))), kind="stable")
        self.own, self.own_impacts = self._keys(docs[by_doc], term[by_doc]), self.impacts[by_doc]

    def _keys(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return docs * np.int64(len(self.terms)) + terms

    def search(self, terms: np.ndarray, groups: list[Group], best: list[Best], k: int) -> list[Best]:
        """``best`` of each query after all documents of this shard had their chance. ``terms`` are those of all groups."""
        at = np.searchsorted(self.terms, terms)
        at[(at == len(self.terms)) | (np.append(self.terms, 0)[at] != terms)] = -1
        out = []
        for group in groups:
            places = at[group.terms]
            known = np.flatnonzero(places >= 0)
            n = group.queries[-1] + 1
            out += self._sweep(Group(group.queries[known], places[known], group.weights[known]), best[len(out):len(out) + n], k)
        return out

    def _sweep(self, group: Group, best: list[Best], k: int) -> list[Best]:
        """``best`` after one group of queries, whose terms are places in this shard.

        The cursors of all terms move through the documents in order, side by side. They stop only at
        blocks whose maxima add up to a query's k-th best score, and there at the documents (pivots)
        that reach that score by the terms they hold. Only pivots are scored in full.
        """
        n, row = len(best), self.row[group.terms]
        shares = np.zeros((n, len(self.common)), np.float32)
        shares[group.queries[row >= 0], row[row >= 0]] = group.weights[row >= 0]
        # What common terms add to each document. It is also the least that the document scores.
        reach = shares @ self.common
        least = np.zeros(n)
        new = [i for i, b in enumerate(best) if not b.floor(k)]
        if new and k <= reach.shape[1]:
            least[new] = np.partition(reach[new], -k, axis=1)[:, -k]

        # In the order of terms, so that queries with a term in common read its postings one after another.
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(group.terms[rare], kind="stable")]
        source, parts = _ranges(self.first[group.terms[rare]], self.first[group.terms[rare] + 1])
        weight, query = group.weights[rare][source], group.queries[rare][source]
        cell = query * self.n_blocks + self.part_block[parts]
        bounds = np.bincount(cell, weight * self.part_max[parts], n * self.n_blocks).reshape(n, -1) + reach.reshape(n, -1, BLOCK).max(axis=2)
        for cursor in range(0, self.n_blocks, STRIDE):
            floor = np.maximum(least, [b.floor(k) for b in best])[:, None] * _SLACK
            stops = (bounds >= floor) & (bounds > 0)
            stops[:, :cursor] = stops[:, cursor + STRIDE:] = False
            here = np.flatnonzero(stops.ravel()[cell])
            source, postings = _ranges(self.part[parts[here]], self.part[parts[here] + 1])
            first, total = cursor * BLOCK, reach[:, cursor * BLOCK:(cursor + STRIDE) * BLOCK]
            width = total.shape[1]
            total = total + np.bincount((query[here] * width - first)[source] + self.docs[postings],
                                        weight[here][source] * self.impacts[postings], n * width).reshape(n, width)
            pivots = (total >= floor) & (total > 0)
            crowded = np.flatnonzero(np.count_nonzero(pivots, axis=1) > k)
            if len(crowded):
                pivots[crowded] &= total[crowded] >= np.partition(total[crowded], -k, axis=1)[:, [-k]] * _SLACK
            asking, docs = np.nonzero(pivots)
            scores = self._scores(group, asking, docs + first)
            ends = np.searchsorted(asking, np.arange(n + 1))
            for i in np.flatnonzero(np.diff(ends)):
                own = slice(ends[i], ends[i + 1])
                best[i] = best[i].merged(scores[own], self.ids[docs[own] + first], k)
        return best

    def _scores(self, group: Group, queries: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The full score of each of ``docs`` for the query beside it. Equal texts score the same in any shard, as terms are added in one order."""
        starts, ends = np.searchsorted(group.queries, queries), np.searchsorted(group.queries, queries, "right")
        scores = [np.zeros(0)]
        cuts = np.flatnonzero(np.diff(np.cumsum(ends - starts) // LOOKUPS)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(docs)], strict=True):
            pair, terms = _ranges(starts[a:b], ends[a:b])
            wanted = self._keys(docs[a:b][pair], group.terms[terms])
            at = np.minimum(np.searchsorted(self.own, wanted), len(self.own) - 1)
            held = np.flatnonzero(self.own[at] == wanted)
            scores.append(np.bincount(pair[held], group.weights[terms[held]] * self.own_impacts[at[held]], b - a))
        return np.concatenate(scores)


def _weighted_queries(spark: SparkSession, index: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, terms, weights) of ``queries(query_id, text)``: how often each term stands in the query, times its rarity."""
    frequencies = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.sizes").alias("df"))
    terms = add_columns(queries, "text", _VECTOR, _vectors, keep=["query_id"]).select("query_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    counted = terms.groupBy("query_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("n"))
    idf = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = counted.join(frequencies, "term").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("term", (F.col("n") * idf).alias("weight")))).alias("t"))
    return saved(spark, weighted.select("query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")), "search-queries")


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           shard_rows: int = SHARD_ROWS, query_terms: int = QUERY_TERMS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` documents with the highest BM25 scores for each row of ``queries``.

    ``queries`` has the columns of ``docs`` that are named here; whole texts are queries. Each shard
    is indexed once. Queries then go to all shards in blocks of about ``query_terms`` terms, a bound on what tasks
    receive at a time. A task takes the scores to beat from one of its shards to the next.
    Term and length statistics are those of all documents, so scores compare across shards and
    the merged result is exact. Words are runs of ASCII letters, digits and non-ASCII characters,
    lower-cased (A-Z). A query finds only documents that share a word with it: none if it is null
    or has no word. Ties go to the smaller id. Rows with a null id are left out; queries with one
    id count as one text.
    """
    index = build_index(spark, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null"), shard_rows)
    n_words = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    n_docs, total = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum(n_words), F.lit(0))).first()
    mean_length = max(1.0, total / max(1, n_docs))
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(text_col).alias("text")).where("query_id is not null")
    weighted = _weighted_queries(spark, index, asked, n_docs)

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField("id", kind), T.StructField("score", T.DoubleType())])
    blocks = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // query_terms)
    path = scratch_dir(spark, "search-results")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().combine_chunks())
        index.mapInArrow(_answers(sent, mean_length, k, schema), schema).write.mode("append").parquet(path)
        sent.destroy()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _answers(sent, mean_length: float, k: int, schema: T.StructType):
    """A function from shards to the best documents in them for each query that was ``sent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, best = sent.value, None
        terms, groups = grouped(table["terms"].combine_chunks(), table["weights"].combine_chunks())
        for batch in batches:
            for row in range(batch.num_rows):
                ids, *rest = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                shard = ShardIndex(ids, *rest, mean_length)
                best = best or [Best(np.zeros(0), ids[:0])] * table.num_rows
                best = shard.search(terms, groups, best, k)
        if best:
            query = table["query_id"].combine_chunks().take(pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])))
            found = pa.array(np.concatenate([b.ids for b in best]), batch.schema.field(0).type.value_type)
            yield pa.RecordBatch.from_arrays([query, found, pa.array(np.concatenate([b.scores for b in best]))], schema.names)

    return run

"""Benchmark passages inside training documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import add_columns
from shelfwise.session import saved
from shelfwise.llm.words import ALPHANUMERIC, as_bytes, window_hashes, word_blocks, word_hashes

#: Windows broadcast at a time, about 100 MB. A larger benchmark is scanned for in several passes.
MAX_WINDOWS = 500_000
_FILTER_BITS = 22

_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
FOUND = [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(_SPAN)),
         T.StructField("items", T.ArrayType(T.StringType()))]
FOUND_NAMES = [f.name for f in FOUND]


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = 10) -> DataFrame:
    """(hash, size, words, item): each distinct run of ``size`` normalised words of each item, or all of a shorter item."""

    def windows(texts: pa.Array) -> list[pa.Array]:
        found = [[] for _ in range(len(texts))]
        for block in word_blocks(as_bytes(texts), ALPHANUMERIC, lower=True):
            hashes, raw = word_hashes(block), block.data.tobytes()
            for k, (a, b) in enumerate(zip(block.first[:-1], block.first[1:], strict=True)):
                n = min(size, int(b - a))
                for at, h in enumerate(window_hashes(hashes[a:b], n).view(np.int64).tolist() if n else []):
                    words = b" ".join(raw[s:e] for s, e in zip(block.starts[a + at:a + at + n], block.ends[a + at:a + at + n]))
                    found[block.begin + k].append({"hash": h, "size": n, "words": words.decode(errors="replace")})
        return [pa.array(found, pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int64()), ("words", pa.string())])))]

    one = T.StructType([T.StructField("hash", T.LongType()), T.StructField("size", T.LongType()), T.StructField("words", T.StringType())])
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    listed = add_columns(items, "text", [T.StructField("windows", T.ArrayType(one))], windows, keep=["item"])
    return listed.select("item", F.inline("windows")).distinct()


class _Windows:
    """Windows of one pass: a bit table by hash discards nearly all places before the exact look-up."""

    def __init__(self, rows: list) -> None:
        self.items: dict[int, dict[str, set[str]]] = defaultdict(lambda: defaultdict(set))
        sizes = defaultdict(set)
        for r in rows:
            self.items[r["hash"]][r["words"]].add(r["item"])
            sizes[r["size"]].add(r["hash"])
        self.items = {h: dict(w) for h, w in self.items.items()}
        self.sizes = {n: np.sort(np.array(list(h), np.int64).view(np.uint64)) for n, h in sizes.items()}

    def found(self, block, hashes: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """(first word, end, items) of each verified occurrence in the block."""
        out, raw = [], None
        shift = np.uint64(64 - _FILTER_BITS)
        for n, known in self.sizes.items():
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[known >> shift] = True
            runs = window_hashes(hashes, n)
            at = np.flatnonzero(bits[runs >> shift])
            at = at[known[np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)] == runs[at]]
            inside = block.first[np.searchsorted(block.first, at, side="right")] >= at + n
            for i in at[inside].tolist():
                raw = raw or block.data.tobytes()
                words = b" ".join(raw[s:e] for s, e in zip(block.starts[i:i + n], block.ends[i:i + n])).decode(errors="replace")
                if items := self.items[int(runs[i:i + 1].view(np.int64)[0])].get(words):
                    out.append((i, i + n, items))
        return out


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [{"start": a, "end": b} for a, b in merged]


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", size: int = 10,
                            max_windows: int = MAX_WINDOWS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (start and end word of each hit stretch) and ``items`` found.

    Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased (A-Z). A hit is
    any occurrence of ``size`` consecutive words of an item, or of a whole shorter item, checked
    word by word after its hash matched. Null and empty texts have no words and no hits; an item
    without an id is called by the empty string. Columns named like the new ones are replaced.
    ``keep`` names the columns of ``docs`` to return, all if left out.
    """
    keep = docs.columns if keep is None else keep
    windows = saved(spark, benchmark_windows(benchmark, item_col, item_text_col, size), "benchmark-windows")
    passes = max(1, -(-windows.count() // max_windows))
    for k in range(passes):
        rows = windows.where(F.pmod("hash", F.lit(passes)) == k).collect()
        known = spark.sparkContext.broadcast(_Windows(rows))

        def scan(texts: pa.Array, known=known) -> list[pa.Array]:
            n_words, spans, items = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
            for block in word_blocks(as_bytes(texts), ALPHANUMERIC, lower=True):
                n_words[block.begin:block.begin + len(block.first) - 1] = np.diff(block.first)
                for start, end, ids in known.value.found(block, word_hashes(block)):
                    doc = int(np.searchsorted(block.first, start, side="right")) - 1
                    base = int(block.first[doc])
                    spans[block.begin + doc].append((start - base, end - base))
                    items[block.begin + doc] |= ids
            pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(n_words), pa.array([_merge(s) for s in spans], pairs),
                    pa.array([sorted(i) for i in items], pa.list_(pa.string()))]

        if k == 0:
            docs = add_columns(docs, text_col, FOUND, scan, keep if passes == 1 else None)
        else:
            more = [T.StructField(f"_more_{f.name}", f.dataType) for f in FOUND]
            docs = add_columns(docs, text_col, more, scan)
            docs = (docs.withColumn("spans", _joined(F.concat("spans", "_more_spans")))
                    .withColumn("items", F.array_sort(F.array_union("items", "_more_items")))
                    .drop(*(f.name for f in more)))
        if passes > 1:
            docs = saved(spark, docs, "scanned")
            known.destroy()
    return docs.select(*(c for c in keep if c not in FOUND_NAMES), *FOUND_NAMES)


def _joined(spans):
    """Overlapping or touching spans become one."""
    none = F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)")

    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), none, add)


def without_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with their own columns, whose text holds no benchmark passage."""
    plain = docs.select(F.struct(*docs.columns).alias("row"), F.col(options.get("text_col", "text")).alias("text"))
    found = find_benchmark_passages(spark, plain, benchmark, **(options | {"text_col": "text"}))
    return found.where(F.size("items") == 0).select("row.*")

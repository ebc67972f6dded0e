"""Language of texts from word frequencies, with character n-grams for words never seen."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import add_columns

UNDETERMINED = "und"
#: Labelled rows that a model learns from, for each language.
SAMPLE_ROWS = 1_000
LONGEST_GRAM = 5
KEPT_WORDS = 400_000
#: Parts in which the labelled rows of one language are ranked first.
SALTS = 64

_letters = regex.compile(r"\p{L}+").findall


def _grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def labelled_sample(docs: DataFrame, usable: Column, key_col: str, lang_col: str, rows: int) -> DataFrame:
    """Up to ``rows`` of the ``usable`` labelled rows of each language (more only on equal keys), by smallest key hash.

    Only keys and labels are ranked, in ``SALTS`` parts per language and then the first ``rows`` of
    each part together, so a language with most of the rows does not fill one task. Texts are read
    once the hash bound of each language is known.
    """
    order = F.xxhash64(F.col(key_col).cast("string"))
    known = docs.where(usable & F.col(lang_col).isNotNull())
    ranked = known.select(F.col(lang_col).alias("lang"), order.alias("order"), F.pmod(order, F.lit(SALTS)).alias("salt"))
    for part in (["lang", "salt"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy("order"))).where(F.col("rank") <= rows)
    bounds = ranked.groupBy("lang").agg(F.max("order")).collect()
    chosen = [(F.col(lang_col) == lang) & (order <= bound) for lang, bound in bounds]
    return known.where(reduce(or_, chosen, F.lit(False)))


class LanguageModel:
    """Log frequencies of words and of character n-grams, with a value for every language."""

    def __init__(self, languages: list[str], sizes: np.ndarray, grams: list[str], counts: np.ndarray) -> None:
        """``sizes``: the length of each n-gram, 0 for a whole word; ``counts``: a column for each language."""
        self.languages = languages
        self.rows = {(size, gram): k for k, (size, gram) in enumerate(zip(sizes.tolist(), grams, strict=True))}
        smooth = counts + 0.5
        totals = np.array([smooth[sizes == size].sum(axis=0) for size in range(LONGEST_GRAM + 1)])
        self.logs = np.log(smooth / totals[sizes]).astype(np.float32)
        self._seen: dict[str, np.ndarray] = {}

    def word(self, word: str) -> np.ndarray:
        """Log frequency per language of a known word; else the mean over its longest known n-grams."""
        if (found := self._seen.get(word)) is not None:
            return found
        if len(self._seen) >= KEPT_WORDS:
            self._seen.clear()
        known = [k] if (k := self.rows.get((0, word))) is not None else []
        size = LONGEST_GRAM
        while not known and size:
            known = [k for g in _grams(word, size) if (k := self.rows.get((size, g))) is not None]
            size -= 1
        found = self._seen[word] = self.logs[known].mean(axis=0) if known else np.zeros(len(self.languages), np.float32)
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(_letters(text.lower())) if text else None
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        logs = np.array(list(counts.values()), np.float32) @ np.array([self.word(w) for w in counts])
        weights = np.exp((logs - logs.max()).astype(np.float64))
        best = int(logs.argmax())
        return self.languages[best], float(weights[best] / weights.sum())


def fit_language_model(sample: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count words and character n-grams per language. Those seen once are left out: such words are as good as unseen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[lang].update(_letters((text or "").lower()))
        for lang, words in totals.items():
            grams: dict[int, Counter] = defaultdict(Counter, {0: words})
            for word, n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        grams[size][gram] += n
            for size, found in grams.items():
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "size": pa.array([size] * len(found), pa.int64()),
                                                  "gram": list(found), "n": list(found.values())})

    languages = sorted(r[0] for r in sample.select(lang_col).distinct().collect())
    counted = sample.select(text_col, lang_col).mapInArrow(count, "lang string, size long, gram string, n long")
    table = counted.groupBy("size", "gram").agg(
        F.sum("n").alias("all"), *(F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}")
                                   for k, lang in enumerate(languages))).where(F.col("all") > 1).toPandas()
    return LanguageModel(languages, table["size"].to_numpy(np.int64), table["gram"].tolist(),
                         table[[f"n{k}" for k in range(len(languages))]].to_numpy(np.float64))


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of that language in the likelihood of the whole text.

    Null texts and texts without a letter get ``und`` and zero, as do all if the model knows no
    language. Columns of these names are replaced.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return add_columns(docs, text_col, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())],
                       run, keep)


def held_out(key_col: str = "doc_id") -> Column:
    """True for the third of the rows that no model learns from; null keys are not held out."""
    return F.coalesce(F.crc32(F.col(key_col).cast("string")) % 3 == 1, F.lit(False))

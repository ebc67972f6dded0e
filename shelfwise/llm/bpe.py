"""Encoding texts to ids with a byte-pair vocabulary, and decoding ids to text."""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import add_columns

#: Longer words are merged with a heap, as scanning all their ranks again and again grows with the square.
SHORT = 100
#: Encoded words in each of the two generations that a task keeps for later texts.
KEPT_WORDS = 100_000
_NONE = 1 << 40
#: Stands for the end of a text among ids.
_END = -1


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _KnownWords(dict[str, bytes]):
    """Ids of the words met lately. When they are many, those not met since the last time go."""

    def __init__(self, encode: Callable[[str], list[int]], fixed: dict[str, bytes]) -> None:
        super().__init__(fixed)
        self.encode, self.fixed, self.older = encode, fixed, {}

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is None:
            ids = np.array(self.encode(word), np.int32).tobytes()
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
            self.update(self.fixed)
        self[word] = ids
        return ids


class Vocabulary:
    """A word-level byte-pair vocabulary from a ``tokenizers`` JSON file with an end-of-word suffix.

    Texts are composed (NFC), lower-cased character by character and cut by the file's pattern;
    white space goes. Special tokens in a text get their own ids. Letters added to Unicode lately
    may be cut from their neighbours elsewhere, and rows of rare marks ordered otherwise, than in
    libraries with older character tables.
    """

    def __init__(self, spec: dict[str, Any]) -> None:
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        suffix: str = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, at in (ids | special).items():
            self.tokens[at] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        # Bytes without a token of their own get an id past the last one, which no pair has.
        self.inner = [ids.get(c, len(self.tokens)) for c in _byte_characters()]
        self.final = [ids.get(c + suffix, len(self.tokens)) for c in _byte_characters()]
        # Half of a surrogate pair is in no valid text, so it can mark a special token.
        self.marks = {token: chr(0xD800 + k) for k, token in enumerate(special)}
        self.fixed = {"\n": _END} | {self.marks[token]: at for token, at in special.items()}
        self.pattern = "[\n\ud800-\udfff]|" + spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._prepare()

    def _prepare(self) -> None:
        self._cut = regex.compile(self.pattern).findall
        self._known = _KnownWords(self.merge, {mark: np.int32(at).tobytes() for mark, at in self.fixed.items()})

    def __getstate__(self) -> dict[str, Any]:
        return {k: v for k, v in vars(self).items() if k not in ("_cut", "_known")}

    def __setstate__(self, state: dict[str, Any]) -> None:
        vars(self).update(state)
        self._prepare()

    def merge(self, word: str) -> list[int]:
        """The ids of one word: the pair of parts with the lowest rank joins first, the leftmost of equals."""
        data = word.encode()
        parts = [self.inner[b] for b in data]
        parts[-1] = self.final[data[-1]]
        parts = self._merge_long(parts) if len(parts) > SHORT else self._merge_short(parts)
        return [p for p in parts if p < len(self.tokens)]

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(pair, _NONE) for pair in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == _NONE:
                break
            i = ranks.index(low)
            parts[i] = self.merged[low]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), _NONE)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 1) for i in range(n - 1) if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, j = heapq.heappop(heap)
            if after[i] != j or parts[i] < 0 or self.ranks.get((parts[i], parts[j])) != r:
                continue
            parts[i], parts[j] = self.merged[r], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (x := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (x, a, b))
        return [p for p in parts if p >= 0]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin and end. Null counts as empty."""
        joined = "".join([(t or "").replace("\n", " ") + "\n" for t in texts])
        # The blanks keep a mark apart from punctuation, which the pattern would take together with it.
        for token, mark in self.marks.items():
            joined = joined.replace(token, f" {mark} ")
        if not joined.isascii():
            joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ")
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, self._cut(joined.lower()))), np.int32)
        ends = np.flatnonzero(ids == _END)
        return ids[ids != _END], np.concatenate(([0], ends - np.arange(len(ends))))


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        return Vocabulary(json.load(f))


def encode(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", out: str = "ids",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(texts: pa.Array) -> list[pa.Array]:
        ids, bounds = shared.value.encode(texts.to_pylist())
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]

    return add_columns(docs, text_col, [T.StructField(out, T.ArrayType(T.IntegerType()))], run, keep)


def decode(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", out: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the tokens of each id list, special ones included, joined by spaces.

    The vocabulary file names no decoder, so word ends stay marked. Null gives an empty text.
    """
    shared = spark.sparkContext.broadcast(pa.array(vocabulary.tokens))

    def run(ids: pa.Array) -> list[pa.Array]:
        tokens = shared.value.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        return [pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tokens), " ")]

    return add_columns(docs, ids_col, [T.StructField(out, T.StringType())], run, keep)


def encoded_digests(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, number of tokens, and SHA-256 of the space-joined ids and of the decoded text."""
    ids = encode(spark, docs, vocabulary, text_col, keep=[id_col])
    return decode(spark, ids, vocabulary, keep=[id_col, "ids"]).select(
        id_col, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Sharding, benchmark passages, encoding and language identification against plain Python."""

import hashlib
import os
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import bpe, language
from shelfwise.llm.contamination import find_benchmark_passages, without_contaminated
from shelfwise.llm.sharding import assign_shards, lookup_table, write_shards


def test_lookup_table_is_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    table, fewer = lookup_table(names, 5003), lookup_table(names[:-1], 5003)
    counts = Counter(table.tolist())
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = ((table != fewer) & (table != 9)).mean()
    assert moved < 0.1
    for bad in ((names, 5000), (["a", "a"], 7), ([], 7)):
        with pytest.raises(ValueError):
            lookup_table(*bad)


def test_shards_keep_every_row(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (None, None), (None, "c"), *((k, "x") for k in range(2, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    out = assign_shards(spark, docs, ["doc_id"], ["a", "b", "c"], 101)
    assert out.columns == ["doc_id", "slot", "shard"]
    assert out.count() == len(rows) and out.where("doc_id = 1 or doc_id is null").select("doc_id", "slot").distinct().count() == 2
    write_shards(out, str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 3
    assert assign_shards(spark, docs.limit(0), ["doc_id"], ["a"], 3).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def slow_hits(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        n = min(size, len(own))
        for w in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == w:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("max_windows", [1000, 12])
def test_benchmark_passages_match_brute_force(spark, max_windows):
    rng = random.Random(1)
    vocabulary = ["ein", "Été", "x1", "THE", "of", "q"]
    items = [(k, " ".join(rng.choices(vocabulary, k=14))) for k in range(5)]
    items += [(7, items[0][1].upper()), (8, "short one"), (9, None), (10, "..."), (11, "")]
    texts = [None, "", "Short, ONE!", "short\none short", " ".join(i[1] or "" for i in items), "short " * 5000]
    for _ in range(40):
        filler = rng.choices(vocabulary, k=rng.randrange(60))
        at = rng.randrange(len(filler) + 1)
        texts.append(" - ".join([*filler[:at], *(items[rng.randrange(5)][1].split()[rng.randrange(4):]), *filler[at:]]))
    texts += texts[-2:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit(3))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(spark, docs, bench, max_windows=max_windows).collect()
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in found}
    expected = {k: slow_hits(t, items) for k, t in enumerate(texts)}
    assert got == expected
    clean = without_contaminated(spark, docs, bench, max_windows=max_windows)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [k for k, e in expected.items() if not e[1]]
    assert find_benchmark_passages(spark, docs.limit(0), bench).count() == 0
    assert find_benchmark_passages(spark, docs, bench.limit(0)).where("size(items) > 0").count() == 0


def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return os.path.join(folder, "word_bpe_49k.json")


def test_encoding_matches_the_tokenizers_library(spark, sf0001):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    theirs = Tokenizer.from_file(path)
    theirs.no_truncation()
    theirs.no_padding()
    rng = random.Random(2)
    texts = [None, "", " \n", "Hello<|endoftext|> WORLD<|startoftext|>", "The end.<|endoftext|>",
             "!!<|startoftext|>?", "(<|endoftext|><|endoftext|>)", "+<|endoftext|>\u0301'<|startoftext|>s",
             "<|x|> don't WE'LL 'S", "ΟΔΟΣ Σ ǅ İstanbul ﬁ é Ⅷ²",
             "a" * 5000, "".join(rng.choices("abcdefgh", k=3000)), "\x1c\x85᠎​　 tab\x0bx", "漢字 かな 😀👍🏽 Привет",
             "word " * 20000]
    texts += ["".join("a" + chr(c) for c in range(k, k + 997) if unicodedata.category(chr(c)) not in ("Cs", "Cn")) for k in range(0, 0x30000, 997)]
    texts += [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    got = {r["doc_id"]: tuple(r)[1:] for r in bpe.encoded_digests(spark, docs, bpe.load_vocabulary(path)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for k, text in enumerate(texts):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert got[k] == (len(ids), digest(" ".join(map(str, ids))), digest(theirs.decode(ids, skip_special_tokens=False))), (k, text[:50])


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "", None), (-3, "12 -- 34", "fr"), (-3, "12 -- 34", "fr"), (None, "the the", None)],
                                docs.schema)
    docs = docs.unionByName(odd)
    model = language.fit_language_model(language.labelled_sample(docs, ~language.held_out(), "doc_id", "lang", 100))
    rows = language.identify_languages(spark, docs, model).withColumn("held_out", language.held_out()).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in rows if r["doc_id"] in (-1, -2, -3)} == {"und"}
    tested = [r["lang"] == r["lang_pred"] for r in rows if r["held_out"] and r["doc_id"] >= 0]
    assert len(tested) > 200 and sum(tested) / len(tested) > 0.97
    unlearned = language.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(spark, odd, unlearned).collect()} == {"und"}

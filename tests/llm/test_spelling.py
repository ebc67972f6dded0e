"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm import spelling


def slow_near(a, b):
    if a == b:
        return False
    letters = set(b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    return b in edits


def slow_variants(words, min_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= min_count}
    near = {w: [o for o in counts if slow_near(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, counts[w], len(near[w]), form[w] or "", counts.get(form[w], 0), root(w)) for w in counts)


def found(df):
    return sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in df.collect())


@pytest.mark.parametrize("block", [4, 1_000])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(5)
    words = ["a", "b", "ab", "ba", "", None, "×÷", "naïve", "naive", "naives", "x" * 3_000, "x" * 3_001]
    words += ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(150)]
    rows = [w for w in words for _ in range(rng.choice([1, 2, 2, 3, 10, 50, 300]))]
    made = spelling.spelling_variants(spark, spark.createDataFrame([(w,) for w in rows], "word string"), min_count=2, ratio=5)
    assert found(made) == slow_variants(rows, 2, 5)


def test_chains_end_at_the_last_form(spark):
    counts = {"colour": 1, "colours": 5, "colourss": 25, "colourxss": 125, "colourxyss": 625}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    made = spelling.spelling_variants(spark, spark.createDataFrame(rows, "word string"), min_count=1, ratio=5).collect()
    assert {r.root for r in made} == {"colourxyss"}


def test_words_are_whole_runs_with_only_ascii_lowered(spark):
    texts = ["Größe GROESSE Éclair×x 12ab3 a", None, "", "ABC" * 20_000, "日本 strasse\nStraße"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for least in (1, 6):
        slow = [(i, "".join(c.lower() if c.isascii() else c for c in run)) for i, t in enumerate(texts)
                for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) >= least]
        assert sorted(tuple(r) for r in spelling.words_of(docs, "id", min_length=least).collect()) == sorted(slow)


def test_no_words(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([(None,)], "word string")).count() == 0

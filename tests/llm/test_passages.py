"""Repeated passages and licence places against plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import NOTICES, PHRASES
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.repeated_passages import remove_repeated_passages


def slow_removal(rows, size):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = set()
        for i in range(len(words) - size + 1):
            w = tuple(words[i:i + size])
            if w in seen:
                gone |= set(range(i, i + size))
            seen.add(w)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize(("size", "filter_bits", "hot", "hash_bits"), [(20, 29, 10_000, 64), (20, 20, 3, 64), (4, 8, 20, 64), (20, 8, 20, 3)])
def test_repeated_passages_match_brute_force(spark, size, filter_bits, hot, hash_bits):
    """The last case leaves 3 bits of the first hash, so that most different windows share it."""
    rng = random.Random(size)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(15, 60))) for _ in range(6)]
    texts = [None, "", "one", "ha " * 100, "x y z " * 50, "x\ty\nz " * 30, "x\x1cy é\xa0b"]
    for _ in range(40):
        parts = [rng.choice([rng.choice(passages), " ".join(rng.choices("abcdefghijk", k=rng.randrange(40)))]) for _ in range(4)]
        texts.append("\n".join(parts))
    texts += texts[8:12]
    rows = [(k, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("clash")).repartition(5)
    got = remove_repeated_passages(spark, docs, size=size, filter_bits=filter_bits, hot=hot, hash_bits=hash_bits).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == slow_removal(rows, size)
    assert remove_repeated_passages(spark, docs.limit(0)).collect() == []


def test_repeated_ids_and_rows_keep_one_copy_of_a_passage(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (1, text + " more"), (None, text), (2, text)]
    got = remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5
    assert [r["n_removed"] for r in got if r["doc_id"] is None] == [0]
    assert {r["n_removed"] for r in got if r["doc_id"] is not None} == {30}


def slow_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(own)] == own]
    return len(words), sorted(places)


def test_license_places(spark):
    rng = random.Random(4)
    vocabulary = ["gnu", "general", "public", "license", "apache", "CC", "by", "MIT", "License.", "é"]
    texts = [None, "", "cc", "MIT-License", *(" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(60))]
    mit = NOTICES["mit-text"].split()
    texts += ["Start here. " + " ".join([*mit[:30], "by", "the", "way", *mit[32:]]) + " the end", " ".join(mit[:20]), "cc by " * 5000]
    rows = [*enumerate(texts), (4, texts[4]), (None, "cc by")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit(1))
    got = scan_licenses(spark, docs).collect()
    plain = lambda r: (r["n_words"], sorted((p["start"], p["label"]) for p in r["found"] if p["phrase"]))
    assert sorted(((r["doc_id"], plain(r)) for r in got), key=str) == sorted(((k, slow_places(t)) for k, t in rows), key=str)
    notices = {r["doc_id"]: [(p["label"], p["start"]) for p in r["found"] if not p["phrase"]] for r in got}
    assert notices[64] == [("mit-text", 2)]
    assert not any(v for k, v in notices.items() if k != 64)
    assert scan_licenses(spark, docs.limit(0)).collect() == []


def test_versions_and_variants_of_licenses_are_told_apart(spark):
    """Every notice is found as itself alone, also with numbered clauses and with another one behind it."""
    texts = {label: " ".join(text.split()) for label, text in NOTICES.items()}
    rows = [(label, text) for label, text in texts.items()]
    rows += [("bsd-3-clause-text", texts["bsd-3-clause-text"].replace("Redistributions of", "1. Redistributions of").replace(
        "Redistributions in", "2. Redistributions in").replace("Neither", "3. Neither"))]
    rows += [("gpl-2.0-text,mit-text", f"{texts['gpl-2.0-text']} {texts['mit-text']}"), ("gpl-3.0-text", f"{texts['gpl-3.0-text']} " * 300)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["found"] for r in scan_licenses(spark, docs).collect()}
    assert [",".join(sorted({p["label"] for p in got[k] if not p["phrase"]})) for k in range(len(rows))] == [label for label, _ in rows]
    assert len([p for p in got[len(rows) - 1] if not p["phrase"]]) == 300

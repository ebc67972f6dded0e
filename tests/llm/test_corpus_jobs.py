"""Every column that the corpus jobs return, over small tables, against plain Python."""

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from shelfwise.llm import queries
from tests.llm.test_near_duplicates import slow_fingerprint, slow_groups
from tests.llm.test_passages import slow_places, slow_removal
from tests.llm.test_text_operators import slow_hits

ENGLISH = "the house of this old man and what they would have for the winter was not in that book".split()
GERMAN = "das haus und der alte mann nicht mit dem buch ist ein winter auf die wir haben für".split()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents that share passages, hold benchmark items and name licences, besides odd ones; and pages with equal contents."""
    rng = random.Random(11)
    items = [(f"b{k}", " ".join(rng.choices(ENGLISH, k=13))) for k in range(12)] + [("b90", None), ("b91", "Odd item"), ("b92", "")]
    shared = " ".join(rng.choices(GERMAN, k=35))
    docs = [(1, None, None), (2, "", "en"), (3, "12 -- 7", "de"), (4, "An ODD item. GNU General Public License, or MIT license", "en")]
    for k in range(5, 70):
        words, lang = (ENGLISH, "en") if k % 2 else (GERMAN, "de")
        parts = [" ".join(rng.choices(words, k=rng.randrange(30, 60)))]
        if k % 5 == 0:
            parts.append(shared)
        if k % 7 == 0:
            parts += [rng.choice(items[:12])[1].upper(), rng.choice(items[:12])[1], "cc by, apache license and CC-BY"]
        docs.append((k, "\n".join(parts), lang))
    docs += [(70, docs[20][1], "en"), (71, docs[21][1] + " end", "de")]
    pages = [(k, None, html) for k, html in enumerate([None, "", "<p>é</p>", "<p>é</p>", "x" * 999, "x" * 999, *["é" * 500] * 3, "y" * 5000, "WARC/1.1\r\n" * 200])]
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (("documents", [(k, t, lang, "web", len(t or "")) for k, t, lang in docs],
                                "doc_id long, text string, lang string, source string, n_chars long"),
                               ("benchmark", items, "item_id string, text string"), ("pages", pages, "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs, items, pages


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_near_duplicate_documents(spark, tables):
    folder, docs, _, _ = tables
    prints = [slow_fingerprint(text) for _, text, _ in docs]
    groups = slow_groups(prints)
    lowest = {g: min(k for (k, _, _), other in zip(docs, groups) if other == g) for g in groups}
    df = queries.near_duplicate_documents(spark, folder)
    assert df.columns == ["doc_id", "fingerprint", "component_id"]
    assert by_id(df) == {k: (f"{p:016x}", lowest[g]) for (k, _, _), p, g in zip(docs, prints, groups)}


def test_benchmark_contamination(spark, tables):
    folder, docs, items, _ = tables
    expected = {}
    for k, text, _ in docs:
        n_words, n_hit, found = slow_hits(text, items)
        expected[k] = (n_words, n_hit, len(found), sha256(",".join(found)), n_hit > 0)
    df = queries.benchmark_contamination(spark, folder)
    assert df.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert by_id(df) == expected and max(e[2] for e in expected.values()) > 1


def test_license_mentions(spark, tables):
    folder, docs, _, _ = tables
    expected = {}
    for k, text, _ in docs:
        n_words, places = slow_places(text)
        starts, labels = [s for s, _ in places], ",".join(sorted({label for _, label in places}))
        expected[k] = (n_words, len(places), min(starts, default=None), max(starts, default=None), labels, labels, float(bool(places)))
    df = queries.license_mentions(spark, folder)
    assert df.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert by_id(df) == expected and expected[4][4] == "gpl,mit"


def test_documents_without_repeats(spark, tables):
    folder, docs, _, _ = tables
    expected = {k: (n, gone, sha256(kept)) for k, (n, gone, kept) in slow_removal([(k, t) for k, t, _ in docs], 20).items()}
    df = queries.documents_without_repeats(spark, folder)
    assert df.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert by_id(df) == expected and sum(e[1] > 0 for e in expected.values()) > 10


def test_encoded_documents(spark, tables):
    folder, docs, _, _ = tables
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    expected = {}
    for k, text, _ in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[k] = (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False)))
    df = queries.encoded_documents(spark, folder, path)
    assert df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert by_id(df) == expected


def test_archived_pages(spark, tables):
    folder, _, _, pages = tables
    payloads = {k: (html or "").encode() for k, _, html in pages}
    expected = {}
    for k, payload in payloads.items():
        first = max(other for other, p in payloads.items() if p == payload) if len(payload) >= 1000 else k
        expected[k] = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if first == k else "revisit", None if first == k else first)
    df = queries.archived_pages(spark, folder)
    assert df.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert by_id(df) == expected and sum(e[2] == "revisit" for e in expected.values()) == 2


def test_document_languages(spark, tables):
    folder, docs, _, _ = tables
    df = queries.document_languages(spark, folder)
    assert df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = by_id(df)
    assert {k: held_out for k, (held_out, _, _) in got.items()} == {k: zlib.crc32(str(k).encode()) % 3 == 1 for k, _, _ in docs}
    assert {k for k, (_, lang, _) in got.items() if lang == "und"} == {1, 2, 3}
    assert all(0 <= score <= 1 for _, _, score in got.values())
    spoken = {k: "en" if k % 2 else "de" for k in range(5, 70) if k % 5 and k % 7}
    assert {k: got[k][1] for k in spoken} == spoken


def test_sharded_documents(spark, tables):
    folder, docs, _, _ = tables
    first, again = by_id(queries.sharded_documents(spark, folder)), by_id(queries.sharded_documents(spark, folder))
    assert first == again and first.keys() == {k for k, _, _ in docs}

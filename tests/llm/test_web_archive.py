"""Pages written to archives and read back, with records hidden inside payloads."""

import hashlib
import random

from pyspark.sql import functions as F

from shelfwise.llm.web_archive import read_archives, write_archives

MAGIC = "WARC/1.1\r\n"


def expected_rows(rows):
    last = {}
    for key, _, html in rows:
        if html and len(html.encode()) >= 1000:
            last[html] = max(last.get(html, -1), key if key is not None else -1)
    out = []
    for key, _, html in rows:
        data = (html or "").encode()
        other = last.get(html)
        again = key is not None and other is not None and other != key
        out.append((key, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", other if again else None))
    return sorted(out, key=str)


def read_rows(spark, path):
    got = read_archives(spark, path).collect()
    for r in got:
        if r["record_type"] == "response":
            assert hashlib.sha1(r["payload"]).hexdigest() == r["payload_digest"] and len(r["payload"]) == r["payload_bytes"]
    number = lambda v: None if v is None else int(v)
    return sorted(((number(r["record_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], number(r["refers_to"])) for r in got), key=str)


def test_round_trip_in_small_splits(spark, tmp_path):
    rng = random.Random(6)
    # Made-up records inside payloads: cut short, with wrong lengths, and copied whole.
    fake = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:5>\r\nContent-Length: 20\r\n\r\n{'x' * 20}"
    rows = [(1, "http://a/é\r\nb", None), (2, None, ""), (3, "u", MAGIC), (4, "u", MAGIC * 3 + "Content-Length: 99999\r\n\r\n"),
            (5, "u", fake), (6, "u", f"é{fake}\r\n\r\n"), (7, "u", f"{fake}\r\n\r\n{fake}\r\n\r\n"), (None, "u", "no id" * 300)]
    for k in range(10, 150):
        filler = "".join(rng.choices("aé\r\n<WRC/1.", k=rng.randrange(3000)))
        rows.append((k, f"http://h/{k}", rng.choice([filler, filler + fake, rows[-1][2], filler + MAGIC + filler])))
    rows.append(rows[-1])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    write_archives(spark, pages, str(tmp_path / "warc"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for size in ("7001b", old[0]):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b")
            assert read_rows(spark, str(tmp_path / "warc")) == expected_rows(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])


def test_no_pages(spark, tmp_path):
    write_archives(spark, spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).collect() == []


def test_archives_of_others(spark, tmp_path):
    # Made-up records of version 1.0 with ids of their own, one with HTTP headers of 30,000 bytes.
    def record(name, headers, payload):
        block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n{payload}".encode()
        return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    cookies = "\r\n".join(f"Set-Cookie: c{k}={'x' * 90}" for k in range(300))
    payloads = {"a": "plain", "b": "after long headers\r\n\r\né", "c": "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc"}
    (tmp_path / "other.warc").write_bytes(b"".join(record(n, cookies if n == "b" else "Server: x", p) for n, p in payloads.items()))
    made = read_archives(spark, str(tmp_path)).collect()
    as_text = lambda p: bytes(p).decode() if not isinstance(p, str) else p
    assert {r.record_id: as_text(r.payload) for r in made} == {f"<urn:uuid:{n}>": p for n, p in payloads.items()}

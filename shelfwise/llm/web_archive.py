"""Web pages as WARC archives: written as plain text output, read back in splits."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import saved

#: Start of a record, up to the minor version: archives of version 1.0 are read as well.
MAGIC = "WARC/1."
BLANK = "\r\n\r\n"
#: Equal payloads from this size on are stored once.
SHARED_BYTES = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", shared_bytes: int = SHARED_BYTES) -> None:
    """Write one record per row to archives in ``path``, one per task.

    Of equal payloads of ``shared_bytes`` or more, the row with the largest id is stored as a
    response; the others become revisits that refer to it. A null payload is empty. A null id is
    never shared. The records are strings, so Spark's text writer commits the files.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= shared_bytes).select("id", "digest")
    kept = large.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = saved(spark, large.join(kept, "digest").where("id < original").select("id", "digest", "original").distinct(), "revisits")
    joined = rows.join(revisits, ["id", "digest"], "left")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BLANK))
    again = F.col("original").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "payload"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(f"{MAGIC}1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", _urn(F.col("id"))),
        line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Profile", F.when(again, _REVISIT)), line("WARC-Refers-To", F.when(again, _urn(F.col("original")))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(BLANK), block)
    joined.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def _record_starts(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """(piece, owner) for every piece that starts no record; ``owner`` is the piece whose record holds it.

    Each piece follows a magic string and so may start a record; its header then says where the
    next one starts. Only starts that such links reach from the beginning of the file are real.
    Nearly all candidates point at the very next one, so stretches of these count as one node;
    pointer jumping over the nodes doubles the links' reach in each round.
    """
    in_file = Window.partitionBy("file").orderBy("split", "piece")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    header_bytes = F.octet_length("header")
    placed = pieces.select("file", "split", "piece", header_bytes.alias("header_bytes"), _header("content-length").try_cast("long").alias("length"),
                           F.coalesce(F.sum(F.col("bytes") + len(MAGIC)).over(before), F.lit(0)).alias("end_of_magic"))
    at = F.col("end_of_magic") - len(MAGIC)
    links = placed.where(at >= 0).select(
        "file", "piece", at.alias("at"), (F.col("end_of_magic") + F.col("header_bytes") + 2 * len(BLANK) + F.col("length")).alias("to"))
    by_place = Window.partitionBy("file").orderBy("at")
    links = saved(spark, links.withColumn("next_one", F.coalesce(F.col("to") == F.lead("at").over(by_place), F.lit(False))), "record-links")
    entered = links.where(~F.col("next_one") & F.col("to").isNotNull()).select("file", F.col("to").alias("at"), F.lit(True).alias("entered")).distinct()
    starts_node = ~F.lag("next_one", 1, False).over(by_place) | F.coalesce("entered", F.lit(False))
    members = links.join(entered, ["file", "at"], "left").withColumn("starts_node", starts_node.cast("int")).withColumn(
        "node", F.sum("starts_node").over(by_place)).select("file", "piece", "at", "to", "node")
    members = saved(spark, members, "record-nodes")
    nodes = members.groupBy("file", "node").agg(F.min("at").alias("at"), F.max_by("to", "at").alias("to"))
    known = nodes.select("file", F.col("at").alias("to"))
    jumps = saved(spark, nodes.select("file", "at", "to").join(known, ["file", "to"]).select("file", "at", "to").where("to > at"), "jumps")
    reached = saved(spark, nodes.where("at = 0").select("file", "at"), "reached")
    while not jumps.isEmpty():
        reached = saved(spark, reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct(), "reached")
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = saved(spark, jumps.join(onward, ["file", "to"]).select("file", "at", F.col("further").alias("to")), "jumps")
    real = nodes.join(reached, ["file", "at"]).select("file", "node", F.lit(True).alias("real"))
    owner = F.last(F.when(F.col("real"), F.col("piece")), ignorenulls=True).over(by_place)
    return members.join(real, ["file", "node"], "left").withColumn("owner", owner).where("real is null").select("piece", "owner")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: type, id, target, payload digest, what a revisit refers to, and the payload.

    Large files are read in splits, cut at each magic string. A payload may hold such strings, or
    whole records; those are found out by following the records' lengths, and stay payload.
    ``payload_bytes`` is the size of the full payload, also for revisits, whose ``payload`` is
    null. Ids that :func:`write_archives` gave are returned as the keys they stand for, others as they are.
    Folders without records give no rows.
    """
    raw = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("piece"), "value")
    pieces = saved(spark, raw, "pieces").withColumn("bytes", F.octet_length("value")).withColumn("header", F.substring_index("value", BLANK, 1))
    inner = saved(spark, _record_starts(spark, pieces), "inner-pieces")
    joined = inner.unionByName(inner.select(F.col("owner").alias("piece"), "owner").distinct())
    whole = pieces.join(inner.select("piece").unionByName(inner.select(F.col("owner").alias("piece"))).distinct(), "piece", "left_anti")
    rejoined = pieces.join(joined, "piece").groupBy("owner").agg(
        F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts"), F.min_by("header", "piece").alias("header")).select(
        "header", F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))
    records = whole.where("bytes > 0").select("header", "value").unionByName(rejoined)
    body = F.substring(F.col("value").cast("binary"), F.octet_length("header") + len(BLANK) + 1, _header("content-length").cast("int"))
    http = F.substring_index(F.substring("value", F.length("header") + len(BLANK) + 1, F.length("value")), BLANK, 1)
    records = records.withColumn("body", body).withColumn("http", http)

    def key(name: str) -> Column:
        own = F.regexp_extract(_header(name), r"^<urn:page:(.*)>$", 1)
        return F.when(_header(name).startswith("<urn:page:"), F.url_decode(F.nullif(own, F.lit("")))).otherwise(_header(name))

    payload = F.substring("body", F.octet_length("http") + len(BLANK) + 1, 2_147_483_647)
    kind = _header("warc-type")
    return records.select(
        kind.alias("record_type"), key("warc-record-id").alias("record_id"), _header("warc-target-uri").alias("target_uri"),
        F.regexp_replace(_header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"), key("warc-refers-to").alias("refers_to"),
        F.regexp_extract("http", r"(?im)^content-length:\s*(\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.when(kind == "response", payload).alias("payload"))

"""WARC archives: write captured pages, and read archives back as one row for each capture.

A capture is three records: the request, the response (or a revisit that
points to an earlier response with the same payload) and metadata. Request and
metadata name the response in ``WARC-Concurrent-To``, and the reader joins the
three through it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, block_bytes long, fields map<string,string>, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it; 20 bits at a time through Spark's base conversion."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page: Column, digest: Column, copy: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(page.cast("string"), F.lit("-")), digest, copy.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _lines(*lines: Column | str | None) -> Column:
    return F.concat(*(F.concat(x if isinstance(x, Column) else F.lit(x), F.lit(END)) for x in lines if x is not None))


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC 1.1 files to the new folder ``path``.

    Of the pages whose payloads are equal and have ``revisit_from`` bytes or
    more, the one with the largest page_id is written as a response, the
    others as revisits of it. A NULL html is an empty payload. Rows that tie
    for the largest id are all responses; rows without an id revisit one that
    has an id. Payloads move once, spread by page id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    small = rows.where(F.octet_length("html") >= revisit_from).groupBy("digest", "page_id").agg(F.count("*").alias("n"))
    first = small.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("ids")).where("ids > 1").drop("ids")
    again = small.join(first, "digest").where("page_id is null or page_id < first_id")
    again = again.select(F.coalesce("page_id", F.lit(-1)).alias("_id"), F.col("page_id").isNull().alias("_none"), F.col("digest").alias("_digest"), "first_id")
    rows = rows.withColumn("_id", F.coalesce("page_id", F.lit(-1))).withColumn("_none", F.col("page_id").isNull()).withColumn("_digest", F.col("digest"))
    rows = rows.join(again, ["_id", "_none", "_digest"], "left")
    # rows equal in id and payload need record ids of their own; the join has them together already
    rows = rows.withColumn("copy", F.expr("row_number() over (partition by _id, _none, _digest order by url)"))

    page, digest, copy, first_id = F.col("page_id"), F.col("digest"), F.col("copy"), F.col("first_id")
    own = _record_id("response", page, digest, copy)
    revisit = first_id.isNotNull()
    size = F.octet_length("html").cast("string")
    path_part = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://[^/?#]*([^#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(path_part == "", F.lit("/")).otherwise(path_part), F.lit(f" HTTP/1.1{END}Host: "),
                       F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(END + END))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size, F.lit(END + END))
    about = _lines(F.concat(F.lit("pageId: "), F.coalesce(page.cast("string"), F.lit(""))), F.concat(F.lit("payloadBytes: "), size))

    def record(kind: Column | str, record_id: Column, content: str, block: Column, *more: Column) -> Column:
        kind = kind if isinstance(kind, Column) else F.lit(kind)
        # the writer ends every row with two line ends, which is how a record ends
        return F.concat(_lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                               f"WARC-Date: {date}", F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")), f"Content-Type: {content}"),
                        *more, _lines(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), ""), block)

    beside = _lines(F.concat(F.lit("WARC-Concurrent-To: "), own))
    payload = _lines(F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest))
    refers = F.when(revisit, _lines(F.concat(F.lit("WARC-Refers-To: "), _record_id("response", first_id, digest, F.lit(1))), f"WARC-Profile: {PROFILE}")).otherwise("")
    records = F.array(
        record("request", _record_id("request", page, digest, copy), "application/http; msgtype=request", request, beside),
        record(F.when(revisit, "revisit").otherwise("response"), own, "application/http; msgtype=response",
               F.concat(head, F.when(revisit, "").otherwise(F.col("html"))), payload, refers),
        record("metadata", _record_id("metadata", page, digest, copy), "application/warc-fields", about, beside))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 30_000).text(path)


def _unzipped(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def parse_records(data: bytes, payloads: bool) -> Iterator[dict]:
    """The records of one archive, by their stated lengths."""
    at = 0
    while (begin := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", begin)
        lines = data[begin:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(head["content-length"])
        block = data[end + 4: end + 4 + size]
        if len(block) < size:
            raise ValueError(f"record {head.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        at = end + 4 + size
        kind, fields, payload = head["warc-type"], None, None
        if kind == "metadata":
            fields = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in block.decode("utf-8", "replace").split("\r\n") if x)}
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if payload is not None else head.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield {"record_id": head["warc-record-id"], "record_type": kind, "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "target_uri": head.get("warc-target-uri"), "payload_digest": digest, "block_bytes": size, "fields": fields, "payload": payload if payloads else None}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in a folder, plain or gzipped; one archive is held in memory at a time."""
    types = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                       ("payload_digest", pa.string()), ("block_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                held, size = [], 0
                for r in parse_records(_unzipped(value.as_py()), payloads):
                    r["fields"] = list(r["fields"].items()) if r["fields"] is not None else None
                    held.append(r)
                    size += len(r["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, types)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: (record_id, response, request, metadata).

    ``response`` is the response or revisit record; the other two are NULL
    where the archive has none that names it.
    """
    whole = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    part = lambda kind, name: records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(whole_small, "record_id").alias(name))
    whole_small = F.struct(*(c for c in records.columns if c not in ("concurrent_to", "payload")))
    main = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    return main.join(part("request", "request"), "record_id", "left").join(part("metadata", "metadata"), "record_id", "left")


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages to archives at ``path``, read them back and describe each capture.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to,
    url); refers_to is the page_id of the response that a revisit points to.
    """
    write_archives(pages, path)
    found = stored(captures(read_records(pages.sparkSession, path, payloads=False)).select(
        "record_id", F.col("metadata.fields")["pageId"].alias("page"), F.col("metadata.fields")["payloadBytes"].cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        F.col("response.refers_to").alias("ref"), F.col("request.target_uri").alias("url")), "captures")
    targets = found.where("record_type = 'revisit'").select(F.col("ref").alias("record_id")).distinct()
    targets = found.join(targets, "record_id").select(F.col("record_id").alias("ref"), F.expr("try_cast(page as long)").alias("refers_to"))
    return found.join(targets, "ref", "left").select(F.expr("try_cast(page as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

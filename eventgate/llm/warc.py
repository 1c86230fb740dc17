"""Web archives: writing captured pages as WARC records and reading them back.

Every page becomes a transaction of three records: the request, the response
and metadata, the first and last naming the response as concurrent. Where
several pages have the same payload, only the one with the largest id is
stored as a response; the others become revisit records that refer to it.

``write_archive`` writes gzip-compressed WARC files of bounded size through
Spark's own writer, so any file system that Spark knows will do.
``read_records`` parses them, and ``assemble_captures`` joins the records of a
transaction through their concurrent-to ids into one nested row per capture.

A NULL page text is an empty payload, and a NULL address leaves the target
out. Rows without an id are left out and repeated rows are stored once.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.staging import staged

FILE_BYTES = 16 << 20
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_length bigint, payload binary"
)
_END = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits at a time give four characters."""
    digest = F.sha1(content)
    groups = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(
        *(F.substring(F.lit(_BASE32), F.shiftright(group, shift).bitwiseAND(31) + 1, F.lit(1)) for group in groups for shift in (15, 10, 5, 0))
    )


def _record(kind: str, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """One WARC record without the two line ends that follow it; headers with a NULL value are left out."""
    lines = [F.lit(f"WARC/1.1{_END}WARC-Type: {kind}{_END}")]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit("")) for name, value in headers]
    lines += [F.lit(f"Content-Type: {content_type}{_END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END * 2), block]
    return F.concat(*lines)


def _record_id(page_id: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(f":{part}>"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write the pages as WARC files into a new folder."""
    pages = pages.select(
        F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("payload")
    )
    digests = staged(
        pages.filter("page_id IS NOT NULL").select("page_id", base32_sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), "digests"
    )
    originals = staged(digests.groupBy("digest").agg(F.max("page_id").alias("original")), "originals")
    roles = digests.join(originals, "digest").select("page_id", "digest", F.nullif("original", "page_id").alias("original")).distinct()
    files = (digests.agg(F.sum("bytes")).first()[0] or 0) // FILE_BYTES + 1

    stored = pages.repartition(files, "page_id").join(roles.repartition(files, "page_id"), "page_id").dropDuplicates(["page_id"])
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = [("WARC-Date", date), ("WARC-Target-URI", uri)]
    response = _record_id(F.col("page_id"), "response")
    concurrent = [*shared, ("WARC-Concurrent-To", response)]
    answer = [*shared, ("WARC-Record-ID", response), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))]
    revisit = [("WARC-Refers-To", _record_id(F.col("original"), "response")), ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(_END * 2))
    records = F.array(
        _record("request", [*concurrent, ("WARC-Record-ID", _record_id(F.col("page_id"), "request"))], "application/http; msgtype=request", F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_END * 2}"))),
        F.when(F.col("original").isNull(), _record("response", answer, "application/http; msgtype=response", F.concat(http, "payload"))).otherwise(
            _record("revisit", [*answer, *revisit], "application/http; msgtype=response", http)
        ),
        _record("metadata", [*concurrent, ("WARC-Record-ID", _record_id(F.col("page_id"), "metadata"))], "application/warc-fields", F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_END))),
    )
    stored.select(F.explode(records)).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def _parse(archive: bytes) -> Iterator[dict]:
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at : body - 4].decode("utf-8", "replace").split(_END)
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        block = archive[body : body + int(fields["content-length"])]
        at = body + len(block) + 4
        record = {
            "record_type": fields["warc-type"], "record_id": fields["warc-record-id"], "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }
        if record["record_type"] in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            lengths = [line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            record |= {"payload": payload, "payload_length": int(lengths[0].split(b":")[1]) if lengths else len(payload)}
        elif record["record_type"] == "metadata":
            record["payload"] = block
        yield record


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record below the folder."""
    fields = pa.schema(
        [(name, pa.string()) for name in ("record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
        + [("payload_length", pa.int64()), ("payload", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(_parse(gzip.decompress(content.as_py()))), fields)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its own columns, and the request and metadata that are concurrent to it."""
    inner = [name for name in records.columns if name != "concurrent_to"]

    def part(kind: str) -> DataFrame:
        return records.filter(F.col("record_type") == kind).select(F.col("concurrent_to").alias("record_id"), F.struct(*inner).alias(kind))

    captures = records.filter(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
    return captures.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")

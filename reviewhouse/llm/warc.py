"""Web archives: writing page captures as WARC files and assembling them again.

A capture is three records.  A response holds the page, or a revisit names the
response with an equal payload; a request and a metadata record name the first
one as concurrent.  Files follow WARC 1.1.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.common import table
from reviewhouse.session import own_folder, staged

CRLF = "\r\n"
#: Pages from this size on are stored once, however often they were captured.
REVISIT_BYTES = 0
#: Records of a file, so that a reader can hold one.
FILE_RECORDS = 15_000
#: Bytes of records that a reader hands on at once.
BATCH_BYTES = 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
          "fields map<string,string>, payload binary")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: 40 bits make 8 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0") for start in range(1, 41, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(kind: str, capture: Column) -> Column:
    """A record's name, the same whenever the same capture is written."""
    digest = F.md5(F.concat(F.lit(kind), F.to_json(capture)))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record without the two line ends that close it; NULL headers are left out."""
    named = [("WARC-Type", kind), *headers, ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in named]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write the captures of ``pages`` (page_id, url, html) as compressed WARC files under ``path``.

    Of equal payloads of at least ``revisit_bytes`` the one with the greatest
    page_id is a response and the others revisit it.  NULL html is an empty
    payload, and a NULL url leaves the target out.  Line ends in a url are
    written as %0D and %0A.
    """
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select("page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    capture = F.struct("page_id", "url", "digest")
    stored = staged(rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                    .agg(F.max(F.struct("page_id", "url")).alias("first")), "stored-payloads")
    rows = rows.join(stored.withColumnRenamed("digest", "s_digest"), (F.col("digest") == F.col("s_digest"))
                     & (F.octet_length("html") >= revisit_bytes), "left")
    revisit = F.coalesce(F.struct("page_id", "url") != F.col("first"), F.lit(False))
    original = F.struct(F.col("first.page_id").alias("page_id"), F.col("first.url").alias("url"), "digest")
    own, common = _record_id("page", capture), [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    status = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}")
    page = _record(F.when(revisit, "revisit").otherwise("response"), [
        ("WARC-Record-ID", own), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, IDENTICAL)), ("WARC-Refers-To", F.when(revisit, _record_id("page", original))),
        ("Content-Type", "application/http;msgtype=response")], F.concat(status, F.when(revisit, "").otherwise(F.col("html"))))
    target = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^[^:]*://([^/?#]*)(.*)$", 2)
    host = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^[^:]*://([^/?#]*)(.*)$", 1)
    request = _record("request", [
        ("WARC-Record-ID", _record_id("request", capture)), *common, ("WARC-Concurrent-To", own),
        ("Content-Type", "application/http;msgtype=request")],
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2)))
    metadata = _record("metadata", [
        ("WARC-Record-ID", _record_id("metadata", capture)), *common, ("WARC-Concurrent-To", own),
        ("Content-Type", "application/warc-fields")],
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)), F.lit("")))
    # Every record ends with two line ends, which the writer of text lines adds.
    (rows.select(F.explode(F.array(request, page, metadata)).alias("record"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
     .mode("append").text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split(CRLF))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parsed(archive: bytes) -> Iterator[tuple]:
    """The records of one WARC file, plain or compressed, as rows of RECORD.

    Lengths come from the headers, so a payload may hold anything.  ``fields``
    are the named fields of a metadata record, and ``payload`` is what follows
    the headers of an HTTP message.
    """
    file = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file))
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := file.readline()).strip():
            lines.append(line)
        header = _fields(b"".join(lines))
        block = file.read(int(header["content-length"]))
        about, _, payload = block.partition(b"\r\n\r\n")
        http = header.get("content-type", "").startswith("application/http")
        yield (header.get("warc-record-id"), header.get("warc-type"), header.get("warc-concurrent-to"),
               header.get("warc-refers-to"), header.get("warc-target-uri"),
               list(_fields(about).items()) if header.get("warc-type") == "metadata" else [], payload if http else block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("target_uri", pa.string()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    rows, size = [], 0
    for batch in batches:
        for archive in batch.column(0):
            for row in parsed(archive.as_py()):
                rows.append(row)
                size += len(row[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, as RECORD."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """(capture_id, page, request, metadata): one row of nested records per capture.

    Records meet through the record that they name as concurrent.  ``page`` is
    the response or revisit.  What a capture lacks is NULL, and a record stored
    twice counts once.  ``records`` may lack columns that are not needed.
    """
    one = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*records.columns)), ignorenulls=True)
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(one("response", "revisit").alias("page"), one("request").alias("request"), one("metadata").alias("metadata")))


def page_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each capture holds.

    A revisit has the size and digest of the payload that it refers to.
    """
    path = own_folder(spark, "archive")
    write_captures(table(spark, source_dir, "pages"), path)
    records = read_records(spark, path)
    measured = records.select("record_id", "type", "concurrent_to", "refers_to", "fields",
                              F.octet_length("payload").cast("long").alias("payload_bytes"),
                              sha1_base32(F.col("payload")).alias("payload_digest"))
    found = staged(captures(measured).select(
        "capture_id", F.element_at("metadata.fields", "page-id").cast("long").alias("page_id"),
        F.col("page.type").alias("record_type"), F.col("page.refers_to").alias("original"),
        "page.payload_bytes", "page.payload_digest"), "captures")
    stored = found.where("record_type = 'response'").select(
        F.col("capture_id").alias("s_id"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("s_bytes"), F.col("payload_digest").alias("s_digest"))
    revisit = F.col("record_type") == "revisit"
    return found.join(stored, F.col("original") == F.col("s_id"), "left").select(
        "page_id", F.when(revisit, F.col("s_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("s_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")

"""Web archives: write captures as WARC records, read archives, and assemble each capture's transaction.

A capture is a request, a response (or a revisit of an earlier equal response)
and a metadata record.  Request and metadata name the response they belong to
in ``WARC-Concurrent-To``; assembly joins them by that identifier.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SMALLEST_REVISITED = 100  # bytes; shorter payloads are always stored
RECORDS_PER_FILE = 6000  # archives are read whole, one at a time

SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"  # the standard's name for such revisits

RECORD_SCHEMA = ("record_type string, record_id string, concurrent_to array<string>, target_uri string, refers_to string, "
                 "payload_digest string, http_length long, payload binary")


def _record(kind: str, record_id: Column, block: Column, media: str, *headers: tuple[str, Column]) -> Column:
    """A record as text; headers whose value is null are left out."""
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    length = F.octet_length(block).cast("string")
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), F.lit(f"WARC-Type: {kind}"),
                                F.concat(F.lit("WARC-Record-ID: "), record_id), *named, F.lit(f"Content-Type: {media}"),
                                F.concat(F.lit("Content-Length: "), length)), F.lit("\r\n\r\n"), block)


def _record_id(kind: str, *parts: str) -> Column:
    """A stable identifier, so that a repeated task writes the same records."""
    mark = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), *parts), {"ignoreNullFields": "false"}))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(mark, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a transaction into gzipped WARC files.

    Of pages whose payloads are equal and at least ``SMALLEST_REVISITED`` bytes
    long, that with the smallest ``page_id`` holds the payload; the others are
    revisits without it.  A null page has an empty payload; a null url or id is
    left out of the records.  The metadata record holds the page's id and, for
    a revisit, that of the page it repeats.  Line breaks in a url are
    percent-encoded.  Rows that are equal in every column are one capture.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("html", F.lit("")).alias("html"),
                         F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    pages = pages.withColumn("id", _record_id("response", "page_id", "url", "digest"))
    shared = pages.where(F.col("bytes") >= SMALLEST_REVISITED).groupBy("digest").agg(
        F.min(F.struct("page_id", "id")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    pages = pages.join(shared.select("digest", "first"), "digest", "left")
    again = F.col("first").isNotNull() & (F.col("first.id") != F.col("id"))

    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    payload = [("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    answer = F.when(again, _record("revisit", F.col("id"), http, "application/http; msgtype=response", *about, *payload,
                                   ("WARC-Profile", F.lit(SAME_PAYLOAD)), ("WARC-Refers-To", F.col("first.id")))).otherwise(
        _record("response", F.col("id"), F.concat(http, "html"), "application/http; msgtype=response", *about, *payload))
    request = _record("request", _record_id("request", "id"),
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
                      "application/http; msgtype=request", *about, ("WARC-Concurrent-To", F.col("id")))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = _record("metadata", _record_id("metadata", "id"),
                       F.concat(field("page-id", F.col("page_id")), field("repeats-page-id", F.when(again, F.col("first.page_id")))),
                       "application/warc-fields", *about, ("WARC-Concurrent-To", F.col("id")))
    records = pages.select(F.explode(F.array(request, answer, metadata)).alias("value"))
    records.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep="\r\n\r\n")


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or plain.  A file that ends within a record raises ``EOFError``."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("not a WARC record")
            continue
        headers = []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers.append((name.lower(), value.strip()))
        one = dict(headers)
        block = stream.read(int(one["content-length"]))
        if len(block) < int(one["content-length"]):
            raise EOFError("the archive ends within a record")
        length = None
        if one.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            sizes = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            length = int(sizes[0]) if sizes else None
        yield {"record_type": one["warc-type"], "record_id": one["warc-record-id"],
               "concurrent_to": [v for n, v in headers if n == "warc-concurrent-to"], "target_uri": one.get("warc-target-uri"),
               "refers_to": one.get("warc-refers-to"), "payload_digest": one.get("warc-payload-digest"),
               "http_length": length, "payload": block}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in a folder, with the payload of HTTP messages freed of its headers."""
    schema = pa.schema([(n, {"array<string>": pa.list_(pa.string()), "string": pa.string(), "long": pa.int64(),
                             "binary": pa.binary()}[t]) for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    size += len(record["payload"])
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, and the requests and metadata concurrent to it.

    The link may be stated on either side.  Columns besides the identifiers are
    carried as they are, so drop payloads first where they aren't needed.  A
    response that no record names still gives a row, with empty lists; records
    concurrent to nothing known give none.
    """
    answers = F.col("record_type").isin("response", "revisit")
    captures = records.where(answers).dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("capture_id"), F.struct(*records.columns).alias("response"))
    others = records.where(F.col("record_type").isin("request", "metadata")).select(
        "record_type", F.struct(*records.columns).alias("record"))
    named = others.select(F.explode("record.concurrent_to").alias("capture_id"), "*")
    naming = captures.select("capture_id", F.explode("response.concurrent_to").alias("other_id"))
    linked = named.unionByName(others.join(naming, F.col("record.record_id") == F.col("other_id")).drop("other_id"))
    grouped = linked.groupBy("capture_id").agg(*[
        F.array_distinct(F.collect_list(F.when(F.col("record_type") == kind, F.col("record")))).alias(name)
        for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return captures.join(grouped, "capture_id", "left").select(
        "capture_id", "response", *[F.coalesce(c, F.array()).alias(c) for c in ("requests", "metadata")])

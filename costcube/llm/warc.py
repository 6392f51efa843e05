"""WARC archives without repeated payloads.

Records with equal payloads are resolved before they are written: headers, without
their payloads, are grouped by digest, and all but the first become ``revisit``
records that refer to it. Archives are gzip streams of WARC 1.1 records; reading
them takes one record at a time into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.text import join_salted, kept, read_table
from costcube.session import scratch_path

#: Shorter payloads are stored each time, as a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
RECORD = "urn:record:"
_END = b"\r\n\r\n"


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``key, digest, refers_to`` of the records that repeat another; ``refers_to`` is the smallest key with the same digest.

    Takes ``key, digest, bytes``. A key that repeats with another payload is judged by each payload. Originals are found by pre-aggregated minimum; the
    table of digests that occur twice is joined with salt, so that a payload that
    fills a large part of the archive is spread over several tasks.
    """
    long = headers.where(F.col("bytes") >= least_bytes)
    first = long.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = join_salted(long, first.drop("n"), ["digest"]).where("key > first")
    return revisits.select("key", "digest", F.col("first").alias("refers_to")).distinct()


def write_archives(records: DataFrame, path: str) -> None:
    """Writes ``key, url, payload`` (null: empty) as archives under a new path, each payload once."""
    payload = F.coalesce(F.col("payload"), F.lit(""))
    whole = records.select("key", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    revisits = resolve_revisits(kept(whole.select("key", "digest", "bytes")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    is_response = F.col("refers_to").isNull()
    block = F.when(is_response, F.concat(http, "payload")).otherwise(http)
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit(f"<{RECORD}"), F.col(column).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(is_response, F.lit("response")).otherwise(F.lit("revisit"))),
        field("WARC-Record-ID", urn("key")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.concat(F.lit(RECORD), F.col("key").cast("string")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(is_response, "").otherwise(
            F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), field("WARC-Refers-To", urn("refers_to")))
        ),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    whole.join(revisits, ["key", "digest"], "left").select(F.concat(header, block).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a stream that was cut at every blank line."""
    held: list[bytes] = []
    size, wanted, fields = 0, 0, None
    for piece in pieces:
        if fields is None:
            head = piece.lstrip(b"\r\n")
            if head:
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                held, size, wanted = [], 0, int(fields["Content-Length"])
            continue
        held.append(piece)
        size += len(piece) + len(_END)
        if size >= wanted:
            yield fields, b"".join(p + _END for p in held)[:wanted]
            fields = None


ARCHIVED = "key string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload string"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under a path. A revisit has no payload of its own.

    Digest and length of a response are those of the payload read, of a revisit those
    that its headers state. Gzip streams don't split, so that each task reads whole
    archives from their start.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        names = [f.split()[0] for f in ARCHIVED.split(", ")]
        batch = lambda: pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names]))
        for fields, block in _records(value.as_py() for b in batches for value in b.column(0)):
            http, payload = block.split(_END, 1)
            key, refers = fields["WARC-Record-ID"][len(RECORD) + 1 : -1], fields.get("WARC-Refers-To")
            if refers:
                stated = int(http.rpartition(b"Content-Length: ")[2])
                rows.append((key, fields["WARC-Target-URI"], "revisit", refers[len(RECORD) + 1 : -1], fields["WARC-Payload-Digest"][7:], stated, None))
            else:
                rows.append((key, fields["WARC-Target-URI"], "response", None, hashlib.sha256(payload).hexdigest(), len(payload), payload.decode("utf-8", "replace")))
            held += len(block)
            if held > 1 << 22 or len(rows) > 5000:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    lines = spark.read.option("lineSep", "\r\n\r\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, ARCHIVED)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes the pages as archives in the shared scratch folder and reads these back.

    A null page counts as an empty one. Rows that repeat a ``page_id`` get a record each, and none
    loses its payload; an empty table gives no rows.
    """
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages.select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload")), path)
    return read_archives(pages.sparkSession, path).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """How each page stands in a deduplicated archive."""
    return archive_pages(read_table(spark, folder, "pages"))

"""WARC archives in which repeated payloads are stored once.

Payload digests are shuffled on their own, without payloads, to choose the original of
each group of equal pages. One payload per digest is then joined to it. The archive is written with fresh headers: originals
as ``response`` records, the others as ``revisit`` records that name the original and
have no payload. Reading resolves revisits again by joining them to their originals.

Every file is a complete WARC of bounded size in which each record is a gzip member of its own,
so common readers can jump to any record. Spark's text writer stores a whole archive as one row,
so archives go to any storage Spark can write to; the row's end is an empty gzip member.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:page:"
#: Size of an archive before compression, about.
FILE_BYTES = 32 << 20
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
PAYLOAD_KEY = ["payload_digest", "payload_bytes"]
HEADERS = ("record_id string, page_id bigint, record_type string, refers_to_record string, refers_to bigint, "
           "payload_digest string, payload_bytes bigint, payload binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base32, as WARC headers spell it."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    twenty_bits = F.transform(F.sequence(F.lit(0), F.lit(7)),
                              lambda k: F.conv(F.substring(digits, k * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(twenty_bits, lambda bits: F.concat(*[
        F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1))
        for shift in (15, 10, 5, 0)]))
    return F.array_join(letters, "")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """``headers`` (``page_id``, ``row``, ``payload_digest``, ``payload_bytes``) with ``original`` and
    ``original_row``: page and row that hold the payload. Of rows with an equal payload, that is one
    with the largest ``page_id``; only if none has a ``page_id``, ``original`` is null."""
    originals = persisted(headers.groupBy(PAYLOAD_KEY).agg(
        F.max("page_id").alias("original"),
        F.coalesce(F.max_by("row", "page_id"), F.max("row")).alias("original_row")))
    return headers.join(originals, PAYLOAD_KEY)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one record per row of ``pages`` to a new folder ``path``, equal payloads once.

    Integer identifiers may be null or repeated: the row's number in the archive, which is
    part of every record's own identifier, tells such records apart. Null payloads count as
    empty; a record without URL has no target header. White space in URLs is percent-encoded.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    pages = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
             .withColumns({"payload_digest": payload_digest(F.col("payload")),
                           "payload_bytes": F.octet_length("payload").cast("long")}))
    headers = persisted(pages.drop("payload").withColumn("row", F.monotonically_increasing_id()))
    decided = persisted(resolve_revisits(headers))
    revisit = F.col("row") != F.col("original_row")
    # Copies of a payload are put together before the shuffle, so a frequent one fills no task.
    payloads = pages.select(*PAYLOAD_KEY, "payload").dropDuplicates(PAYLOAD_KEY)
    rows = decided.filter(~revisit).join(payloads, PAYLOAD_KEY).unionByName(
        decided.filter(revisit).withColumn("payload", F.lit("")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    uri = lambda page, row: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(page).cast("string"), F.lit("")),
                                     F.lit(":"), F.col(row).cast("string"), F.lit(">"))
    stored = F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", uri("page_id", "row")), header("WARC-Date", date),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, header("WARC-Refers-To", uri("original", "original_row"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", (stored + len(HTTP_HEAD)).cast("string")))
    record = F.concat(head, F.lit("\r\n\r\n" + HTTP_HEAD), F.col("payload"), F.lit("\r\n\r\n"))
    (rows.select(record.cast("binary").alias("record")).mapInArrow(packed, "archive binary")
     .select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none")
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("ISO-8859-1")).text(path))


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Archives of the records in the only column of ``batches``, each record compressed on its own."""
    members, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            members.append(gzip.compress(record.as_buffer(), mtime=0))
            size += len(record.as_buffer())
            if size >= FILE_BYTES:
                yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(members)], pa.binary())})
                members, size = [], 0
    if members:
        yield pa.RecordBatch.from_pydict({"archive": pa.array([b"".join(members)], pa.binary())})


def records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and payload of each record in an open archive, compressed or not."""
    compressed = archive.read(2) == EMPTY_MEMBER[:2]
    archive.seek(0)
    archive = gzip.open(archive) if compressed else archive
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"])).partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record in the archives of folder ``path``: ``record_id``, ``page_id``,
    ``record_type``, ``refers_to_record`` and ``refers_to`` (record and page of the original),
    ``payload_digest``, ``payload_bytes`` (both of what the record itself holds) and, if
    wanted, ``payload``."""
    def page(uri: str | None) -> int | None:
        found = re.search(RECORD_URI + r"(-?\d+)", uri or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import base64
        import hashlib

        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
                            ("refers_to_record", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with io.BytesIO(content.as_buffer()) as archive:
                    for headers, payload in records(archive):
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        record, original = headers["warc-record-id"], headers.get("warc-refers-to")
                        rows.append((record, page(record), headers["warc-type"], original, page(original),
                                     digest, len(payload), payload if with_payload else None))
                        held += len(payload) if with_payload else 100
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
             .mapInArrow(read, HEADERS))
    return found if with_payload else found.drop("payload")


def with_originals(found: DataFrame) -> DataFrame:
    """Records of ``read_archives`` in which revisits have the digest, size and, if it was
    read, the payload of their originals."""
    found = persisted(found)
    own = [name for name in ("payload_digest", "payload_bytes", "payload") if name in found.columns]
    wanted = found.filter("refers_to_record is not null").select(F.col("refers_to_record").alias("record_id")).distinct()
    originals = persisted(found.filter("record_type = 'response'").join(wanted, "record_id", "left_semi")
                          .select(F.col("record_id").alias("refers_to_record"),
                                  *[F.col(name).alias(f"original_{name}") for name in own]))
    return found.join(originals, "refers_to_record", "left").select(
        "page_id", "record_type", "refers_to",
        *[F.when(F.col("refers_to_record").isNull(), F.col(name)).otherwise(F.col(f"original_{name}")).alias(name)
          for name in own])

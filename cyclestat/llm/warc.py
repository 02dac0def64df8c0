"""WARC archives: a writer with revisit records and a reader that salvages damage.

Each record is a gzip member of its own, so damage in one record never reaches
the next. Spark's text writer stores the members: it works on every file system
Spark can write, and a lost executor's files are never committed.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.storage import read_table, shared_folder

#: Payloads shorter than this are stored again rather than revisited.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
COMPRESSION_LEVEL = 3
#: Bytes read at once while looking for the end of a member, and the size at
#: which the reader hands a batch of records on.
CHUNK, BATCH_BYTES = 1 << 16, 8 << 20

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)
GAP_SCHEMA = "file string, offset long, length long, reason string"
GZIP_START, VERSION = b"\x1f\x8b\x08", b"WARC/1."


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write (record_id, target_uri, payload, payload_digest, refers_to) as WARC files.

    ``payload`` is binary, null counts as empty. A row with ``refers_to`` becomes
    a revisit record without its payload.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = _member(_record(row["record_id"], row["target_uri"], row["payload"] or b"", row["payload_digest"], row["refers_to"], date))
                # The writer ends each value with a zero byte. A member ends with the
                # high byte of its length, which is zero below 16 MB; behind a longer
                # one stands an empty member.
                out.append((data if data.endswith(b"\0") else data + _member(b""))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    packed = records.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _unpack(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("cut short")
        parts.append(unpacker.decompress(data[at : at + CHUNK]))
        at += CHUNK
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def _parse(data: bytes | memoryview, start: int = 0) -> tuple[dict, int]:
    """The record whose version line is at ``start`` and where it ends."""
    window = bytes(data[start : start + CHUNK])
    head_end = window.find(b"\r\n\r\n")
    if not window.startswith(VERSION) or head_end < 0:
        raise ValueError("no record header")
    lines = window[:head_end].decode("utf-8").split("\r\n")[1:]
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    block_start = start + head_end + 4
    end = block_start + int(fields["content-length"])
    block = bytes(data[block_start:end])
    if int(fields["content-length"]) < 0 or bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("wrong length")
    if (said := fields.get("warc-block-digest", "")).startswith("sha256:") and said[7:] != hashlib.sha256(block).hexdigest():
        raise ValueError("wrong digest")
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": None if revisit else payload,
        "payload_bytes": int(http.get("content-length", 0)) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
    }, end + 4


def salvage(content: bytes) -> Iterator[dict]:
    """Every whole record of an archive, and a gap wherever bytes had to be skipped.

    Records are dicts with ``offset``; gaps also have ``length`` and ``reason``.
    After a failed check the search goes on at the next gzip member or version
    line that starts a valid record.
    """
    data, at, gap = memoryview(content), 0, None
    while at < len(data):
        try:
            if bytes(data[at : at + 3]) == GZIP_START:
                member, end = _unpack(data, at)
                record = _parse(member)[0] if member else None
            else:
                record, end = _parse(data, at)
        except (ValueError, KeyError, zlib.error) as error:
            gap = gap or (at, str(error))
            starts = [x for x in (content.find(GZIP_START, at + 1), content.find(VERSION, at + 1)) if x >= 0]
            at = min(starts, default=len(data))
            continue
        if gap:
            yield {"offset": gap[0], "length": at - gap[0], "reason": gap[1]}
            gap = None
        if record:
            yield {"offset": at, **record}
        at = end
    if gap:
        yield {"offset": gap[0], "length": len(data) - gap[0], "reason": gap[1]}


def read_warc(spark: SparkSession, path: str, gaps: bool = False) -> DataFrame:
    """The records of all archives in a folder, or with ``gaps`` the quarantined
    byte ranges: file, offset, length, reason.

    Archives may be plain or gzip with a member per record, up to the 2 GB that
    Spark reads as one value. One archive is one unit of work.
    """
    schema = GAP_SCHEMA if gaps else RECORD_SCHEMA
    arrow = pa.schema([
        (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (x.split() for x in schema.split(", "))
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    if ("reason" in found) == gaps:
                        rows.append({"file": file.as_py(), **found})
                        size += len(found.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, schema)


def page_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """WARC records for (page_id, url, html): of equal payloads the smallest
    page_id is stored, the others revisit it.

    A null html is an empty payload. Payloads under ``min_revisit_bytes`` are all
    stored. Only the digests of repeated payloads are joined back to the pages.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n"))
    firsts = (
        digests.where(F.col("n") >= min_revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    return (
        pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
        .join(firsts, "digest", "left")
        .select(
            name("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload", F.col("digest").alias("payload_digest"),
            F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), name("first_id")).alias("refers_to"),
        )
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and report what the archives hold."""
    path = shared_folder(spark, "warc")
    write_warc(page_records(read_table(spark, sf_dir, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri",
    )

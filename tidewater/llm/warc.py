"""WARC archives without repeated payloads.

Records with equal payloads are stored once.  Headers (id, digest, size) are
shuffled by payload digest to choose one response for each payload; the other
records become revisits that refer to it.  Payloads move once, by record id.

Archives hold one gzip member per record, as WARC readers expect.  Spark's text
writer writes them, so they land wherever Spark can write.  It ends every row
with a separator; the separator is the zero byte in which a gzip member of less
than 16 MiB ends, and :func:`_member` hands over the member without it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
ID_PREFIX = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEW_LINE = b"\r\n"
LAST_BYTE = "\x00"
# Payloads shorter than this are cheaper to repeat than to refer to.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_ARCHIVE = 2000
READ_BYTES = 1 << 16


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``records (id, uri, payload)`` with ``digest, payload_bytes, refers_to``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one
    with the largest id is the response; for the others ``refers_to`` is its
    id.  A null payload is empty.  A record without id never is a response
    that others refer to.  Repeated rows of a response all keep their payload.
    """
    full = records.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    full = full.withColumn("digest", F.sha1("payload")).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    headers = full.filter(F.col("payload_bytes") >= least_bytes).select("id", "digest")
    # The digest comes back as an aggregate, so the join below shuffles both
    # sides afresh and a payload that very many records share can be split.
    shared = (
        headers.groupBy("digest")
        .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"), F.max("digest").alias("_digest"))
        .filter("n > 1 and refers_to is not null")
        .select(F.col("_digest").alias("digest"), "refers_to")
    )
    revisits = (
        headers.join(shared, "digest")
        .filter(~F.col("id").eqNullSafe(F.col("refers_to")))
        .select(F.col("id").alias("_id"), F.col("digest").alias("_of"), "refers_to")
        .distinct()
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_of"))
    return full.join(revisits, same, "left").drop("_id", "_of")


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = [f"{name}: {value}".encode() for name, value in fields if value is not None]
    return NEW_LINE.join([VERSION, *lines, b"", b""])


def _record(id, uri, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    revisit = refers_to is not None
    body = b"" if revisit else payload
    return (
        _header(
            [
                ("WARC-Type", "revisit" if revisit else "response"),
                ("WARC-Record-ID", f"<{ID_PREFIX}{'' if id is None else id}>"),
                ("WARC-Date", date),
                ("WARC-Target-URI", None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]")),
                ("WARC-Payload-Digest", f"sha1:{digest}"),
                ("WARC-Profile", REVISIT_PROFILE if revisit else None),
                ("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>" if revisit else None),
                ("Content-Type", "text/html"),
                ("Content-Length", len(body)),
            ]
        )
        + body
        + NEW_LINE * 2
    )


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member without its last byte, which is zero."""
    member = gzip.compress(record, 6, mtime=0)
    if member[-1]:
        # From 16 MiB on the size's top byte is not zero; an empty member's is.
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def write_archives(resolved: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes records from :func:`resolve_revisits` as gzipped WARC files into the new folder ``path``.

    Every record gets a fresh header with ``date`` (now, if not given).
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256).to_pylist()
                members = [_member(_record(**row, date=stamp)) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    # A revisit needs no payload from here on.
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload")
    members = resolved.select("id", "uri", payload, "digest", "refers_to").mapInArrow(run, "member binary")
    (
        members.select(F.col("member").cast("string"))
        .write.option("lineSep", LAST_BYTE)
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(path)
    )


def _members(content: bytes) -> Iterator[bytes]:
    """The unpacked gzip members of an archive, one at a time."""
    view, at = memoryview(content), 0
    while at < len(view):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof and at < len(view):
            parts.append(unpack.decompress(view[at : at + READ_BYTES]))
            at += min(READ_BYTES, len(view) - at)
        at -= len(unpack.unused_data)
        if record := b"".join(parts):
            yield record


def _bare_id(field: str | None) -> str | None:
    return (field or "").removeprefix(f"<{ID_PREFIX}").removesuffix(">") or None


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(NEW_LINE * 2)
    fields = dict(re.findall(r"^([\w-]+): (.*?)\r?$", head.decode(), re.M))
    body = rest[: int(fields["Content-Length"])]
    return {
        "id": _bare_id(fields["WARC-Record-ID"]),
        "uri": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _bare_id(fields.get("WARC-Refers-To")),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": body,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(id, uri, record_type, refers_to, digest, payload)`` of every record under ``path``.

    Ids are text.  A revisit has an empty payload and its original's digest.
    A response whose payload does not have its digest fails the read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in map(_parse, _members(content.as_py())):
                    if record["record_type"] == "response" and hashlib.sha1(record["payload"]).hexdigest() != record["digest"]:
                        raise ValueError(f"record {record['id']} does not have its payload's digest")
                    rows.append(record)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"id": "string", "uri": "string", "record_type": "string", "refers_to": "string", "digest": "string", "payload": "binary"}
    schema = pa.schema([(n, pa.binary() if k == "binary" else pa.string()) for n, k in kinds.items()])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in kinds.items()))


def with_original_sizes(archived: DataFrame) -> DataFrame:
    """Records of :func:`read_archives` with ``payload_bytes``: for a revisit, that of its original."""
    sized = archived.select("id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("own"))
    originals = sized.filter("record_type = 'response'").groupBy("id", "digest").agg(
        F.max("own").alias("original"), F.max("id").alias("_id"), F.max("digest").alias("_digest")
    )
    same = (F.col("refers_to") == F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return sized.join(originals.select("_id", "_digest", "original"), same, "left").select(
        "id", "record_type", "refers_to", "digest", F.when(F.col("record_type") == "revisit", F.col("original")).otherwise(F.col("own")).alias("payload_bytes")
    )

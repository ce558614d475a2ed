"""Convert legacy ARC web archives to WARC, and read WARC archives.

ARC records are found by the header line of their file's version and by their
declared length. Each becomes a WARC record with a synthesised identifier,
date, type and digests; of records with the same payload, only the first keeps
it and the others refer to it.

Archives are read and written by Spark's own file sources, so they can lie in
any store that Spark reaches. One file is read by one task, which decompresses
it piece by piece.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.sizing import broadcast_if_small, discard, materialize

#: Fields of a record's header line by version of the ARC file.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: Records in one WARC file, at most.
RECORDS_PER_FILE = 5000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "record_id string, url string, ip string, date string, mime string, fields map<string,string>, block binary,"
    " payload_bytes long, payload_digest string"
)
_WARC = "fields map<string,string>, http map<string,string>, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return b32encode(sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and body of an HTTP response; a block without a status line is all body."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    return _fields(head.split(b"\r\n")[1:]), body


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class _Stream:
    """Reads an archive's bytes in order, decompressing gzip members as they come."""

    def __init__(self, content: bytes):
        self.rest, self.ready, self.offset = memoryview(content), bytearray(), 0
        self.gzip = zlib.decompressobj(31) if content[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        if not len(self.rest):
            return False
        piece, self.rest = self.rest[: 1 << 16], self.rest[1 << 16 :]
        if self.gzip is None:
            self.ready += piece
            return True
        while len(piece):
            if self.gzip.eof:
                self.gzip = zlib.decompressobj(31)
            self.ready += self.gzip.decompress(piece)
            piece = self.gzip.unused_data
        return True

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or as many as there are."""
        while len(self.ready) < size and self._more():
            pass
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        self.offset += len(taken)
        return taken

    def until(self, mark: bytes) -> bytes:
        """The bytes before ``mark``, which is skipped; at the end, all that is left."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self._more():
                return self.take(len(self.ready))
        taken = self.take(at)
        self.take(len(mark))
        return taken


def _arc_header(line: bytes, names: list[str]) -> dict[str, str] | None:
    """The fields of a record's header line; nothing if it is none."""
    # A URL may hold spaces, the fields after it don't.
    values = line.decode("utf-8", "replace").strip().rsplit(" ", len(names) - 1)
    fields = dict(zip(names, values, strict=False))
    return fields if fields.get("length", "").isdecimal() and fields["date"].isdecimal() else None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an ARC file, its own description left out.

    The description says by which version's fields the header lines are read;
    without one, version 1 holds. A record whose header line is broken is left out,
    up to the next line that is a header. A last record that is shorter than
    declared is returned as far as it goes.
    """
    stream, names = _Stream(content), ARC_FIELDS[1]
    while True:
        offset = stream.offset
        line = stream.until(b"\n")
        if not line and not len(stream.ready) and not len(stream.rest):
            return
        if line.startswith(b"filedesc://") and (length := line.rsplit(b" ", 1)[-1].strip()).isdigit():
            version = stream.take(int(length)).split(b" ", 1)[0]
            names = ARC_FIELDS[2 if version == b"2" else 1]
        elif header := _arc_header(line, names):
            yield offset, header, stream.take(int(header["length"]))


def _read_arc(batches: Iterator[pa.RecordBatch], blocks: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "url", "ip", "date", "mime")]
        + [("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows, held = [], 0
            for offset, record, block in arc_records(content.as_py()):
                fields, payload = split_http(block)
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")
                values = [f"<urn:uuid:{name}>", *(record[k] for k in ("url", "ip", "date", "mime"))]
                rows.append((*values, list(fields.items()), block if blocks else None, len(payload), digest(payload)))
                held += len(block) if blocks else 1000
                if held > 1 << 22:
                    yield _batch(rows, schema)
                    rows, held = [], 0
            yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_arc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """The records of all ARC files (plain or gzip) in a folder; ``block`` is null if ``blocks`` is off.

    ``fields`` holds the HTTP header fields; payload size and digest are those of
    the HTTP body, or of the whole block where there is no HTTP header.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(partial(_read_arc, blocks=blocks), _RECORD)


def gzip_member(record: bytes, level: int = 4) -> bytes:
    """A record compressed by itself, without the zero byte that ends it.

    The last byte belongs to the record's size and is zero below 16 MB; after a
    larger record follows an empty member, which readers skip.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def _write_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (dict(zip(batch.schema.names, values, strict=True)) for values in zip(*batch.columns, strict=True))
        members = [gzip_member(warc_record({k: v.as_py() for k, v in row.items()}) + b"\r\n\r\n") for row in rows]
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def warc_record(row: dict) -> bytes:
    """A WARC record without its closing blank lines, from an ARC record and the id it repeats, if any."""
    block, again = row["block"], row["first_id"]
    http = block.startswith(b"HTTP/")
    if again:
        block = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n" if http else b""
    date = re.sub(r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", r"\1-\2-\3T\4:\5:\6Z", row["date"])
    fields = {
        "WARC-Type": "revisit" if again else "response" if http else "resource",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response" if http else row["mime"],
    }
    if again:
        # Readers ignore fields they do not know; the size is lost with the payload otherwise.
        fields |= {"WARC-Refers-To": again, "WARC-Profile": _PROFILE, "X-Payload-Length": str(row["payload_bytes"])}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> None:
    """Write the ARC archives under ``arc_path`` as WARC files in the new folder ``warc_path``.

    Of records with equal payloads, the first by ``order`` (by default date, then
    record id) keeps the payload and the others become revisits of it. Every record
    is compressed by itself, so that readers can start at any of them.
    """
    place = F.struct(*([order] if order is not None else []), "date", "record_id")
    thin = read_arc(spark, arc_path, blocks=False).select("record_id", "payload_bytes", "payload_digest", place.alias("place"))
    thin, same = materialize(thin), ["payload_digest", "payload_bytes"]
    first = thin.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that the planner knows its size and moves the payloads only if it is large.
    again = thin.join(broadcast_if_small(first), same).where("place <> first")
    again = materialize(again.select("record_id", F.col("first.record_id").alias("first_id")))
    written = read_arc(spark, arc_path).drop("fields").join(again, "record_id", "left").mapInArrow(_write_warc, "member binary")
    # The text writer puts the zero byte after each row that ends a compressed record.
    written.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path)
    discard(thin, again)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a WARC file."""
    stream = _Stream(content)
    while head := stream.until(b"\r\n\r\n"):
        fields = _fields(head.split(b"\r\n")[1:])
        yield fields, stream.take(int(fields["content-length"]))
        stream.take(4)


def _read_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        [("fields", kind), ("http", kind), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in warc_records(content.as_py()):
                http, payload = split_http(block)
                size, found = len(payload), digest(payload)
                if fields["warc-type"] == "revisit":
                    size = int(fields.get("x-payload-length", 0))
                    found = fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((list(fields.items()), list(http.items()), size, found))
            yield _batch(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``fields, http, payload_bytes, payload_digest`` of every record under ``path``.

    Size and digest are computed from the payload; a revisit has those of the
    payload it refers to.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(_read_warc, _WARC)


def with_origin(records: DataFrame, name: str) -> DataFrame:
    """``records`` as from ``read_warc`` with ``refers_to``: column ``name`` of the record that holds a revisit's payload.

    It is null for records with a payload of their own.
    """
    revisits, first = F.col("fields")["warc-type"] == "revisit", F.col("fields")["warc-refers-to"]
    again = records.where(revisits).withColumn("__first", first)
    origins = records.where(~revisits).select(F.col("fields")["warc-record-id"].alias("__first"), F.col(name).alias("refers_to"))
    origins = origins.join(again.select("__first").distinct(), "__first")
    whole = records.where(~revisits).withColumn("refers_to", F.lit(None).cast(records.schema[name].dataType))
    return whole.unionByName(again.join(broadcast_if_small(origins), "__first").drop("__first"))

"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive begins with a version block, which names the version and so the fields of
the header lines: five in version 1, ten in version 2.  Each record is a header
line followed by as many bytes as the line declares.  URLs may hold spaces, so
the fields are counted from the right.  Lines that are no header are skipped, and a
record that its archive cuts short keeps what is there and is marked as truncated.

The converter gives each record what ARC lacks: an identifier derived from the
archive's name and the record's place in it, so a repeated task makes the same one; a
timestamp in ISO form; a type; and SHA-1 digests.  Of HTTP records with equal
payloads one stays a ``response`` and the others become a ``revisit`` of it, without the
payload.  Records without HTTP headers become a ``resource``.

Archives are rows with ``path`` and ``content``, as Spark's ``binaryFile`` source reads them,
plain or gzipped.  One task reads an archive, record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import join_hot
from tillsight.session import ship_package

# The fields of a header line by version, and where the declared length stands.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 1 << 23
ARC_COLUMNS = {"record_id": pa.string(), "url": pa.string(), "ip": pa.string(), "date": pa.string(), "mime": pa.string(),
               "headers": pa.binary(), "payload": pa.binary(), "payload_digest": pa.string(), "is_http": pa.bool_(), "truncated": pa.bool_()}
WARC_COLUMNS = {"record_id": pa.string(), "type": pa.string(), "url": pa.string(), "date": pa.string(), "refers_to": pa.string(),
                "payload_digest": pa.string(), "headers": pa.binary(), "payload": pa.binary()}


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(date: str) -> str:
    """A timestamp of up to 14 digits in ISO form; missing digits mean the beginning, unreadable dates 1970."""
    digits = date + "00000101000000"[len(date):]
    fields = re.fullmatch(r"(\d{4})(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])([01]\d|2[0-3])([0-5]\d)([0-5]\d)", digits, re.ASCII)
    return "{}-{}-{}T{}:{}:{}Z".format(*fields.groups()) if fields else "1970-01-01T00:00:00Z"


def _opened(content: bytes) -> io.BufferedIOBase:
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the payload."""
    ends = re.search(rb"\r?\n\r?\n", block)
    return (block[:ends.end()], block[ends.end():]) if ends else (block, b"")


def read_arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC archive in the order of ``ARC_COLUMNS``."""
    archive, fields, place = _opened(content), ARC_FIELDS[b"1"], 0
    while line := archive.readline():
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):  # its own header line has the fields of version 1 or 2
            block = archive.read(int(line.split()[-1]))
            fields = ARC_FIELDS.get(block[:1], fields)
            continue
        if len(parts) != len(fields) or not parts[-1].isdigit():
            continue
        record = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        size = int(record["length"])
        block = archive.read(size)
        is_http = block.startswith(b"HTTP/")
        headers, payload = _split_http(block) if is_http else (b"", block)
        known = uuid.UUID(bytes=hashlib.sha256(f"{name}\n{place}\n{record['url']}\n{record['date']}".encode()).digest()[:16], version=4)
        yield (f"<urn:uuid:{known}>", record["url"], record["ip"], iso_date(record["date"]), record["mime"], headers, payload,
               digest(payload), is_http, len(block) < size)
        place += 1


def read_warc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC archive, but for those about the archive itself, in the order of ``WARC_COLUMNS``."""
    archive = _opened(content)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        if fields["warc-type"] == "warcinfo":
            continue
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = _split_http(block) if is_http else (b"", block)
        yield (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, headers, payload)


def _read(archives: DataFrame, read: Callable[[str, bytes], Iterator[tuple]], columns: dict[str, pa.DataType], schema: str) -> DataFrame:
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for row in read(path.as_py().rsplit("/", 1)[-1], content.as_py()):
                    rows.append(row)
                    size += sum(len(value) for value in row if isinstance(value, bytes))
                    if size > BATCH_BYTES:
                        yield _batch(rows, columns)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, columns)
    ship_package(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(batches_of, schema)


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())], list(columns))


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC archives, with a derived identifier and the payload's digest."""
    return _read(archives, read_arc_records, ARC_COLUMNS, "record_id string, url string, ip string, date string, mime string, headers binary, "
                                                          "payload binary, payload_digest string, is_http boolean, truncated boolean")


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per record of WARC archives; a revisit has no payload."""
    return _read(archives, read_warc_records, WARC_COLUMNS, "record_id string, type string, url string, date string, refers_to string, "
                                                            "payload_digest string, headers binary, payload binary")


def http_field(name: str, headers: str = "headers") -> Column:
    """The value of an HTTP header field, or null."""
    value = F.regexp_extract(F.decode(headers, "ISO-8859-1"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def with_revisits(records: DataFrame, prefer: Column) -> DataFrame:
    """Add ``original`` to records whose payload another one holds: that record's id, url and date.

    Of equal payloads the record with the largest ``prefer`` keeps its payload, then the one with the
    largest identifier.  A second hash and the length guard against crafted SHA-1 collisions.
    """
    keys = ["payload_digest", "_hash", "_length"]
    keyed = records.withColumns({"_hash": F.xxhash64("payload"), "_length": F.length("payload")})
    best = F.max(F.struct(prefer.alias("prefer"), "record_id", "url", "date")).alias("original")
    groups = keyed.where("is_http").groupBy(*keys).agg(best, F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    found = join_hot(keyed, groups, keys, "left").drop("_hash", "_length")
    return found.withColumn("original", F.when(F.col("is_http") & (F.col("original.record_id") != F.col("record_id")), F.col("original")))


def _head(fields: list[tuple[str, object]]) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields if value is not None), "\r\n"]).encode()


def warc_record(row: dict) -> bytes:
    """A record as it stands in a WARC archive, without the two line ends after it."""
    original = row["original"]
    block = row["headers"] + (b"" if original else row["payload"])
    return _head([
        ("WARC-Type", "revisit" if original else "response" if row["is_http"] else "resource"),
        ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["date"]), ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
        ("WARC-Payload-Digest", "sha1:" + row["payload_digest"]), ("WARC-Block-Digest", "sha1:" + digest(block)),
        ("WARC-Truncated", "unspecified" if row["truncated"] else None),
        *([("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", original["record_id"]), ("WARC-Refers-To-Target-URI", original["url"]),
           ("WARC-Refers-To-Date", original["date"])] if original else []),
        ("Content-Type", "application/http; msgtype=response" if row["is_http"] else row["mime"]), ("Content-Length", len(block))]) + block


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    about = b"software: tillsight\r\nformat: WARC File Format 1.1\r\n"
    info = None
    for batch in batches:
        done = []
        if info is None and batch.num_rows:
            first = batch.column("record_id")[0].as_py()
            info = uuid.uuid5(uuid.NAMESPACE_URL, first)
            done.append(_head([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{info}>"), ("WARC-Date", batch.column("date")[0].as_py()),
                               ("Content-Type", "application/warc-fields"), ("Content-Length", len(about))]) + about)
        for start in range(0, batch.num_rows, 256):
            done += map(warc_record, batch.slice(start, 256).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
            done = []


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records (see ``with_revisits``) as gzipped WARC archives, one per task."""
    written = records.mapInArrow(_write, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def convert(archives: DataFrame, folder: str, prefer: Column | None = None) -> None:
    """Convert ARC archives to WARC archives in a new folder; of equal payloads the one with the largest ``prefer`` stays (default: date)."""
    write_warc(with_revisits(read_arc(archives), F.col("date") if prefer is None else prefer), folder)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``found``, the row that a revisit refers to, to records with a unique ``record_id`` and ``refers_to``."""
    targets = records.select("refers_to").where("refers_to is not null").distinct().withColumnRenamed("refers_to", "record_id")
    full = records.join(targets, "record_id", "left_semi").select(F.col("record_id").alias("refers_to"), F.struct("*").alias("found"))
    return join_hot(records, full, ["refers_to"], "left")

"""Web archives (WARC) as a Spark data source.

``df.write.format("warc")`` writes compressed archives, ``spark.read.format("warc")``
reads them. Every record is a gzip member of its own, as usual, and its gzip
header also carries the member's length. The reader plans one task per file,
inflates a record's headers first, and steps over the rest of records that the
query's filters on type, id or address rule out. Archives from elsewhere,
compressed or not, are read as well.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

COLUMNS = {
    "record_id": ("WARC-Record-ID", pa.string()),
    "record_type": ("WARC-Type", pa.string()),
    "target_uri": ("WARC-Target-URI", pa.string()),
    "refers_to": ("WARC-Refers-To", pa.string()),
    "payload_digest": ("WARC-Payload-Digest", pa.string()),
    "payload_bytes": ("X-Payload-Length", pa.int64()),
    "payload": (None, pa.binary()),
}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 128_000_000
FILES = "_files.json"
# gzip header with one extra field, "WL": the length of the whole member.
GZIP = struct.Struct("<4sIBBH2sHQ")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    z = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = z.compress(data) + z.flush()
    head = GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"WL", 8, GZIP.size + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Line breaks would end the header.
        "WARC-Target-URI": row["target_uri"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"]),
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        """Write this task's records under fresh names; they count once they are committed."""
        names, out, size = [], None, 0
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        for batch in iterator:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None or size > FILE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out, size = system.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                    data = _member(_record(row))
                    out.write(data)
                    size += len(data)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder, recursive=True)
        names = _listed(system, folder) or []
        with system.open_output_stream(f"{folder}/{FILES}") as out:
            out.write(json.dumps(names + [n for m in messages if m for n in m.names]).encode())


def _listed(system: fs.FileSystem, folder: str) -> list[str] | None:
    if system.get_file_info(f"{folder}/{FILES}").type == fs.FileType.NotFound:
        return None
    with system.open_input_file(f"{folder}/{FILES}") as f:
        return json.loads(f.read())


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, colon, v in lines if colon}


def _own_records(f: pa.NativeFile, wanted) -> Iterator[tuple[dict, bytes | None]]:
    """Records whose gzip headers tell their length."""
    end, at, window, base = f.size(), 0, b"", 0

    def take(n: int) -> bytes:
        nonlocal window, base
        if at + n > base + len(window):
            f.seek(at)
            window, base = f.read(max(n, 1 << 20)), at
        return window[at - base : at - base + n]

    while at < end:
        length = GZIP.unpack(take(GZIP.size))[-1]
        z = zlib.decompressobj(-15)
        block = z.decompress(take(min(length, 2048))[GZIP.size :], 4096)
        if b"\r\n\r\n" not in block:
            z = zlib.decompressobj(-15)
            block = z.decompress(take(length)[GZIP.size :])
        headers = _headers(block[: block.index(b"\r\n\r\n")])
        if (use := wanted(headers)) == "all":
            block = zlib.decompress(take(length)[GZIP.size :], -15) if not z.eof or z.unconsumed_tail else block
            start = block.index(b"\r\n\r\n") + 4
            yield headers, block[start : start + int(headers["content-length"])]
        elif use:
            yield headers, None
        at += length


def _other_records(f, wanted) -> Iterator[tuple[dict, bytes | None]]:
    """Records of any archive, read as one stream."""
    while line := f.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := f.readline()).strip():
            lines.append(line)
        headers = _headers(b"".join(lines).replace(b"\r\n", b"\n").replace(b"\n", b"\r\n"))
        length = int(headers.get("content-length", 0))
        use = wanted(headers)
        block = f.read(length) if use == "all" else f.seek(length, 1) and None
        if use:
            yield headers, block


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.tests = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality, membership and prefix tests on header columns."""
        for f in filters:
            known = len(getattr(f, "attribute", ())) == 1 and f.attribute[0] in COLUMNS and COLUMNS[f.attribute[0]][1] == pa.string()
            if known and isinstance(f, EqualTo):
                self.tests.append((f.attribute[0], "in", [f.value]))
            elif known and isinstance(f, In):
                self.tests.append((f.attribute[0], "in", list(f.value)))
            elif known and isinstance(f, StringStartsWith):
                self.tests.append((f.attribute[0], "prefix", f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, folder = fs.FileSystem.from_uri(self.path)
        names = _listed(system, folder)
        if names is None:
            found = system.get_file_info(fs.FileSelector(folder))
            names = sorted(i.base_name for i in found if re.search(r"\.warc(\.gz)?$", i.base_name))
        return [InputPartition(f"{folder}/{n}") for n in names] or [InputPartition(None)]

    def _value(self, headers: dict, column: str):
        value = headers.get(COLUMNS[column][0].lower())
        if value is None:
            return None
        return int(value) if COLUMNS[column][1] == pa.int64() else value.strip("<>").removeprefix("sha1:" if column == "payload_digest" else "")

    def _wanted(self, headers: dict) -> str:
        for column, how, value in self.tests:
            own = self._value(headers, column)
            if own is None or (own not in value if how == "in" else not own.startswith(value)):
                return ""
        return "all" if "payload" in self.columns else "headers"

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with system.open_input_file(partition.value) as f:
            start = f.read(GZIP.size)
            f.seek(0)
            if start[:2] != b"\x1f\x8b":
                records = _other_records(f, self._wanted)
            elif start[3] & 4 and start[12:14] == b"WL":
                records = _own_records(f, self._wanted)
            else:
                records = _other_records(gzip.GzipFile(fileobj=f), self._wanted)
            for headers, block in records:
                row = {c: self._value(headers, c) for c in self.columns if c != "payload"}
                if block is not None:
                    http = "application/http" in headers.get("content-type", "")
                    row["payload"] = None if row.get("record_type") == "revisit" else block.partition(b"\r\n\r\n")[2] if http else block
                    held += len(block)
                rows.append(row)
                if len(rows) == 4096 or held > 16_000_000:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([(c, COLUMNS[c][1]) for c in self.columns]))


class WarcSource(DataSource):
    """Format "warc". Option ``payload=false`` leaves the payload column out and never inflates it."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA if self.options.get("payload", "true") == "true" else SCHEMA.removesuffix(", payload binary")

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; filters on header columns are pushed down."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", uri: str = "url", body: str = "html", revisit_bytes: int = 0) -> None:
    """Write one record per row to archives in the folder ``path``.

    Of rows with equal bodies of at least ``revisit_bytes`` bytes, the one with
    the smallest id is a response that holds the body and the others are
    revisits that refer to it; smaller bodies are always written. A null body is
    empty, a null address is left out. A row without an id is a response named
    by its content. Rows that repeat id and body are written alike.
    """
    rows = pages.select(
        F.col(page_id).alias("id"), F.col(uri).cast("string").alias("uri"), F.coalesce(F.col(body).cast("binary"), F.lit(b"")).alias("body")
    ).withColumn("sum", F.sha1("body"))
    large = F.octet_length("body") >= revisit_bytes
    first = rows.filter(large).groupBy("sum").agg(F.min("id").alias("first"))
    record = F.coalesce(F.concat(F.lit("urn:page:"), F.col("id").cast("string")), F.concat(F.lit("urn:sha1:"), F.sha1(F.concat_ws(" ", "uri", "sum").cast("binary"))))
    refers = F.when(large & (F.col("id") != F.col("first")), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    pages.sparkSession.dataSource.register(WarcSource)
    (
        rows.join(first, "sum", "left")
        .select(
            record.alias("record_id"), F.when(refers.isNotNull(), "revisit").otherwise("response").alias("record_type"), F.col("uri").alias("target_uri"),
            refers.alias("refers_to"), F.lit(None).cast("string").alias("payload_digest"), F.lit(None).cast("long").alias("payload_bytes"), F.col("body").alias("payload"),
        )
        .write.format("warc").mode("append").save(path)
    )

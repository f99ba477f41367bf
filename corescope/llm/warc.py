"""Web archives (WARC) as a Spark data source, and pages stored in them.

``spark.read.format("warc")`` reads folders of ``.warc`` and ``.warc.gz`` files.
Small files share a partition. Filters on header columns are checked as soon as
a record's headers are read; the payload of a record that fails them, or of any
record when ``payload`` is not in the schema, is passed over without decoding.
``df.write.format("warc")`` writes one compressed member for each record and
notes the member's length in its header, which is what lets a reader skip it."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringContains,
    StringEndsWith, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date timestamp, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
#: Files are closed and a new one begun beyond this size, and read together up to it.
FILE_BYTES = 128 << 20
ROWS = 256
_MAGIC = b"\x1f\x8b\x08"
_LENGTH = b"sl"  # name of the gzip extra field with the member's length
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(record: bytes) -> bytes:
    """A gzip member that states its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 8 + len(body) + 8
    return (
        _MAGIC + b"\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHI", 8, _LENGTH, 4, size) + body
        + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    )


def _record(row: dict) -> bytes:
    """One record with its HTTP headers. A revisit holds only those."""
    payload = row.get("payload") or b""
    size = row.get("payload_length")
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % (len(payload) if size is None else size)
    values = {**row, "payload_digest": "sha1:" + (row.get("payload_digest") or payload_digest(payload))}
    values["date"] = (row.get("date") or datetime(1970, 1, 1, tzinfo=timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [f"{HEADERS[k]}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in values.items() if k in HEADERS and v is not None]
    if row["record_type"] == "revisit":
        payload = b""
        lines.append(f"warc-profile: {_SAME_PAYLOAD}")
    lines += ["content-type: application/http; msgtype=response", f"content-length: {len(http) + len(payload)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if value}


def _plain_records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Headers of each record of an uncompressed archive, and what reads its block."""
    while line := file.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        headers = _fields(b"".join(head))
        size, at = int(headers.get("content-length", 0)), file.tell()
        yield headers, lambda: file.read(size)
        file.seek(at + size)


def _packed_records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """The same for an archive with a gzip member for each record. Without a
    noted length the member has to be unpacked to find its end."""
    at = 0
    while True:
        file.seek(at)
        start = file.read(20)
        if not start:
            return
        file.seek(at)
        stream = zlib.decompressobj(31)

        def unpacked() -> Iterator[bytes]:
            waiting = b""
            while not stream.eof:
                waiting = waiting or file.read(1 << 14)
                if not waiting:
                    raise EOFError(f"the archive ends inside the record at byte {at}")
                yield stream.decompress(waiting, 1 << 14)
                waiting = stream.unconsumed_tail

        pieces, text = unpacked(), b""
        for piece in pieces:
            text += piece
            if b"\r\n\r\n" in text:
                break
        head, _, rest = text.partition(b"\r\n\r\n")
        headers = _fields(head)
        yield headers, lambda: (rest + b"".join(pieces))[: int(headers.get("content-length", 0))]
        if start[3] == 4 and start[12:14] == _LENGTH:
            at += struct.unpack("<I", start[16:])[0]
        else:
            for _ in pieces:
                pass
            at = file.tell() - len(stream.unused_data)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, verify: bool) -> None:
        self.path, self.columns, self.verify = path, schema.names, verify
        self.types = {field.name: field.dataType.simpleString() for field in schema}
        self.tests: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            known = isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains))
            if known and name in HEADERS and name != "date":
                self.tests.append((name, one))
            else:
                yield one

    def _wanted(self, row: dict) -> bool:
        for name, one in self.tests:
            value = row[name]
            if value is None:
                return False
            if isinstance(one, EqualTo) and value != one.value or isinstance(one, In) and value not in one.value:
                return False
            if isinstance(one, StringStartsWith) and not value.startswith(one.value):
                return False
            if isinstance(one, StringEndsWith) and not value.endswith(one.value):
                return False
            if isinstance(one, StringContains) and one.value not in value:
                return False
        return True

    def partitions(self) -> Sequence[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=False, allow_not_found=True))
        files = [f for f in found if f.is_file and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz"))]
        together, size = [Files([])], 0
        for file in sorted(files, key=lambda f: f.path):
            if together[-1].paths and size + file.size > FILE_BYTES // 4:
                together.append(Files([]))
                size = 0
            together[-1].paths.append(file.path)
            size += file.size
        return together

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows = []
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                records = _packed_records if file.peek(3)[:3] == _MAGIC else _plain_records
                for headers, block in records(file):
                    row = {name: headers.get(header) for name, header in HEADERS.items()}
                    row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
                    if not self._wanted(row):
                        continue
                    rows.append(self._complete(row, headers, block))
                    if len(rows) == ROWS:
                        yield self._batch(rows)
                        rows = []
        if rows:
            yield self._batch(rows)

    def _complete(self, row: dict, headers: dict[str, str], block: Callable[[], bytes]) -> dict:
        if row["date"]:
            row["date"] = datetime.fromisoformat(row["date"])
        if self.verify or not {"payload", "payload_length"}.isdisjoint(self.columns):
            body = block()
            http, payload = {}, body
            if headers.get("content-type", "").startswith("application/http"):
                head, _, payload = body.partition(b"\r\n\r\n")
                http = _fields(head)
            whole = row["record_type"] != "revisit"
            row["payload"] = payload if whole else None
            row["payload_length"] = len(payload) if whole else int(http["content-length"]) if "content-length" in http else None
            if self.verify and whole and row["payload_digest"] not in (None, payload_digest(payload)):
                raise ValueError(f"the payload of {row['record_id']} does not match its digest")
        return row

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"timestamp": pa.timestamp("us", "UTC"), "bigint": pa.int64(), "binary": pa.binary()}
        columns = [pa.array([row.get(name) for row in rows], kinds.get(self.types[name], pa.string())) for name in self.columns]
        return pa.RecordBatch.from_arrays(columns, self.columns)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Files appear under their names when the whole job has succeeded; what a
    lost task has written stays in a folder that readers pass over."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self.path)
        names, file, size = [], None, 0
        for batch in iterator:
            for at in range(batch.num_rows):
                if file is None or size > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(f"{root}/_unfinished", recursive=True)
                    file, size = store.open_output_stream(f"{root}/_unfinished/{names[-1]}", compression=None), 0
                    about = b"software: corescope\r\nformat: WARC File Format 1.1\r\n"
                    file.write(_member(b"WARC/1.1\r\nwarc-type: warcinfo\r\ncontent-type: application/warc-fields\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(about), about)))
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                member = _member(_record(row))
                file.write(member)
                size += len(member)
        if file:
            file.close()
        return Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (name for message in messages if message for name in message.names):
            store.move(f"{root}/_unfinished/{name}", f"{root}/{name}")


class WarcSource(DataSource):
    """Options: ``path``, and ``verify`` to check every payload that is read
    past its headers against the digest noted for it."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options.get("verify", "false").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder instead of overwriting one")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records to write for ``pages(page_id, url, html)``: of pages with equal
    html of ``least_bytes`` or more the one with the largest id is a response
    and the others revisit it. A null page has an empty payload, and one
    without id is always a response."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    sums = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("sum"))
    newest = sums.groupBy("sum").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = sums.join(newest, "sum").where("page_id < newest").distinct()

    def urn(name: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")))

    return (
        pages.withColumn("sum", F.sha1("payload")).join(again, ["page_id", "sum"], "left")
        .select(
            urn("page_id").alias("record_id"), F.when(F.col("newest").isNull(), "response").otherwise("revisit").alias("record_type"),
            "target_uri", F.when(F.col("newest").isNotNull(), urn("newest")).alias("refers_to"), "payload",
        )
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of
    the pages archived under ``path``, with every payload checked."""
    register(spark)
    schema = "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    records = spark.read.format("warc").schema(schema).option("verify", "true").load(path)

    def page(name: str) -> Column:
        return F.expr(f"try_cast(substring({name}, 10) AS BIGINT)")

    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )

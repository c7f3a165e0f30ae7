"""WARC archives as a Spark data source, for reading and writing.

`spark.read.format("warc").load(folder)` gives a row per record.  Its columns
are those of RECORD; a schema of fewer columns reads less.  Each task gets
whole files, small ones together.  A task parses a record's headers first.
Filters on record_type, target_uri, record_id and refers_to are decided there,
and the content of a record that fails them, or whose payload no column asks
for, is passed over without being read.

Folders written elsewhere may hold .warc and .warc.gz files.

`df.write.format("warc").save(folder)` takes columns record_type, record_id,
target_uri, refers_to, payload_digest, payload_length and payload.  A revisit
record has no payload; its HTTP headers keep the payload's length and its
digest says what it was.  Each task attempt writes a file of its own, and the
final commit lists the files that count, so files of failed or repeated
attempts are never read.

Folders are URIs that pyarrow's filesystems reach from every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from waypost.llm.work import numbered, saved, work_folder

RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_length bigint, payload binary"
)
COMMITTED = "_committed.json"
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20
PUSHED = {"record_type", "record_id", "target_uri", "refers_to"}
#: Columns that need the record's content.
FROM_CONTENT = {"payload_digest", "payload_length", "payload"}


def digest_header(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def digest_hex(header: str | None) -> str | None:
    kind, _, value = (header or "").partition(":")
    return base64.b32decode(value.upper()).hex() if kind.lower() == "sha1" and value else None


def one_line(value: str) -> str:
    """A header value without line breaks, which would end the header."""
    return re.sub(r"[\r\n]+", " ", value)


def record_bytes(row: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    content = http if row["record_type"] == "revisit" else http + (row["payload"] or b"")
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": digest_header(row["payload_digest"]),
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {one_line(v)}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    return head.encode() + content + b"\r\n\r\n"


def unpacked(raw: io.BufferedReader, path: str) -> io.BufferedIOBase:
    """The archive in an open file; what is passed over in a compressed one is unpacked, but not kept."""
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


def read_headers(file) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name."""
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(file, columns: set[str], wanted: dict[str, set]) -> Iterator[dict]:
    """Records of an open archive that pass `wanted`, a set of allowed values for each header column."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = read_headers(file)
        end = file.tell() + int(headers.get("content-length", 0))
        refers_to = headers.get("warc-refers-to")
        row = {
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": refers_to and refers_to.strip("<>"),
        }
        if all(row[k] in v for k, v in wanted.items()):
            if columns & FROM_CONTENT:
                http = headers.get("content-type", "").startswith("application/http")
                inner = {}
                if http:
                    file.readline()
                    inner = read_headers(file)
                if row["record_type"] == "revisit":
                    length = inner.get("content-length")
                    row |= {"payload_digest": digest_hex(headers.get("warc-payload-digest")), "payload_length": length and int(length), "payload": None}
                else:
                    payload = file.read(end - file.tell())
                    row |= {"payload_digest": hashlib.sha1(payload).hexdigest(), "payload_length": len(payload), "payload": payload}
            yield row
        file.seek(end)


@dataclass
class Files(InputPartition):
    paths: list[str] = field(default_factory=list)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder, schema
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name in PUSHED:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.folder)
        listed = store.get_file_info(fs.FileSelector(root))
        committed = next((x for x in listed if x.base_name == COMMITTED), None)
        if committed:
            with store.open_input_stream(committed.path) as file:
                names = set(json.loads(file.read()))
            listed = [x for x in listed if x.base_name in names]
        else:
            listed = [x for x in listed if x.base_name.endswith((".warc", ".warc.gz"))]
        groups, held = [Files()], 0
        for x in sorted(listed, key=lambda x: x.path):
            if groups[-1].paths and held + x.size > PARTITION_BYTES:
                groups.append(Files())
                held = 0
            groups[-1].paths.append(x.path)
            held += x.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        store, schema = fs.FileSystem.from_uri(self.folder)[0], to_arrow_schema(self.schema)
        rows, held = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 16) as raw, unpacked(raw, path) as file:
                for row in read_records(file, set(schema.names), self.wanted):
                    rows.append({k: row.get(k) for k in schema.names})
                    held += 200 + len(rows[-1].get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.folder)
        first = next((b for b in iterator if b.num_rows), None)
        if first is None:
            return Written(None)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc"
        with store.open_output_stream(f"{root}/{name}") as file:
            for batch in itertools.chain([first], iterator):
                for i in range(batch.num_rows):
                    file.write(record_bytes(batch.slice(i, 1).to_pylist()[0], self.date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{COMMITTED}") as file:
            file.write(json.dumps([m.name for m in messages if m and m.name]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted; without a commit the folder counts as incomplete."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))


def register(spark: SparkSession) -> None:
    """Make format("warc") known to the session, with filters pushed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_revisit: int = 1000) -> DataFrame:
    """Archive records of web pages (page_id, url, html).

    Of pages with the same payload of at least `least_revisit` bytes, the one
    with the largest page_id is stored and the others refer to it.  A null
    html is an empty payload, a null url is left out.  Record ids hold the
    page_id and a row number, so rows that repeat a page_id stay apart.
    """
    pages, row = numbered(pages.select("page_id", "url", "html"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"))
    full = pages.select(row, "page_id", name.alias("record_id"), "url", payload.alias("payload"))
    prints = full.select(row, "page_id", "record_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("length"))
    large = prints.where(F.col("length") >= least_revisit)
    groups = large.groupBy("digest").agg(F.max(F.struct("page_id", row, "record_id")).alias("keep"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # saved, so that its size is known: few copies are sent to the payloads, and these move only for many
    copies = saved(large.join(groups, "digest").where(F.col(row) != F.col(f"keep.{row}")).select(row, F.col("keep.record_id").alias("refers_to")))
    revisit = F.col("refers_to").isNotNull()
    return full.join(copies, row, "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.col("url").alias("target_uri"),
        "refers_to",
        F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_report(spark, location: str) -> DataFrame:
    """Archive all pages, read the archives back, and say how each page is stored."""
    register(spark)
    folder = work_folder(spark)
    page_records(spark.read.parquet(f"{location}/pages.parquet")).write.format("warc").mode("append").save(folder)
    columns = "record_type string, record_id string, refers_to string, payload_digest string, payload_length bigint"
    records = spark.read.format("warc").schema(columns).load(folder)
    page = lambda urn: F.split_part(urn, F.lit(":"), F.lit(3)).try_cast("bigint")
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )

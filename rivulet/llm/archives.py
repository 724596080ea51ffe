"""Web archives packaged in ZIP files, written and range-read by Spark tasks.

A package stores two members without compression: ``archive/data.warc.gz``, WARC
records that are compressed one by one, and ``indexes/index.jsonl``, which says
where each record begins.  A reader parses the ZIP directory (ZIP64 too), reads
the index, and fetches any record by its byte range; nothing is extracted.
"""

from __future__ import annotations

import gzip
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_PACKAGE = "path string, bytes long"
_ENTRY = "path string, offset long, length long"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class Member(NamedTuple):
    """A stored ZIP member: its bytes begin at ``offset`` of the package."""

    name: str
    offset: int
    size: int


def members(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP package, from its central directory."""
    size = file.size()
    tail = file.read_at(min(size, 66_000), max(0, size - 66_000))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (at64,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, at = struct.unpack_from("<QQQ", file.read_at(56, at64), 32)
    directory, found, here = file.read_at(length, at), [], 0
    for _ in range(count):
        method, packed, plain, n, extra, note = struct.unpack_from("<10xH8xIIHHH", directory, here)
        (start,) = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46 : here + 46 + n].decode()
        wide = _wide_fields(directory[here + 46 + n : here + 46 + n + extra])
        if plain == 0xFFFFFFFF:
            plain = next(wide)
        if packed == 0xFFFFFFFF:
            packed = next(wide)
        if start == 0xFFFFFFFF:
            start = next(wide)
        if method:
            raise ValueError(f"{name} is compressed as a member; only stored members can be range-read")
        name_size, extra_size = struct.unpack("<HH", file.read_at(4, start + 26))
        found.append(Member(name, start + 30 + name_size + extra_size, packed))
        here += 46 + n + extra + note
    return found


def _wide_fields(extra: bytes) -> Iterator[int]:
    """The 64-bit values of a directory entry's ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from (x for (x,) in struct.iter_unpack("<Q", extra[at + 4 : at + 4 + size // 8 * 8]))
        at += 4 + size


def _record(page: dict, date: str) -> bytes:
    """One compressed WARC record of a page; a revisit has no payload."""
    revisit = page["refers_to"] is not None
    block = _HTTP + (b"" if revisit else page["payload"])
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Payload-Length": page["payload_bytes"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 5, mtime=0)


def _parsed(record: bytes) -> dict:
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(field[name]) if name in field else None
    payload = rest[: number("Content-Length")][len(_HTTP) :]
    return {
        "page_id": number("Page-ID"), "url": field.get("WARC-Target-URI"), "record_type": field["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_bytes": number("Payload-Length"),
        "payload_digest": field["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if field["WARC-Type"] == "response" else None,
    }


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")


def with_revisits(pages: DataFrame, least: int = 100) -> DataFrame:
    """``pages`` (page_id, url, html) as records with digests and the page each one repeats.

    Of pages with equal payloads of at least ``least`` bytes the smallest page_id
    keeps its payload.  Null html is an empty payload.  Pages without an id, and
    repeated rows of the first page, keep theirs if no smaller id has it.  An empty
    table gives no records, and other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", html.cast("binary").alias("payload"),
        F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest"),
    )
    sizes = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
    first = sizes.agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    # Shorter pages, many of them equal, match nothing and spread by their ids.
    key = F.when(F.col("payload_bytes") >= least, F.col("payload_digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    first = first.withColumnRenamed("payload_digest", "key")
    return rows.withColumn("key", key).join(first, "key", "left").drop("key").withColumn("refers_to", again)


def write_archives(records: DataFrame, path: str, date: str, package_bytes: int = 256 << 20) -> None:
    """Write ``with_revisits`` records to packages in ``path``/packages, with a table of them in ``path``/written.

    The table names only packages of tasks that succeeded; a repeated task leaves
    a package that no reader looks at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open(f"{path}/packages")
        store.create_dir(folder)
        pages = (page for batch in batches for page in batch.to_pylist())
        page = next(pages, None)
        while page is not None:
            name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{folder}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while page is not None and offset < package_bytes:
                        record = _record(page, date)
                        index.append(json.dumps({"offset": offset, "length": len(record), "url": page["url"]}))
                        data.write(record)
                        offset += len(record)
                        page = next(pages, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{path}/packages/{name}"], "bytes": [offset]})

    records.mapInArrow(run, _PACKAGE).write.parquet(f"{path}/written")


def read_archives(spark: SparkSession, path: str, span: int = 1 << 20, task_bytes: int = 128 << 20) -> DataFrame:
    """All records of the packages under ``path``.

    Indexes are read first; their entries are then dealt out in ranges of about
    ``span`` bytes, so one large package is read by many tasks.  A task reads up to
    about ``task_bytes``, or less where the archives are too small to keep all cores busy.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, file = _open(name)
            with store.open_input_file(file) as package:
                found = {m.name: m for m in members(package)}
                lines = package.read_at(found[INDEX].size, found[INDEX].offset).split(b"\n")
            rows = [json.loads(x) for x in lines]
            yield pa.RecordBatch.from_pydict({
                "path": [name] * len(rows),
                "offset": pa.array([found[DATA].offset + r["offset"] for r in rows], pa.int64()),
                "length": pa.array([r["length"] for r in rows], pa.int64()),
            })

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k]) for n, k in map(str.split, RECORD.split(", "))
        ])
        for batch in batches:
            name, package, rows = None, None, []
            for entry in batch.to_pylist():
                if entry["path"] != name:
                    name = entry["path"]
                    store, file = _open(name)
                    package = store.open_input_file(file)
                rows.append(_parsed(package.read_at(entry["length"], entry["offset"])))
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    written = spark.read.schema(_PACKAGE).parquet(f"{path}/written")
    size = written.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # A fixed number: the entries are small, and adaptive execution would put them all into one task.
    tasks = max(1, size // task_bytes, min(size // span, 2 * spark.sparkContext.defaultParallelism))
    found = written.select("path").mapInArrow(entries, _ENTRY)
    part = (F.col("offset") / span).cast("long")
    return found.repartition(tasks, "path", part).sortWithinPartitions("path", "offset").mapInArrow(records, RECORD)

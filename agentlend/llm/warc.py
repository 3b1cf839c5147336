"""Write web archives (WARC 1.1, one gzip member per record) and read them back in splits.

A reading task gets a byte range of a file.  It looks for the gzip magic number, checks a candidate by
decoding its first bytes as a record header, and owns the records that start inside its range,
the last of which it reads to its end beyond the range.

Of records with equal payloads of at least ``SHARED_BYTES`` bytes, the one with the smallest id holds the
payload; the others are written as revisits of it.  Rows that repeat the smallest id all hold it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlend.llm.storage import new_folder, stored

SHARED_BYTES = 100
SPLIT_BYTES = 32 << 20
#: Tasks that read archives; with more ranges than this, each task reads several.
MOST_READERS = 20_000
MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_STEP = 1 << 14


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path on it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _record(row: dict, date: str) -> bytes:
    payload, digest = row["payload"] or b"", row["digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    body = http if revisit else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if row["url"]:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if revisit:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record per row and return the archive files (path, size) as a stored table.

    Each task attempt writes a file of its own, and only those of attempts that succeeded are listed, so
    a lost executor leaves no record twice.  NULL payloads are empty.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    keyed = rows.where(F.octet_length("payload") >= SHARED_BYTES).select("id", "digest")
    first = keyed.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = stored(keyed.join(first, "digest").where("id != refers_to").distinct(), "warc-revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(_record(row, date))
            size = out.tell()
        yield pa.record_batch({"path": [f"{folder}/{name}"], "size": pa.array([size], pa.int64())})

    return stored(rows.join(revisits, ["id", "digest"], "left").mapInArrow(write, "path string, size long"), "warc-files")


class _Window:
    """Bytes of a file, read ahead in large steps."""

    def __init__(self, file, size: int):
        self.file, self.size, self.base, self.data = file, size, 0, b""

    def at(self, start: int, length: int) -> bytes:
        if not self.base <= start or start + length > self.base + len(self.data):
            self.file.seek(start)
            self.base, self.data = start, self.file.read(max(length, _READ))
        return self.data[start - self.base : start - self.base + length]


def _member(window: _Window, start: int) -> tuple[bytes, int] | None:
    """The record that starts at ``start`` and where it ends, or None when none does."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof:
            data = window.at(at, min(_STEP, window.size - at))
            if not data:
                return None
            parts.append(unpacker.decompress(data))
            at += len(data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    end = at - len(unpacker.unused_data)
    # Magic bytes inside a payload are followed by the rest of that payload, not by a member or the end.
    return (b"".join(parts), end) if end == window.size or window.at(end, 3) == MAGIC else None


def owned_records(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """The records whose first byte lies in ``start`` to ``end``."""
    window, at = _Window(file, size), start
    while at < end:
        data = window.at(at, min(_READ, end + 2 - at, size - at))
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - 2)
            continue
        at += found
        if at >= end:
            return
        record = _member(window, at)
        if record is None:
            at += 1
        else:
            yield record[0]
            at = record[1]


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    named = lambda key: int(fields[key].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": None if fields["WARC-Record-ID"] == "<urn:page:None>" else named("WARC-Record-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": named("WARC-Refers-To") if revisit else None,
        "url": fields.get("WARC-Target-URI"),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payload: bool = True) -> DataFrame:
    """One row per record of the listed files (path, size): ids, digest, type, and the payload if asked for."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    ranges = files.where("size > 0").select("path", "size", F.explode(starts).alias("start"))
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
             "refers_to": pa.int64(), "url": pa.string()} | ({"payload": pa.binary()} if payload else {})
    schema = pa.schema(kinds)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(split["path"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                for record in owned_records(file, split["size"], split["start"], min(split["start"] + split_bytes, split["size"])):
                    row = _parsed(record)
                    rows.append({k: row[k] for k in kinds})
                    held += len(record) if payload else 100
                    if held > _READ * 8:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    # Ranges are tiny rows for much work: a fixed number of tasks keeps adaptive execution from merging them into one.
    tasks = max(1, min(ranges.count(), MOST_READERS))
    return ranges.repartition(tasks).mapInArrow(read, columns + (", payload binary" if payload else ""))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in shared storage and describe every record read back."""
    files = write_archives(pages, new_folder(pages.sparkSession, "warc"))
    return read_archives(files, payload=False).drop("url")

"""WARC archives: a writer of gzip-per-record files and a reader that splits them anywhere.

Archives are opened by URI through pyarrow's file systems (local, HDFS and object stores).
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.corpus import stored

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
_READ = 1 << 16

RECORDS = ("file string, offset long, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (
        fs.LocalFileSystem(), uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(first: str, fields: dict[str, str | None]) -> bytes:
    lines = [first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    return ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogatepass")


def record(record_id: str, uri: str | None, payload: bytes, date: str, refers_to: str | None) -> bytes:
    """One compressed record: a response, or a revisit of an earlier one that has its payload.

    A revisit keeps the response's header lines, so the payload's length is known without it.
    """
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                     "Content-Length": str(len(payload))})
    block = http if refers_to else http + payload
    head = _head("WARC/1.1", {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                        if refers_to else None,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))})
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head + block + b"\r\n\r\n") + squeeze.flush()


def write_warc(pages: DataFrame, folder: str, id_column: str = "page_id", min_revisit_bytes: int = 0,
               name: str = "urn:page:") -> int:
    """Write a record per page (id, url, html) to new archives in folder; returns their number.

    A null html is an empty payload.  Of pages with one payload of at least min_revisit_bytes, those
    with the smallest id are responses and the others revisit it; null ids come after all others.
    A task writes its archive under another name first, so a task that is repeated
    after a loss leaves one whole archive.
    """
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("_order"),
                        F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    shared = stored(
        rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min("_order").alias("_first"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("sha1").alias("_sha1"), "_first"), "shared-payloads")
    again = ~F.col("_order").eqNullSafe(F.col("_first"))
    marked = rows.join(shared, F.col("sha1") == F.col("_sha1"), "left").select(
        "id", "url", "html", F.when(F.col("_first").isNotNull() & again,
                                    F.col("_first").cast("string")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, path = _store(folder)
        final = f"{path}/part-{task.partitionId():05d}.warc.gz"
        draft, out, n = f"{path}/.draft-{task.taskAttemptId()}", None, 0
        for batch in batches:
            for key, url, html, first in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(draft)
                out.write(record(name + (key or ""), url, html.encode("utf-8", "surrogatepass"), date,
                                 first and name + first))
                n += 1
        if out is not None:
            out.close()
            store.move(draft, final)
        yield pd.DataFrame({"n": [n]})

    return marked.mapInPandas(write, "n long").agg(F.sum("n")).first()[0] or 0


class _Window:
    """A file's bytes from some offset on, read as far as they are asked for."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start = file, start
        file.seek(start)
        self.data = bytearray(file.read(size))

    def find_magic(self, at: int, end: int) -> int:
        self.reach(end + len(GZIP_MAGIC) - 1)
        found = self.data.find(GZIP_MAGIC, at - self.start, end - self.start + len(GZIP_MAGIC) - 1)
        return found if found < 0 else found + self.start

    def reach(self, end: int) -> None:
        if end > self.start + len(self.data):
            self.data += self.file.read(end - self.start - len(self.data))

    def inflate(self, at: int) -> tuple[bytes, int] | None:
        """The record that starts at this offset and where it ends; None if there isn't one."""
        pull, out, now = zlib.decompressobj(31), [], at
        while not pull.eof:
            self.reach(now + _READ)
            piece = bytes(self.data[now - self.start:now - self.start + _READ])
            try:
                out.append(pull.decompress(piece))
            except zlib.error:
                return None
            if not piece or len(out) == 1 and not out[0].startswith(b"WARC/"):
                return None
            now += len(piece)
        return b"".join(out), now - len(pull.unused_data)


def records_in(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and contents of the records that start in a byte range, which may end beyond it.

    Bytes that look like the start of a gzip member count only if a WARC record unfolds there.
    """
    window, at = _Window(file, start, end - start), start
    while at < end and (at := window.find_magic(at, end)) >= 0:
        found = window.inflate(at)
        if found:
            yield at, found[0]
        at = found[1] if found else at + 1


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parsed(file: str, offset: int, raw: bytes, payloads: bool) -> tuple:
    """A record as a row of RECORDS."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", 0))]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(top)
    digest = digest_of(payload)
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        size = int(http.get("content-length", 0))
    return (file, offset, fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>"),
            fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None,
            size, digest, payload if payloads else None)


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES,
              payloads: bool = True) -> DataFrame:
    """All records of the gzip-per-record archives in folder, as rows of RECORDS.

    Each task takes a byte range and the records that start in it, so one large archive is read
    by many tasks.  Payload size and digest are those of the full payload, for revisits too;
    without payloads, that column is null.  Damaged records are passed over.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                store, name = _store(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for offset, raw in records_in(file, start, min(length, start + split_bytes)):
                        rows.append(parsed(path, offset, raw, payloads))
                        size += len(raw) if payloads else 500
                        if size > split_bytes:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, RECORDS)

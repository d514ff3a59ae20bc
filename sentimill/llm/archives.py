"""Web archives in seekable Zstandard bundles.

Pages become WARC records.  Records are grouped into frames that decompress
independently; a seek table at the end of each bundle lists the frames, so
any Zstandard tool can read a bundle through, and a reader can go straight
to one record.  The index maps each record to its frame and to its offset inside it.

Of pages with equal payloads one record holds the payload, and the others
refer to it (``revisit`` records).

Bundles are written by the tasks themselves to a folder that all machines
share.  Each attempt of a task writes a file of its own, and only bundles named
in the index count, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import join_groups, shared_path, written
from sentimill.session import ship_package
from sentimill.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = re.compile("<urn:page:(.*)>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(key: str | None) -> str:
    return f"<urn:page:{quote(key or '', safe='')}>"


def _key(uri: str | None) -> str | None:
    """The key in a record's URI; null for a page without one."""
    return unquote(RECORD_URI.fullmatch(uri)[1]) or None if uri else None


def warc_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _uri(key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        **({"WARC-Refers-To": _uri(refers_to), "WARC-Profile": REVISIT_PROFILE} if refers_to else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:] if line)


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The record at an offset: its headers, those of the page, the payload, and where the next record begins."""
    start = data.index(b"\r\n\r\n", at) + 4
    headers = _headers(data[at:start])
    end = start + int(headers["Content-Length"])
    body = data.index(b"\r\n\r\n", start) + 4
    return headers, _headers(data[start:body]), data[body:end], end + 4


class BundleWriter:
    """Writes records to one bundle, a frame at a time."""

    def __init__(self, path: str):
        store, self.name = fs.FileSystem.from_uri(path)
        store.create_dir(self.name.rpartition("/")[0], recursive=True)
        self.path, self.sink = path, store.open_output_stream(self.name, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at, self.frame, self.members = 0, io.BytesIO(), []

    def add(self, key: str | None, record: bytes) -> Iterator[tuple]:
        """Add a record; yields the index rows of a frame that became full."""
        self.members.append((key, self.frame.tell(), len(record)))
        self.frame.write(record)
        if self.frame.tell() >= FRAME_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        """Write the open frame and yield its index rows."""
        if self.members:
            raw = self.frame.getvalue()
            packed = zstandard.ZstdCompressor(write_checksum=True).compress(raw)
            self.sink.write(packed)
            for key, offset, length in self.members:
                yield key, self.path, self.at, len(packed), offset, length
            self.frames.append((len(packed), len(raw)))
            self.at += len(packed)
            self.frame, self.members = io.BytesIO(), []

    def close(self) -> Iterator[tuple]:
        """Write what is open and the seek table."""
        yield from self.flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.sink.close()


def seek_table(path: str) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of a bundle, from its last bytes."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {path}")
        entries = source.read_at(8 * count, size - 9 - 8 * count)
    frames, at = [], 0
    for packed, _ in struct.iter_unpack("<II", entries):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(path: str, at: int, size: int) -> bytes:
    """One decompressed frame; nothing else of the bundle is read."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as source:
        return zstandard.ZstdDecompressor().decompress(source.read_at(size, at))


def payload_identity(html: str) -> Column:
    """Digest and size of the payload that a page's html makes."""
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    return F.concat(F.sha2(payload, 256), F.octet_length(payload).cast("string"))


def revisits(pages: DataFrame, key: str, html: str, least_bytes: int) -> DataFrame:
    """``key, same, refers_to`` of pages whose payload the page with the largest key of that payload holds."""
    digests = written(
        pages.select(F.col(key).alias("key"), payload_identity(html).alias("same"), F.octet_length(F.coalesce(html, F.lit(""))).alias("bytes")),
        "digests",
    ).where((F.col("bytes") >= least_bytes) & F.col("key").isNotNull())
    shared = digests.groupBy("same").agg(F.max("key").alias("refers_to"), F.min("key").alias("first")).where(F.col("first") < F.col("refers_to"))
    return join_groups(digests, shared, "same", "key").where(F.col("key") < F.col("refers_to")).select("key", "same", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> DataFrame:
    """Write a record per page to bundles in ``folder`` and return the index.

    The index has ``key, bundle, frame_at, frame_size, offset, length``: where the
    record's frame lies in the bundle, and the record in the decompressed frame.

    Among payloads of at least ``least_bytes`` that are equal, the page with the largest
    key is a response and the others revisit it.  Null html is an empty
    payload and a null url is ``about:blank``.  Every row gives one record, so repeated rows
    of one page are alike; a page with a null key is always a response.  ``folder`` is a URI, or a
    path, that all machines can reach.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name, part, writer = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}", 0, None
        columns = ["key", "bundle", "frame_at", "frame_size", "offset", "length"]
        for batch in batches:
            rows = []
            for page, address, text, other in zip(batch["key"], batch["url"], batch["html"], batch["refers_to"]):
                if writer is None:
                    writer, part = BundleWriter(f"{name}-{part}.warc.zst"), part + 1
                rows += writer.add(page, warc_record(page, address, (text or "").encode("utf-8", "surrogatepass"), other, date))
                if writer.at >= BUNDLE_BYTES:
                    rows += writer.close()
                    writer = None
            yield pd.DataFrame(rows, columns=columns)
        if writer is not None:
            yield pd.DataFrame(list(writer.close()), columns=columns)

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), payload_identity(html).alias("same"))
    # A page that comes with several payloads may revisit another page with one of them only.
    rows = rows.join(revisits(pages, key, html, least_bytes), ["key", "same"], "left")
    rows = rows.withColumns({name: F.col(name).cast("string") for name in ("key", "refers_to")})
    index = "key string, bundle string, frame_at long, frame_size long, offset long, length long"
    return written(rows.select("key", "url", "html", "refers_to").mapInPandas(write, index), "archive-index")


def read_archives(bundles: DataFrame) -> DataFrame:
    """All records of the bundles named in column ``bundle``, found through their seek tables.

    ``key, url, record_type, payload_digest, payload_bytes, refers_to, payload``; a
    revisit has no payload, but states the digest and size of the one it refers to.
    A response whose payload doesn't match its digest raises an error.
    """

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(b, *frame) for b in batch["bundle"] for frame in seek_table(b)], columns=["bundle", "at", "size"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, start, size in zip(batch["bundle"], batch["at"], batch["size"]):
                data, at, rows = read_frame(bundle, int(start), int(size)), 0, []
                while at < len(data):
                    headers, http, payload, at = parse_record(data, at)
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {bundle}")
                    refers_to = _key(headers.get("WARC-Refers-To"))
                    url, length = headers["WARC-Target-URI"], int(http["Content-Length"])
                    rows.append((_key(headers["WARC-Record-ID"]), url, kind, digest, length, refers_to, payload if kind == "response" else None))
                yield pd.DataFrame(rows, columns=["key", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    found = bundles.select("bundle").distinct().mapInPandas(frames, "bundle string, at long, size long")
    columns = "key string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
    return found.repartition(F.col("bundle"), F.col("at")).mapInPandas(records, columns)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    pages = read_table(spark, tables_dir, "pages")
    index = write_archives(pages, shared_path(pages, "archives"), date="2024-01-01T00:00:00Z")
    kind = pages.schema["page_id"].dataType
    return read_archives(index).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )

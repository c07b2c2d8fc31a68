"""Web archives as seekable Zstandard bundles, stored in a table.

Records are grouped into independently compressed frames; a bundle is some
frames and a footer with the seek table of the seekable Zstandard format, so
``content`` is a valid ``.warc.zst`` file. Bundles are rows of a Parquet table
(``bundle``, ``content``, ``records``), which every store that Spark writes to
can hold and which a repeated task cannot leave half-written. ``records`` maps
record identifiers to their frame and their offset inside it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.session import cut_lineage

#: Uncompressed bytes after which a frame, and a bundle, is closed.
FRAME_BYTES, BUNDLE_BYTES = 256 * 1024, 16 * 1024 * 1024
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

BUNDLES = "bundle string, content binary, records array<struct<record_id:string,frame:int,offset:long,length:long>>"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"


class Bundle:
    """Builds one bundle in memory."""

    def __init__(self, name: str):
        self.name, self.frames, self.sizes, self.records = name, [], [], []
        self.open, self.filled, self.total = [], 0, 0
        self.zstd = zstandard.ZstdCompressor(level=3)

    def add(self, record_id: str, record: bytes) -> None:
        self.records.append({"record_id": record_id, "frame": len(self.frames), "offset": self.filled, "length": len(record)})
        self.open.append(record)
        self.filled += len(record)
        self.total += len(record)
        if self.filled >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.zstd.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.filled))
            self.open, self.filled = [], 0

    def row(self) -> dict:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return {"bundle": self.name, "content": b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table, "records": self.records}


def seek_table(content: bytes) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame, from the footer."""
    n, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    at, found = 0, []
    for size, _ in struct.iter_unpack("<II", content[-9 - 8 * n : -9]):
        found.append((at, size))
        at += size
    return found


def format_record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC 1.1 record: the whole HTTP response, or for a revisit its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), uri))
    if refers_to:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", at) + 4
    head = dict(x.split(": ", 1) for x in data[at : body - 4].decode().split("\r\n")[1:])
    end = body + int(head["Content-Length"])
    payload = data.index(b"\r\n\r\n", body) + 4
    declared = int(re.search(rb"\r\nContent-Length: (\d+)", data[body:payload])[1])
    revisit = head["WARC-Type"] == "revisit"
    bare = lambda x: x and x.removeprefix("<urn:record:").removesuffix(">")
    return {
        "record_id": bare(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "refers_to": bare(head.get("WARC-Refers-To")),
        "target_uri": head.get("WARC-Target-URI"), "payload_bytes": declared if revisit else end - payload,
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(data[payload:end]).hexdigest(),
        "payload": None if revisit else data[payload:end],
    }, end + 4


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row to the table at ``path`` (new) and return that table.

    The payload is the text in UTF-8, empty for NULL. Of the rows with equal
    payloads of at least ``least_bytes`` the one with the smallest id is stored
    as response and the others as revisits of it. Rows that repeat that smallest
    id are responses too. ``date`` is the capture time that records carry.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"), F.col(uri_col).alias("uri"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("body"),
    ).withColumn("digest", F.sha2("body", 256))
    repeated = cut_lineage(
        rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
        .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    marked = rows.join(repeated, "digest", "left").select(
        "id", "uri", "body", "digest", F.when(F.col("first") != F.col("key"), F.col("first").cast("string")).alias("refers_to")
    )

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, current = TaskContext.get().partitionId(), 0, None
        for rows in batches:
            for id_, uri, body, digest, first in zip(*(rows[c].tolist() for c in ("id", "uri", "body", "digest", "refers_to"))):
                current = current or Bundle(f"{part:06d}-{n:06d}")
                text = lambda x: x if isinstance(x, str) else None
                current.add(id_, format_record(id_, text(uri), body.encode("utf-8", "replace"), digest, text(first), date))
                if current.total >= BUNDLE_BYTES:
                    yield pd.DataFrame([current.row()])
                    n, current = n + 1, None
        if current:
            yield pd.DataFrame([current.row()])

    marked.mapInPandas(bundle, BUNDLES).write.option("parquet.block.size", 2 * BUNDLE_BYTES).parquet(path)
    return pages.sparkSession.read.schema(BUNDLES).parquet(path)


def read_archive(archive: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of every bundle, read frame by frame; digests of responses are computed anew."""
    wanted = RECORDS if with_payload else RECORDS.removesuffix(", payload binary")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in wanted.split(", ")]
        for bundles in batches:
            for content in bundles["content"]:
                for at, size in seek_table(content):
                    data, found, next_ = zstandard.decompress(content[at : at + size]), [], 0
                    while next_ < len(data):
                        record, next_ = parse_record(data, next_)
                        found.append(record)
                    yield pd.DataFrame(found, columns=names)

    return archive.select("content").mapInPandas(read, wanted)


def fetch_records(archive: DataFrame, ids: list[str]) -> DataFrame:
    """The records with the given identifiers; only their frames are decompressed."""
    chosen = archive.select("content", F.filter("records", lambda r: r["record_id"].isin(ids)).alias("records")).where(F.size("records") > 0)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bundles in batches:
            for content, records in zip(bundles["content"], bundles["records"]):
                frames = seek_table(content)
                for r in records:
                    at, size = frames[r["frame"]]
                    yield pd.DataFrame([parse_record(zstandard.decompress(content[at : at + size]), r["offset"])[0]])

    return chosen.mapInPandas(fetch, RECORDS)

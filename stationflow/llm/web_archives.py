"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a complete ``.warc.zst`` file.  Its records lie in frames that can be decompressed on
their own, and a seek table at the end gives the size of each.  Bundles are rows of a table, so
Spark writes them to any storage and a retried task leaves no half-written file.  Next to the bytes,
each row maps its records to their frame and their offset in it.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of records in a frame, and of frames in a bundle, before the next one begins.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 32 << 20
BUNDLES = "bundle binary, record_id array<string>, frame array<int>, offset array<int>"
PAGES = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD = "urn:x-page:"


def archive(pages: DataFrame, min_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Bundles with one WARC record for every row of ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the largest page_id is stored as
    a response; the others are revisits that refer to it and carry no payload.  Rows that repeat
    this page_id are responses too, and so are pages without a page_id unless another page has
    their payload.  A NULL html is an empty payload, a NULL url leaves out the target.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    originals = (payloads.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original"))
    decided = (payloads.join(originals, "digest", "left")
               .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))))
    return decided.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(lambda b: _bundles(b, captured), BUNDLES)


def read_archive(bundles: DataFrame) -> DataFrame:
    """The pages of all ``bundles``; a revisit has the size and digest of its payload but no ``html``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle in batch["bundle"]:
                for start, end in frames(bundle):
                    rows = pd.DataFrame(records(zstandard.ZstdDecompressor().decompress(bundle[start:end])),
                                        columns=[c.split()[0] for c in PAGES.split(", ")])
                    yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return bundles.select("bundle").mapInPandas(read, PAGES)


def read_record(bundle: bytes, frame: int, offset: int) -> tuple:
    """One record of a bundle; only its own frame is decompressed."""
    start, end = frames(bundle)[frame]
    return next(records(zstandard.ZstdDecompressor().decompress(bundle[start:end])[offset:]))


def frames(bundle: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame, from the seek table."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    places, at = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count:-9]):
        places.append((at, at + size))
        at += size
    return places


def records(data: bytes) -> Iterator[tuple]:
    """The WARC records of a decompressed frame, as rows of ``PAGES``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = _fields(data[at:end])
        at = end + 4 + int(head["Content-Length"])
        http, _, payload = data[end + 4:at].partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        yield (_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), int(_fields(http)["Content-Length"]),
               head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"],
               _page(head["WARC-Refers-To"]) if revisit else None, None if revisit else payload.decode("utf-8"))
        at += 4


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(_RECORD)
    return int(number) if number else None


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, captured: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_RECORD}{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
            f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Bundle:
    """A bundle in the making."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.open = bytearray()
        self.index: list[tuple[str, int, int]] = []

    def add(self, name: str, record: bytes) -> None:
        self.index.append((name, len(self.frames), len(self.open)))
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor().compress(bytes(self.open)))
            self.sizes.append(len(self.open))
            self.open = bytearray()

    def row(self) -> pd.DataFrame:
        self.close_frame()
        table = b"".join(struct.pack("<II", len(f), n) for f, n in zip(self.frames, self.sizes))
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        names, frame, offset = zip(*self.index)
        return pd.DataFrame({"bundle": [b"".join(self.frames) + struct.pack("<II", _SKIPPABLE, len(table)) + table],
                             "record_id": [list(names)], "frame": [list(frame)], "offset": [list(offset)]})


def _bundles(batches: Iterator[pd.DataFrame], captured: str) -> Iterator[pd.DataFrame]:
    bundle = _Bundle()
    for batch in batches:
        ids, others = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
        for page_id, url, html, digest, refers_to in zip(ids, batch["url"], batch["html"], batch["digest"], others):
            page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
            bundle.add(f"{_RECORD}{'' if page_id is None else page_id}", _record(page_id, url, html, digest, refers_to, captured))
            if sum(map(len, bundle.frames)) >= BUNDLE_BYTES:
                yield bundle.row()
                bundle = _Bundle()
    if bundle.index:
        yield bundle.row()

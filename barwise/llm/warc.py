"""Web archives compressed record by record with a shared Zstandard dictionary.

Each file is a ``.warc.zst``: a skippable frame with the dictionary, then one
compressed frame per WARC record, so that any record can be read alone. The
dictionary is trained on archived records: at most ``SAMPLE_RECORDS`` pages,
picked by a hash of their id and cut after ``SAMPLE_BYTES``.

Pages with equal content are archived once. The page with the largest id is
written as a response and the others as revisits of it, which hold the HTTP
header but no content.

Spark's text writer stores the files with an empty skippable frame as its line
separator, which readers of Zstandard pass over. Its commit protocol keeps the
output whole when tasks repeat or executors are lost.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import UUID

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.runtime import arrow_batches, stored

SAMPLE_RECORDS = 2000
SAMPLE_BYTES = 8192
DICTIONARY_BYTES = 1 << 16
BYTES_PER_FILE = 1 << 25
_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
_EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Upper half of the record ids of pages with and without an id; the lower half is the page id.
_WITH_ID, _WITHOUT_ID = 0x7061676500004000, 0x7061676500004001


def _record_id(page_id: int | None) -> str:
    high = _WITHOUT_ID if page_id is None else _WITH_ID
    return f"<urn:uuid:{UUID(int=high << 64 | (page_id or 0) % (1 << 64))}>"


def _page_id(record_id: str) -> int | None:
    high, low = divmod(UUID(record_id.strip("<>")).int, 1 << 64)
    return None if high == _WITHOUT_ID else low - (low >> 63 << 64)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, digest: str, payload_bytes: int, date: str,
                payload: bytes | None = None, response_id: int | None = None) -> bytes:
    """A page's WARC record: a response with its ``payload``, or without one a revisit of ``response_id``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    kind = "revisit" if payload is None else "response"
    fields = {"WARC-Type": kind, "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\0-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if payload is None:
        fields |= {"WARC-Profile": _IDENTICAL, "WARC-Refers-To": _record_id(response_id)}
    block = http + (payload or b"")
    fields |= {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def response_record(page_id: int | None, url: str | None, html: str, date: str) -> bytes:
    payload = html.encode()
    return warc_record(page_id, url, payload_digest(payload), len(payload), date, payload)


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary, or plain content of some records where they are too few or too alike to train one."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b"".join(records)[-DICTIONARY_BYTES:] or response_record(0, "http://", "", "")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   revisit_from: int = 0, date: datetime | None = None) -> None:
    """Archive all pages in a new folder.

    Null html counts as empty. Contents of fewer than ``revisit_from`` bytes
    are never revisits. A row that repeats the id and content of a response is
    a response too, and so is a page without an id if no equal page has one.
    """
    named = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    written_at = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = F.pmod(F.xxhash64("page_id"), F.lit(named.count() // SAMPLE_RECORDS + 1)) == 0
    some = named.filter(share).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES)).limit(SAMPLE_RECORDS)
    dictionary = train_dictionary([response_record(*row, written_at) for row in some.collect()])

    def compressor() -> zstd.ZstdCompressor:
        return zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary), write_checksum=True)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every page as a response, compressed before anything is moved."""
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("frame", pa.binary())])
        shrink = compressor().compress

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, link, text in zip(*(column.to_pylist() for column in batch.columns)):
                    payload = text.encode()
                    digest = payload_digest(payload)
                    yield name, link, digest, len(payload), shrink(warc_record(name, link, digest, len(payload), written_at, payload))

        yield from arrow_batches(rows(), schema)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = compressor().compress

        def frames() -> Iterator[tuple[bytes]]:
            yield (_DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary,)
            for batch in batches:
                for name, link, digest, size, frame, response in zip(*(column.to_pylist() for column in batch.columns)):
                    yield (frame or shrink(warc_record(name, link, digest, size, written_at, response_id=response)),)

        yield from arrow_batches(frames(), pa.schema([("frame", pa.binary())]))

    pages = stored(named.mapInArrow(compress, "page_id long, url string, digest string, payload_bytes long, frame binary"), "compressed-pages")
    owners = stored(pages.groupBy("digest").agg(F.max("page_id").alias("owner")), "archived-contents")
    revisit = (F.col("payload_bytes") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    records = pages.join(owners, "digest").select(
        "page_id", "url", "digest", "payload_bytes", F.when(~revisit, F.col("frame")).alias("frame"), F.col("owner").alias("response_id"))
    size = pages.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    frames = records.repartition(size // BYTES_PER_FILE + 1).mapInArrow(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).text(path)


def read_frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive file, decompressed one after the other."""
    if content[:4] != _DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    size = int.from_bytes(content[4:8], "little")
    decompressor = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content[8 : 8 + size]))
    at = 8 + size
    while at < len(content):
        if content[at + 1 : at + 4] == _DICTIONARY_FRAME[1:] and content[at] >> 4 == 5:
            at += 8 + int.from_bytes(content[at + 4 : at + 8], "little")
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[at : at + (1 << 14)]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[int | None, str | None, str, int | None, str, int, bytes | None]:
    """page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (null for revisits)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    length = int(re.search(rb"(?m)^Content-Length: (\d+)", http)[1])
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers_to = _page_id(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, refers_to, digest, length,
            payload if kind == "response" else None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a folder of archives; the content of responses is checked against its digest."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (parse_record(r) for batch in batches for file in batch.column(0) for r in read_frames(file.as_py()))
        yield from arrow_batches(records, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_digest string, payload_bytes long, payload binary")

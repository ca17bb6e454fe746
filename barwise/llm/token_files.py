"""Token-id files: Huffman-coded ids in blocks that can be decoded independently.

``write_token_files`` writes documents in ascending id order. Every file
begins with a header that holds the file's number and the code length of each
token id; the canonical code follows from the lengths, which come from the
counts over all documents. Blocks follow, each with whole documents:

    magic, body length | documents, ids, flags | document ids, ids per document | bits per stretch | bit stream

The bits per stretch are checkpoints: every stretch of 128 ids can be decoded
from its own bit offset. One byte, a line feed, closes the header and each
block. Spark's own text writer stores the files, so a repeated task or a lost
executor leaves no partial file behind, on any storage that Spark can write.

Documents without an id come first; rows that share an id stay separate.
Null ids columns count as empty. Other columns of the input are not written.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.huffman import Codebook, code_lengths
from barwise.llm.runtime import stored

LONGEST_CODE = 20
IDS_PER_BLOCK = 1 << 20
IDS_PER_FILE = 1 << 24
_HEADER = struct.Struct("<4sQQI")  # magic, file number, number of symbols, length of the packed code lengths
_BLOCK = struct.Struct("<4sQQQQ")  # magic, documents, ids, stretches, length of the bit stream


def _narrow(packed: bytes | None) -> bytes:
    """Packed ids in two bytes each if they fit, after a byte that says how many; halves what is moved and stored."""
    ids = np.frombuffer(packed or b"", "<u4")
    return b"\4" + ids.tobytes() if ids.max(initial=0) >> 16 else b"\2" + ids.astype("<u2").tobytes()


def _wide(narrow: bytes) -> np.ndarray:
    return np.frombuffer(narrow, f"<u{narrow[0]}", offset=1)


def _narrow_ids(ids: str) -> Column:
    @F.arrow_udf("binary")
    def narrow(column: pa.Array) -> pa.Array:
        return pa.array([_narrow(p) for p in column.to_pylist()], pa.binary())

    return narrow(ids)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for narrow in batch.column(0).to_pylist():
            more = np.bincount(_wide(narrow), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _token_counts(rows: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents, by id; as long as the vocabulary."""
    partial = rows.select("ids").mapInArrow(_count_ids, "id long, n long")
    rows = partial.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def _header(number: int, lengths: np.ndarray) -> bytes:
    code = zlib.compress(lengths.tobytes())
    return _HEADER.pack(b"TIDS", number, len(lengths), len(code)) + code


def _block(book: Codebook, doc_ids: list[int | None], packed: list[np.ndarray]) -> bytes:
    ids = np.concatenate(packed)
    bits, stretches = book.pack(ids)
    parts = [
        np.array([d is not None for d in doc_ids], np.uint8),
        np.array([d or 0 for d in doc_ids], "<i8"),
        np.array([len(p) for p in packed], "<u8"),
        stretches.astype("<u2"),
    ]
    head = _BLOCK.pack(b"BLCK", len(doc_ids), len(ids), len(stretches), len(bits))
    return head + b"".join(p.tobytes() for p in parts) + bits


def write_token_files(
    documents: DataFrame, path: str, doc_id: str = "doc_id", ids: str = "ids", ids_per_file: int = IDS_PER_FILE
) -> None:
    """Write the packed uint32 ``ids`` of all documents to a new folder of token files."""
    rows = stored(documents.select(F.col(doc_id).cast("long").alias("doc_id"), _narrow_ids(ids).alias("ids")), "token-ids")
    counts = _token_counts(rows)
    lengths = code_lengths(counts, LONGEST_CODE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        head = _header(TaskContext.get().partitionId(), lengths)
        yield pa.RecordBatch.from_arrays([pa.array([head], pa.binary())], ["block"])
        names: list[int | None] = []
        packed: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for name, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names.append(name)
                packed.append(_wide(p))
                size += len(packed[-1])
                if size >= IDS_PER_BLOCK:
                    yield pa.RecordBatch.from_arrays([pa.array([_block(book, names, packed)], pa.binary())], ["block"])
                    names, packed, size = [], [], 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array([_block(book, names, packed)], pa.binary())], ["block"])

    files = max(1, -(-int(counts.sum()) // ids_per_file))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    blocks = rows.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(encode, "block binary")
    blocks.select(F.col("block").cast("string")).write.option("lineSep", "\n").text(path)


def decode_file(content: bytes) -> Iterator[tuple[int, list[int | None], np.ndarray, np.ndarray]]:
    """(file number, document ids, ids per document, all ids) of each block of a file."""
    magic, number, symbols, size = _HEADER.unpack_from(content)
    if magic != b"TIDS":
        raise ValueError("not a token file")
    at = _HEADER.size
    book = Codebook(np.frombuffer(zlib.decompress(content[at : at + size]), np.uint8, symbols))
    at += size + 1
    while at < len(content):
        magic, docs, total, stretches, size = _BLOCK.unpack_from(content, at)
        if magic != b"BLCK":
            raise ValueError(f"no block at byte {at}")
        at += _BLOCK.size
        fields = []
        for kind, n in ((np.uint8, docs), ("<i8", docs), ("<u8", docs), ("<u2", stretches)):
            fields.append(np.frombuffer(content, kind, n, at))
            at += fields[-1].nbytes
        known, names, sizes, bits = fields
        ids = book.unpack(content[at : at + size], bits, total)
        at += size + 1
        yield number, [int(n) if k else None for k, n in zip(known, names)], sizes.astype(np.int64), ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: file number, ids before it in its file, doc_id and packed uint32 ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                before = 0
                for number, names, sizes, ids in decode_file(content.as_py()):
                    ends = np.cumsum(sizes)
                    packed = ids.astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(names), number, np.int64)),
                            pa.array(before + ends - sizes),
                            pa.array(names, pa.int64()),
                            pa.array([packed[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                        ],
                        ["file", "start_in_file", "doc_id", "ids"],
                    )
                    before += len(ids)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(decode, "file long, start_in_file long, doc_id long, ids binary")

"""Pack token ids into sequences without padding: first-fit decreasing, then cuts where room remains.

Each task deals its documents at random into groups, so that every group has
long and short ones, and packs each group by itself. Documents go by decreasing
length into the first sequence with enough room. A tournament tree over the
sequences finds it: a node knows the most room below it. What longer documents
have beyond full sequences is packed, too.

The emptiest sequences then give way. Their documents fill the room in the
others and are cut where it ends. A group is left with one sequence that isn't
full. Trainers pad sequences to the full length, except where the length is a
power of two, so this last one falls into parts of such lengths.

Groups never reach over tasks. A lost task is repeated alone, and token ids don't
have to move between machines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.runtime import arrow_batches

DOCUMENTS_PER_GROUP = 4096
# A task holds at most about this many ids, and one document, before it packs them.
BYTES_AT_ONCE = 1 << 26


class Rooms:
    """Tournament tree over ``n`` sequences (at most): each node holds the most room among those below it."""

    def __init__(self, n: int, capacity: int):
        self.leaves = 1 << (n - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence that has it, and return that sequence."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        most[node] -= length
        sequence = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return sequence


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length). What exceeds full sequences is taken from a document's beginning."""
    rest = lengths % capacity
    sequences = [[(i, start, capacity)] for i in np.flatnonzero(lengths >= capacity).tolist() for start in range(int(rest[i]), int(lengths[i]), capacity)]
    short = np.flatnonzero((rest > 0) | (lengths == 0))
    rooms, packed = Rooms(max(len(short), 1), capacity), [[] for _ in short]
    for i in short[np.argsort(-rest[short], kind="stable")].tolist():
        packed[rooms.place(int(rest[i]))].append((i, 0, int(rest[i])))
    return sequences + [s for s in packed if s]


def without_padding(sequences: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """The same pieces in sequences that are full or as long as a power of two; few pieces are cut."""
    filled = [(sum(length for *_, length in s), s) for s in sequences]
    done = [s for size, s in filled if size == capacity]
    partly = deque(sorted((f for f in filled if f[0] < capacity), key=lambda f: -f[0]))
    loose: list[tuple[int, int, int]] = []
    while partly or loose:
        size, sequence = partly.popleft() if partly else (0, [])
        while size < capacity and (loose or partly):
            if not loose:
                loose = partly.pop()[1]
            document, start, length = loose.pop()
            taken = min(length, capacity - size)
            if taken < length:
                loose.append((document, start + taken, length - taken))
            sequence = [*sequence, (document, start, taken)]
            size += taken
        done.extend([sequence] if size == capacity else _powers_of_two(sequence, size))
    return done


def _powers_of_two(sequence: list[tuple[int, int, int]], size: int) -> Iterator[list[tuple[int, int, int]]]:
    """One sequence as several, whose lengths are the powers of two that make up its own."""
    if size == 0:
        yield sequence
    waiting = sequence[::-1]
    for bit in reversed(range(size.bit_length())):
        part, room = [], size & 1 << bit
        while room:
            document, start, length = waiting.pop()
            taken = min(length, room)
            if taken < length:
                waiting.append((document, start + taken, length - taken))
            part.append((document, start, taken))
            room -= taken
        # Pieces without any length stay with what comes before them.
        while part and waiting and waiting[-1][2] == 0:
            part.append(waiting.pop())
        if part:
            yield part


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    rng, sequence_id = np.random.default_rng(task), task << 40

    def pack(documents: list[tuple]) -> Iterator[tuple]:
        nonlocal sequence_id
        for group in np.array_split(rng.permutation(len(documents)), -(-len(documents) // DOCUMENTS_PER_GROUP)):
            lengths = np.array([len(documents[i][1]) // 4 for i in group])
            for sequence in without_padding(first_fit_decreasing(lengths, capacity), capacity):
                offset = 0
                for i, start, length in sequence:
                    doc_id, ids = documents[group[i]]
                    yield doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence_id, offset
                    offset += length
                sequence_id += 1

    def rows() -> Iterator[tuple]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(row)
                size += len(row[1])
                if size >= BYTES_AT_ONCE:
                    yield from pack(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from pack(waiting)

    yield from arrow_batches(rows(), schema)


def pack_documents(documents: DataFrame, capacity: int, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Packed uint32 ``ids`` of all documents in sequences of at most ``capacity`` ids, a power of two.

    Returns each piece: ``doc_id``, ``start`` and ``length`` in its document,
    its ``ids``, ``doc_tokens`` (length of the document), ``sequence_id`` and
    ``offset`` there. Sequences are full or as long as a smaller power of two.
    A document without ids (or with null) is one piece without length. Repeated
    rows are packed each; ``doc_id`` may be null. An empty table gives no rows.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))
    columns = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
    schema = pa.schema(list(columns.items()))
    types = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(lambda batches: _packed(batches, capacity, schema), types)

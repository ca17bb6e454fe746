"""Exact nearest neighbours of a query set by a block matrix join.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block once. There, vectors are rounded to 8-bit integers and
all their products taken at once. What rounding removed from each vector
bounds the error of each product, so a candidate whose upper bound lies below
the k-th best lower bound can't be among the k nearest of its block. The few
that remain are computed again from the original vectors and kept in a heap.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.runtime import stored
from barwise.llm.vectors import directions, lengths, matrix, usable

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 4096


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, their scales, and the length of what rounding removed from each."""
    units = directions(vectors)
    scale = np.abs(units).max(axis=1) / 127
    numbers = np.rint(units / scale[:, None]).astype(np.int8)
    return numbers, scale, np.linalg.norm(units - numbers * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, candidate, cosine) of the ``k`` nearest candidates of each query; ties go to the smaller id."""
    (q, q_scale, q_lost), (c, c_scale, c_lost) = quantised(queries), quantised(vectors)
    # Sums of products of 8-bit numbers are exact in single precision up to 1,040 dimensions.
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    near = (q.astype(exact) @ c.T.astype(exact)).astype(np.float64) * q_scale[:, None] * c_scale
    error = q_lost[:, None] + (1 + q_lost[:, None]) * c_lost + 1e-12
    itself = query_ids[:, None] == ids
    near[itself] = -np.inf
    if len(ids) > k:
        least = np.partition(near - error, len(ids) - k, axis=1)[:, len(ids) - k]
        able = near + error >= least[:, None]
    else:
        able = np.ones_like(itself)
    row, column = np.nonzero(able & ~itself)
    found, heaps = [], {}
    for at in range(0, len(row), 1 << 16):
        i, j = row[at : at + (1 << 16)], column[at : at + (1 << 16)]
        for query, name, score in zip(i.tolist(), ids[j].tolist(), cosines(queries[i], vectors[j]).tolist()):
            heap = heaps.setdefault(query, [])
            if len(heap) < k:
                heapq.heappush(heap, (score, -name))
            else:
                heapq.heappushpop(heap, (score, -name))
    for query, heap in heaps.items():
        found += [(int(query_ids[query]), -name, score) for score, name in heap]
    return found


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest candidates by cosine.

    A query's own id is no candidate, nor are vectors of another length. Rows without an id or without a direction
    take no part; a query id that comes more than once is asked once.
    """

    def able(df: DataFrame) -> DataFrame:
        named = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
        return stored(usable(named.filter("vec_id is not null"), "vector"), "nearest")

    asked, offered = able(queries.dropDuplicates([vec_id])), able(candidates)
    query_blocks = -(-asked.count() // QUERIES_PER_BLOCK) or 1
    blocks = -(-offered.count() // CANDIDATES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        # Both sides' keys need one type: an int and a long of equal value go to different partitions.
        number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n)).cast("int").alias(own)
        return df.select(number, "vec_id", "vector").withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
        ids = [t.column("vec_id").to_numpy() for t in (asked, offered)]
        vectors = [t.column("vector").combine_chunks() for t in (asked, offered)]
        sizes = [lengths(v) for v in vectors]
        found = []
        for length in np.intersect1d(*sizes):
            (query_ids, q), (others, c) = ((i[s == length], matrix(v.filter(pa.array(s == length)))) for i, v, s in zip(ids, vectors, sizes))
            found += nearest_in_block(query_ids, q, others, c, k)
        columns = zip(*found) if found else ([], [], [])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    left = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    right = dealt(offered, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    found = left.cogroup(right).applyInArrow(tile, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Embedding columns: which rows can be compared, and how tasks read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` (then an array of doubles) has a direction.

    Vectors that are null, empty, all zero or hold null or non-finite
    components are left out. Those that stay may differ in length; only vectors
    of one length can be compared.
    """
    doubles = df.withColumn(vector, F.col(vector).cast("array<double>"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return doubles.filter(~bad & F.exists(vector, lambda x: x != 0))


def lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False)


def matrix(column: pa.Array) -> np.ndarray:
    """One row per vector; all have the same length."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) if len(vectors) else vectors


def by_group(apply: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over rows sorted by their first column: ``apply`` gets each group whole, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if waiting and part.num_rows and waiting[0].column(0)[0] != part.column(0)[0]:
                    yield apply(pa.concat_batches(waiting))
                    waiting = []
                if part.num_rows:
                    waiting.append(part)
        if waiting:
            yield apply(pa.concat_batches(waiting))

    return run

"""What the operators of this package share: input columns, scratch tables, Python workers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwise.session import checkpoint_root

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def ready(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package from the folder the driver imported it from."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_ROOT, *filter(None, paths)])
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, the session has another value of a setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a query's shuffle files go as soon as it ends, instead of when the driver next collects garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def few_large_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, rows of several MB go to Python a few at a time, which keeps workers small."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the cluster's shared checkpoint folder, removed with all in it at the end."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder, or to ``folder``, and read back.

    Cuts the lineage: a lost executor repeats only what comes after, several
    readers share one computation, and its shuffle files take no room any more.
    """
    path = f"{folder}/{name}" if folder else scratch_path(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = 5000, most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length and, counting binary and text values, bounded size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(waiting) >= most_rows or size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)

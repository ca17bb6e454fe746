"""Global ranking without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order: Sequence[str], output: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``output`` = 1 + the number of rows strictly before the row in ``order`` (SQL RANK).

    Rows are range-partitioned on the order columns, so equal keys land in
    one partition. Each partition ranks its own rows; the offset of a
    partition is the number of rows in all earlier partitions, computed from
    one count per partition (a table of at most ``partitions`` rows).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = list(order)
    parted = df.repartitionByRange(n, *cols).withColumn("__part", F.spark_partition_id())
    local = parted.withColumn("__local", F.rank().over(Window.partitionBy("__part").orderBy(*cols)))
    sizes = parted.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    ranked = local.join(F.broadcast(offsets), "__part")
    return ranked.withColumn(output, (F.col("__offset") + F.col("__local")).cast("int")).drop("__part", "__local", "__offset")

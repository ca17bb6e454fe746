"""The table of current bars, into which new deliveries are merged month by month.

The feed is a folder to which files of deliveries are added, or a single file that
grows. A run reads only files that no earlier run has merged, and rewrites only the
months whose bars they change. Each bar keeps the ids of its deliveries, so a
delivery that comes again changes nothing, in whatever file it comes.

The new months are first written aside. If a run ends while it replaces months, the
next one finds them there, puts them in place and then merges the run's files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.bars import merged_with_ids, partitions_for, upsert_bars
from barwise.schemas import BAR_FEED, CURRENT_BAR_COLUMNS
from barwise.sources.tables import read_table_or_none

# A month gets one more file for so many partitions. Ten years of bars have 120 months.
PARTITIONS_PER_FILE = 100

BARS = (
    "ticker string, date date, open double, high double, low double, close double, volume long, "
    "fetched_at timestamp, row_id long, row_ids array<long>, month string"
)


def month_of(day: str = "date") -> Column:
    return F.date_format(day, "yyyy-MM")


def feed_files(spark: SparkSession, feed_path: str) -> DataFrame:
    """Path, time and length of the feed's files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(feed_path)
    return files.select("path", "modificationTime", "length")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _replace_months(bars: DataFrame, table: str, partitions: int | None = None) -> None:
    """Write the bars' months in the place of the table's own; its other months stay untouched.

    A month of merged bars is one file, or several with some tickers each where
    the bars need many ``partitions`` (default: by their number). The number of
    tasks is given, as adaptive execution would have few tasks write all months
    one after another.
    """
    partitions = partitions or partitions_for(bars)
    tasks = max(partitions, int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    part_of_month = F.pmod(F.xxhash64("ticker"), F.lit(-(-partitions // PARTITIONS_PER_FILE)))
    by_month = bars.repartition(tasks, "month", part_of_month).sortWithinPartitions("month", "ticker", "date")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{table}/bars")


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, table: str, run: str) -> None:
    """Merge deliveries into the table; months that they don't change are not written."""
    partitions = partitions_for(deliveries)
    newer = merged_with_ids(deliveries, partitions).withColumn("month", month_of())
    bars = read_table_or_none(spark, f"{table}/bars", BARS)
    if bars is None:
        _replace_months(newer, table, partitions)
        return
    newer = _written(newer, f"{table}/arrived")
    # At most one value for each month of the calendar, here and below.
    reached = [row.month for row in newer.select("month").distinct().collect()]
    known = bars.filter(F.col("month").isin(reached)).select("ticker", "date", F.col("row_ids").alias("known"))
    unknown = F.size(F.array_except("row_ids", F.coalesce("known", F.array().cast("array<long>")))) > 0
    changed = newer.join(known, ["ticker", "date"], "left").filter(unknown).select("month").distinct()
    in_changed = F.col("month").isin([row.month for row in changed.collect()])
    merged = upsert_bars(bars.filter(in_changed).drop("month"), newer.filter(in_changed).drop("month"))
    pending = _written(merged.withColumns({"month": month_of(), "run": F.lit(run)}), f"{table}/pending")
    _replace_months(pending.drop("run"), table)


def merge_new_files(spark: SparkSession, feed_path: str, table: str) -> None:
    """Merge those files of the feed into the table that are new or have changed since they were merged."""
    merged, pending = (read_table_or_none(spark, f"{table}/{name}") for name in ("merged_files", "pending"))
    if pending is not None and (merged is None or not pending.join(merged, "run", "left_anti").isEmpty()):
        _replace_months(pending.drop("run"), table)

    # Listed before they are read: a file that comes in between is merged twice rather than never.
    files = feed_files(spark, feed_path).withColumn("run", F.lit(uuid.uuid4().hex))
    if merged is not None:
        files = files.join(merged, ["path", "modificationTime", "length"], "left_anti")
    files = _written(files, f"{table}/found_files")
    run = files.agg(F.max("run")).first()[0]
    if run is None:
        return
    # A first run reads all there is, later ones what has come since.
    paths = [feed_path] if merged is None else [row.path for row in files.select("path").collect()]
    merge_deliveries(spark, spark.read.schema(BAR_FEED).parquet(*paths), table, run)
    files.write.mode("append").parquet(f"{table}/merged_files")


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """Current bars with the number of their distinct deliveries."""
    bars = spark.read.schema(BARS).parquet(f"{table}/bars")
    return bars.withColumn("deliveries", F.size("row_ids").cast("long")).select(*CURRENT_BAR_COLUMNS)

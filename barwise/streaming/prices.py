"""Turn price-service payloads and CSV exports into bars as they arrive.

Both tables are read by one stream under one checkpoint, so a payload or file is
parsed once, in whatever order the two sources deliver. A micro-batch is parsed
into a staging folder, from which bars and rejected input go to their tables. A
bar is replaced only by a newer one: each carries the time and number of the
payload or file that it came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.schemas import PRICE_FILES, PRICE_PAYLOADS
from barwise.sources import payloads, price_csv
from barwise.streaming.feed import current_rows, file_stream, staged, write_batch

PRICE_BAR_KEY = ["source", "ticker", "date"]
REJECT_KEY = ["payload_id", "file_id", "line_number"]
VALUES = ["open", "high", "low", "close", "volume", "payload_id", "fetched_at", "file_id"]


def arrivals(spark: SparkSession, payloads_path: str, files_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payloads and CSV exports in one stream; a row has the columns of its own table, the others are null."""
    landed = file_stream(spark, payloads_path, PRICE_PAYLOADS, max_files_per_trigger)
    return landed.unionByName(file_stream(spark, files_path, PRICE_FILES, max_files_per_trigger), allowMissingColumns=True)


def _newest(bars: DataFrame) -> DataFrame:
    """The bar of each source, ticker and day that came last."""
    return bars.groupBy(*PRICE_BAR_KEY).agg(F.max_by(F.struct(*VALUES, "came"), "came").alias("b")).select(*PRICE_BAR_KEY, "b.*")


def price_sink(bars_table: str, quarantine_table: str, staging: str):
    """foreachBatch sink: parse the batch once, add its bars where they are newer and set rejected input aside."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = staged(batch, batch_id, f"{staging}/landed")
        of_service = landed.filter("payload_id is not null").select(PRICE_PAYLOADS.names)
        judged = staged(payloads.with_rejection_reason(of_service).drop("payload"), batch_id, f"{staging}/payloads")
        of_exports = landed.filter("file_id is not null").select(PRICE_FILES.names)
        lines = staged(price_csv.parsed_lines(of_exports), batch_id, f"{staging}/lines")

        records = payloads.records_of(judged).withColumns({"source": F.lit("json"), "came": F.struct(
            F.col("fetched_at").alias("at"), F.col("payload_id").alias("id"), F.col("position").cast("long").alias("place"))})
        good = lines.filter("date is not null").withColumns({"source": F.lit("csv"), "came": F.struct(
            F.col("modified_at").alias("at"), F.col("file_id").alias("id"), F.col("line_number").alias("place"))})
        columns = [*PRICE_BAR_KEY, *VALUES, "came"]
        bars = _newest(records.unionByName(good, allowMissingColumns=True).select(columns))
        if batch_id:
            earlier = current_rows(spark, bars_table, PRICE_BAR_KEY, batch_id - 1, bars.select("ticker").distinct())
            bars = _newest(bars.unionByName(earlier.join(bars, PRICE_BAR_KEY, "left_semi").select(columns)))
        write_batch(bars, batch_id, bars_table, PRICE_BAR_KEY)

        rejects = payloads.rejects_of(judged).unionByName(price_csv.rejected_lines(lines), allowMissingColumns=True)
        write_batch(rejects, batch_id, quarantine_table, REJECT_KEY)

    return sink


def read_price_bars(spark: SparkSession, bars_table: str) -> DataFrame:
    bars = current_rows(spark, bars_table, PRICE_BAR_KEY)
    return bars.select("source", "ticker", "date", "open", "high", "low", "close", "volume", "payload_id", "fetched_at", "file_id")


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Rejected payloads (``payload_id``) and lines of exports (``file_id``, ``line_number``) with their reasons."""
    return current_rows(spark, quarantine_table, REJECT_KEY)

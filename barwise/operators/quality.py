"""Validation of the delivery feed per ticker: replays, revisions, missing values and bad ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.bars import delivery_order


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """One row per ticker of the feed.

    Two map-side combined aggregations: first per (ticker, date), which
    also picks the current bar, then per ticker.
    """
    order = delivery_order()
    per_day = (
        feed.withColumn("__order", order)
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row_id").alias("ids"),
            *[F.max_by(c, "__order").alias(c) for c in ("high", "low", "close", "volume")],
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    h, lo, c = F.col("high"), F.col("low"), F.col("close")
    priced = h.isNotNull() & lo.isNotNull() & c.isNotNull() & ~F.isnan(h) & ~F.isnan(lo) & ~F.isnan(c)
    bad_range = priced & ((h < lo) | (c < lo) | (c > h))
    return per_day.groupBy("ticker").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("ids")).cast("long").alias("replays"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("ids") > 1).alias("revised_bars"),
        F.count_if(c.isNull() | F.isnan(c)).alias("null_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        F.count_if(bad_range).alias("bad_range"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

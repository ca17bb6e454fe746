"""What price sources lack and where they disagree."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Half the smallest price step.
CLOSE_TOLERANCE = 0.005


def fetch_plan(bars: DataFrame, symbols: DataFrame, trading_days: Sequence[dt.date]) -> DataFrame:
    """Per symbol the longest runs of ``trading_days`` without a bar that has a close.

    ``trading_days`` are the days of one lookback window.
    """
    days = F.lit(sorted(trading_days)).cast("array<date>")
    held = bars.filter(F.col("close").isNotNull()).groupBy("ticker").agg(F.collect_set("date").alias("held"))
    lacking = symbols.join(held, "ticker", "left").select(
        "ticker", F.explode(F.array_except(days, F.coalesce("held", F.array().cast("array<date>")))).alias("day")
    )
    # Days in a row keep the same distance between their place in the calendar and their place among the lacking ones.
    place = F.row_number().over(Window.partitionBy("ticker").orderBy("day"))
    runs = lacking.withColumn("run", F.array_position(days, F.col("day")) - place).groupBy("ticker", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("missing_days")
    )
    return runs.select(F.col("ticker").alias("symbol"), "start_date", "end_date", "missing_days")


def source_conflicts(**sources: DataFrame) -> DataFrame:
    """Tickers and days on which any two sources of bars differ in close or volume, with each source's values.

    Each source has one row per ticker and date. Nulls and missing bars conflict with nothing.
    """
    closes, volumes = [f"{name}_close" for name in sources], [f"{name}_volume" for name in sources]
    rows = None
    for name, bars in sources.items():
        own = bars.select("ticker", "date", F.col("close").alias(f"{name}_close"), F.col("volume").alias(f"{name}_volume"))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    days = rows.groupBy("ticker", "date").agg(*[F.max(c).alias(c) for c in closes + volumes])
    apart = F.greatest(*closes) - F.least(*closes) > CLOSE_TOLERANCE
    return days.filter(apart | (F.greatest(*volumes) != F.least(*volumes)))

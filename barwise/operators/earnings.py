"""Earnings calendar: current announcement events and alert suppression on announcement days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import time_then_id_key


def current_events(calendar: DataFrame) -> DataFrame:
    """Per (ticker, fiscal_period) the latest revision (latest ``updated_at``, then larger ``event_id``)."""
    keyed = calendar.withColumn("__order", time_then_id_key("updated_at", "event_id"))
    cols = ["event_id", "announce_date", "timing", "updated_at"]
    latest = keyed.groupBy("ticker", "fiscal_period").agg(*[F.max_by(c, "__order").alias(c) for c in cols])
    return latest.select("ticker", "fiscal_period", *cols)


def normalized_ticker(c):
    return F.upper(F.trim(c))


def suppress_announcement_days(alerts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Alerts without those whose ticker announces results on the alert's date.

    Tickers match after trimming and upper-casing both sides. The alert
    list keeps its order.
    """
    events = current_events(calendar).select(
        normalized_ticker(F.col("ticker")).alias("__event_key"), F.col("announce_date").alias("__day")
    ).distinct()
    keyed = alerts.withColumn("__key", normalized_ticker(F.col("ticker")))
    cond = (F.col("__key") == F.col("__event_key")) & (F.col("date") == F.col("__day"))
    kept = keyed.join(events, cond, "left_anti")
    return kept.drop("__key")

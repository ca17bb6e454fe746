"""Screens over the signal history: mean volume, alert filter, latest bar and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_list
from barwise.functions.ranking import with_global_rank
from barwise.schemas import ALERT_COLUMNS

# Default screen thresholds: oversold RSI, minimum price and minimum mean daily volume.
RSI_BELOW = 35.0
CLOSE_ABOVE = 10.0
MEAN_VOLUME_ABOVE = 500_000

ALERT_ORDER = ["rsi", "macd", "ticker"]


def mean_volume(bars: DataFrame) -> DataFrame:
    """Per ticker the mean of its non-null volumes, truncated toward zero.

    Tickers whose volumes are all null give no row.
    """
    return (
        bars.groupBy("ticker")
        .agg(F.avg("volume").cast("long").alias("daily_mean_volume"))
        .filter(F.col("daily_mean_volume").isNotNull())
    )


def attach_mean_volume(bars: DataFrame) -> DataFrame:
    """Every bar with its ticker's truncated mean volume; tickers without one are dropped.

    Computed as a window over the ticker instead of a join back to the
    grouped means: same rows, no second shuffle.
    """
    dmv = F.avg("volume").over(Window.partitionBy("ticker")).cast("long")
    return bars.withColumn("daily_mean_volume", dmv).filter(F.col("daily_mean_volume").isNotNull())


def screen_condition(
    rsi_below: float = RSI_BELOW,
    close_above: float = CLOSE_ABOVE,
    mean_volume_above: int = MEAN_VOLUME_ABOVE,
):
    """Oversold, priced above the floor, liquid and carrying a signal; nulls fail."""
    return (
        (F.col("rsi") < rsi_below)
        & (F.col("close") > close_above)
        & (F.col("daily_mean_volume") > mean_volume_above)
        & (F.col("action_signal") != "No signal")
    )


def alert_screen(history: DataFrame, **thresholds) -> DataFrame:
    """Every bar of a signal history that passes the screen, on any date."""
    return history.filter(F.coalesce(screen_condition(**thresholds), F.lit(False))).select(
        "ticker", "date", "close", "rsi", "macd_diff_signal", "daily_mean_volume", "action_signal"
    )


def latest_bar(history: DataFrame, key: str | Sequence[str] = "ticker") -> DataFrame:
    """Each ticker's row with its greatest date, even when older than other tickers' latest."""
    last = F.max("date").over(Window.partitionBy(*as_list(key)))
    return history.withColumn("__last", last).filter(F.col("date") == F.col("__last")).drop("__last")


def to_alert_rows(screened: DataFrame) -> DataFrame:
    """Report columns: ``macd`` is the histogram, ``action`` the signal."""
    return screened.select(
        "ticker", "company_name", "industry", "date", "close", "rsi",
        F.col("macd_diff_signal").alias("macd"), "daily_mean_volume", F.col("action_signal").alias("action"),
    ).select(*ALERT_COLUMNS)


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """``alert_rank`` across all tickers, most oversold first; equal rows share a rank."""
    ranked = with_global_rank(alerts, ALERT_ORDER, output="alert_rank")
    return ranked.select("alert_rank", *ALERT_COLUMNS).orderBy("alert_rank", *ALERT_ORDER)

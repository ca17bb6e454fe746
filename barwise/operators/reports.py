"""Report data: long-format chart series, per-ticker report rows, delivery days and the digest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import day_text
from barwise.schemas import ALERT_COLUMNS

TICK_EVERY = 20

# Chart layout: (panel, series) pairs, one chart row each per history row.
CHART_SERIES = [
    ("price_rsi", "close"),
    ("price_rsi", "rsi"),
    ("price_macd", "close"),
    ("price_macd", "macd"),
    ("price_macd", "signal_line"),
]


def chart_series(history: DataFrame, key: str = "ticker") -> DataFrame:
    """Five chart rows per history row; ``tick`` marks the 1st, 21st, 41st, ... bar of each ticker."""
    nth = F.row_number().over(Window.partitionBy(key).orderBy("date"))
    ticked = history.withColumn("tick", (nth - 1) % TICK_EVERY == 0)
    points = F.array(
        *[
            F.struct(F.lit(panel).alias("panel"), F.lit(series).alias("series"), F.col(series).cast("double").alias("value"))
            for panel, series in CHART_SERIES
        ]
    )
    return ticked.select(key, "date", "tick", F.explode(points).alias("p")).select(
        key, "date", "p.panel", "p.series", "p.value", "tick"
    )


def report_name(ticker, run_date: dt.date):
    return F.concat_ws("_", ticker, F.lit(run_date.isoformat()))


def ticker_report_rows(charts: DataFrame, run_date: dt.date) -> DataFrame:
    """Chart rows tagged with the run date and the report name ``<ticker>_<yyyy-MM-dd>``."""
    return charts.select(
        F.lit(run_date).alias("run_date"),
        "ticker",
        "date",
        "panel",
        "series",
        "value",
        "tick",
        report_name(F.col("ticker"), run_date).alias("report_name"),
    )


def delivery_days(calendar: DataFrame, skip_days: Iterable[int] = ()) -> DataFrame:
    """One row per run date of ``calendar.run_date``: weekday (Monday 0) and whether alerts go out."""
    skip = sorted(set(int(d) for d in skip_days))
    weekday = F.weekday("run_date")
    deliver = ~weekday.isin(*skip) if skip else F.lit(True)
    return calendar.select("run_date", weekday.cast("int").alias("weekday"), deliver.alias("deliver"))


def alert_digest(alerts: DataFrame, run_date: dt.date, skip_days: Iterable[int] = ()) -> DataFrame:
    """One record for the run date: title, ordered alerts and report names; none on a skipped weekday.

    A global aggregate always yields one row, so a day without alerts still
    gives a record with 0 and empty lists.
    """
    # Alert order, then company fields so that a ticker listed twice has a fixed order.
    ordered = F.sort_array(
        F.collect_list(F.struct("rsi", "macd", "ticker", "company_name", "industry", F.struct(*ALERT_COLUMNS).alias("a")))
    )
    digest = alerts.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.transform(ordered, lambda e: e["a"]).alias("alerts"),
        F.sort_array(F.collect_set(report_name(F.col("ticker"), run_date))).alias("report_names"),
    )
    day = F.lit(run_date)
    out = digest.select(
        day.alias("run_date"),
        F.concat(F.lit("Momentum alerts for "), day_text(day)).alias("title"),
        "alert_count",
        "alerts",
        "report_names",
    )
    skip = set(int(d) for d in skip_days)
    return out.filter(F.lit(run_date.weekday() not in skip))

"""The daily screen: signal history of the universe, the alert list and its side outputs.

Plan shape: scan of the delivery feed with the lookback pushed into the
Parquet scan -> semi join to the universe symbols -> map-side combined merge
of deliveries -> one shuffle on ticker -> stacked window indicators -> latest bar per ticker -> screen -> broadcast join to listings
-> sort of the few alerts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_list
from barwise.operators.bars import lookback, merge_bar_deliveries
from barwise.operators.indicators import OVERSOLD, action_signal_column, with_mean_volume, with_momentum, with_rsi
from barwise.operators.screen import ALERT_ORDER, CLOSE_ABOVE, RSI_BELOW, latest_bar, screen_condition, to_alert_rows
from barwise.operators.universe import (
    EXCLUDED_INDUSTRY,
    enrich_company,
    quarantine_tickers,
    restrict_to_symbols,
    universe_symbols,
)
from barwise.operators.windows import WINDOW_SCHEMA, window_signals
from barwise.schemas import HISTORY_COLUMNS

LOOKBACK_DAYS = 365


def to_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bars(
    feed: DataFrame, listings: DataFrame, as_of: dt.date, excluded: str | None = EXCLUDED_INDUSTRY,
    days: int = LOOKBACK_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Current universe bars of the lookback window and the universe symbol list.

    Other tickers' deliveries go before the merge, so they are never shuffled.
    """
    symbols = universe_symbols(listings, excluded)
    deliveries = restrict_to_symbols(lookback(feed, as_of, days), symbols)
    return merge_bar_deliveries(deliveries).select("ticker", "date", "close", "volume"), symbols


def indicator_history(bars: DataFrame, key: str | Sequence[str] = "ticker") -> DataFrame:
    """Per-bar momentum columns of the history over the given bars, series by series.

    Series without any volume are left out (their tickers are quarantined).
    ``key`` names the series: the ticker, or ticker and run date in a replay.
    """
    keys = as_list(key)
    # Ordered like the indicator windows so that both share one sort.
    whole = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = bars.withColumn("__volumes", F.count("volume").over(whole)).filter(F.col("__volumes") > 0).drop("__volumes")
    extra = [k for k in keys if k != "ticker"]
    return with_mean_volume(with_momentum(kept, key=keys), key=keys).select(*extra, *HISTORY_COLUMNS)


def signal_history(
    feed: DataFrame,
    listings: DataFrame,
    as_of: dt.date,
    excluded: str | None = EXCLUDED_INDUSTRY,
    days: int = LOOKBACK_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Signal history of the screened universe over a one-year lookback, and the rejected tickers.

    The window is cut before any indicator, so every value depends only on
    the ticker's bars in the window.
    """
    window, symbols = window_bars(feed, listings, as_of, excluded, days)
    return history_from_window(window, symbols)


def history_from_window(window: DataFrame, symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signal history and rejected tickers from the universe bars of one lookback window."""
    return indicator_history(window), quarantine_tickers(window, symbols)


def screened_latest(history: DataFrame, **thresholds) -> DataFrame:
    """Latest bar of each ticker, kept when it passes the screen."""
    return latest_bar(history).filter(F.coalesce(screen_condition(**thresholds), F.lit(False)))


def daily_alerts(history: DataFrame, listings: DataFrame, **thresholds) -> DataFrame:
    """The alert list: screened latest bars with company fields, most oversold first."""
    alerts = to_alert_rows(enrich_company(screened_latest(history, **thresholds), listings))
    return alerts.orderBy(*ALERT_ORDER)


def alerted_history(history: DataFrame, **thresholds) -> DataFrame:
    """Every history row of the tickers whose latest bar passes the screen; each row once."""
    passes = F.coalesce(screen_condition(**thresholds), F.lit(False))
    alerted = F.max_by(passes, "date").over(Window.partitionBy("ticker"))
    return history.withColumn("__alerted", alerted).filter("__alerted").drop("__alerted")


def distinct_tickers(alerts: DataFrame) -> DataFrame:
    return alerts.select("ticker").distinct()


def alerting_windows(
    bars: DataFrame,
    run_dates: DataFrame,
    days: int = LOOKBACK_DAYS,
    changes: DataFrame | None = None,
    new_dates: DataFrame | None = None,
    rsi_below: float = RSI_BELOW,
    close_above: float = CLOSE_ABOVE,
    own_dates: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The latest bar of each lookback window that can end in an alert, with the run date as column ``as_of``.

    An alert needs an oversold RSI and a sufficient close on the latest bar
    of the window. Both are the same in every window that is long enough to
    have an RSI, so they are computed once per bar. Only the run dates for
    which such a bar is the ticker's latest are replayed, or with
    ``own_dates`` only the bar's own date among them. All else depends on
    where the window starts and is computed for each of them, from the
    ticker's series as it is (see ``window_signals``).

    With ``changes`` (ticker, first, last) only the run dates a change can
    affect are kept: first .. last + ``days`` of the changed ticker, plus
    every run date in ``new_dates`` for all tickers.
    """
    spark = bars.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    can_alert = (F.col("rsi") < min(rsi_below, OVERSOLD)) & (F.col("close") > close_above)
    series = with_rsi(bars.select("ticker", "date", "close", "volume").repartition(parts, "ticker"))
    series = series.withColumn("can_alert", F.coalesce(can_alert, F.lit(False)))
    if changes is not None:
        series = series.join(changes.select("ticker", "first", "last"), "ticker", "left")
    # At most one value per day of the calendar, however large the feed.
    replayed, new = (
        [] if dates is None else [row.as_of for row in dates.select("as_of").distinct().collect()] for dates in (run_dates, new_dates)
    )
    return series.groupBy("ticker").applyInArrow(window_signals(spark, replayed, new, days, own_dates), WINDOW_SCHEMA)


def alert_backfill(
    bars: DataFrame,
    listings: DataFrame,
    run_dates: DataFrame,
    excluded: str | None = EXCLUDED_INDUSTRY,
    days: int = LOOKBACK_DAYS,
    changes: DataFrame | None = None,
    new_dates: DataFrame | None = None,
    own_dates: bool = False,
    partitions: int | None = None,
    **thresholds,
) -> DataFrame:
    """The daily alert list of every run date in ``run_dates``, each over its own lookback window.

    ``changes`` and ``new_dates`` restrict the replay to the run dates that a
    batch of changed bars can affect, and ``own_dates`` to those on which the
    alerting bar is new (see ``alerting_windows``). The series are dealt out to
    ``partitions`` tasks (default: Spark's setting).
    """
    universe = restrict_to_symbols(bars, universe_symbols(listings, excluded))
    limits = {name: thresholds[name] for name in ("rsi_below", "close_above") if name in thresholds}
    latest = alerting_windows(universe, run_dates, days, changes, new_dates, own_dates=own_dates, partitions=partitions, **limits)
    latest = latest.withColumn("action_signal", action_signal_column())
    screened = latest.filter(F.coalesce(screen_condition(**thresholds), F.lit(False)))
    alerts = enrich_company(screened, listings)
    return alerts.select(
        "as_of", "ticker", "company_name", "industry", "date", "close", "rsi",
        F.col("macd_diff_signal").alias("macd"), "daily_mean_volume", F.col("action_signal").alias("action"),
    )

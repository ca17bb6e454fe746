"""Signals at the end of many lookback windows over one series, without a copy of the series for each window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from barwise.functions.ema import alpha_from, growing_weights

# A window needs so many bars for an RSI.
BARS_FOR_RSI = 15
# Bars that are further back weigh less in a mean than a double can tell.
BARS_IN_MEANS = 1300

WINDOW_SCHEMA = (
    "ticker string, as_of date, date date, close double, rsi double, macd_diff_signal double, delta double, daily_mean_volume long"
)


def _windows(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One column per window with its values from ``first`` to ``last``, NaN below them."""
    at = first + np.arange((last - first).max() + 1)[:, None]
    return np.where(at <= last, values[np.minimum(at, last)], np.nan)


def _means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted mean of each column's values down to each row; NaN are left out."""
    weights = np.where(np.isnan(values), 0.0, weights)
    return np.cumsum(weights * np.nan_to_num(values), axis=0) / np.cumsum(weights, axis=0)


def window_signals(
    spark: SparkSession, run_dates: Sequence[dt.date], new_dates: Sequence[dt.date], days: int, own_dates: bool
) -> Callable[[pa.Table], pa.Table]:
    """Function of a ticker's series that gives the latest bar of each of its windows, where that bar ``can_alert``.

    A window holds the bars of the ``days`` up to a run date. The values are to
    the last digit those of the daily screen: the same sums in the same order.
    """
    fast, slow, signal = growing_weights(spark, [alpha_from(span=n) for n in (12, 26, 9)], BARS_IN_MEANS)
    ends, new = (np.unique(np.array(dates, "datetime64[D]")).astype(int) for dates in (run_dates, new_dates))

    def of_ticker(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        dates = series["date"].cast(pa.int32()).to_numpy()
        last = np.searchsorted(dates, ends, "right") - 1
        first = np.searchsorted(dates, ends - days, "left")
        wanted = (last - first >= BARS_FOR_RSI - 1) & series["can_alert"].to_numpy()[last]
        if own_dates:
            wanted &= dates[last] == ends
        if "first" in series.column_names:
            reached = np.isin(ends, new)
            if series["first"][0].is_valid:
                changed = [series[c][0].cast(pa.int32()).as_py() for c in ("first", "last")]
                reached |= (ends >= changed[0]) & (ends <= changed[1] + days)
            wanted &= reached
        as_of, first, last = ends[wanted], first[wanted], last[wanted]
        found = series.select(["ticker", "date", "close", "rsi"]).take(last)
        histogram, before, volume = np.empty((3, len(last)))
        if len(last):
            volumes = _windows(series["volume"].cast(pa.float64(), safe=False).to_numpy(), first, last)
            first = np.maximum(first, last - BARS_IN_MEANS + 1)
            closes = _windows(series["close"].to_numpy(), first, last)
            position = np.maximum(np.cumsum(~np.isnan(closes), axis=0) - 1, 0)
            with np.errstate(invalid="ignore"):
                volume = np.add.reduce(np.nan_to_num(volumes)) / np.sum(~np.isnan(volumes), axis=0)
                macd = _means(closes, fast[position]) - _means(closes, slow[position])
                histograms = macd - _means(macd, signal[: len(macd), None])
            histogram, before = (histograms[last - first - k, np.arange(len(last))] for k in (0, 1))
        return pa.table({
            "ticker": found["ticker"], "as_of": pa.array(as_of.astype("int32")).cast(pa.date32()), "date": found["date"],
            "close": found["close"], "rsi": found["rsi"], "macd_diff_signal": histogram, "delta": histogram - before,
            "daily_mean_volume": pa.array(np.trunc(volume), from_pandas=True).cast(pa.int64(), safe=False),
        })

    return of_ticker

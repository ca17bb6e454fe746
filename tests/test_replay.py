"""The multi-date alert replay equals the daily alert list run once per date."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barwise import jobs
from barwise.operators.screen import latest_bar
from barwise.plans import daily
from tests.conftest import data_root


def test_backfill_equals_daily_runs(spark):
    data = f"{data_root()}/sf0.01"
    end = jobs.run_date(spark, data)
    start = end - dt.timedelta(days=20)
    replay = jobs.alert_backfill_job(spark, data, start=start, end=end)
    got = sorted(tuple(r) for r in replay.collect())
    dates = [r[0] for r in jobs.feed(spark, data).select("date").distinct()
             .filter(F.col("date").between(F.lit(start), F.lit(end))).collect()]
    assert len(dates) > 5
    expected = []
    for day in dates:
        for row in jobs.daily_alerts_job(spark, data, as_of=day).collect():
            expected.append((day, *row))
    assert got == sorted(expected)


def test_backfill_skips_dates_without_alerts(spark):
    data = f"{data_root()}/sf0.001"
    replay = jobs.alert_backfill_job(spark, data)
    assert set(replay.columns) >= {"as_of", "ticker", "action"}
    assert all(r["action"] in ("Buy", "Sell") for r in replay.collect())


def test_own_dates_are_the_alerts_of_new_bars(spark):
    data = f"{data_root()}/sf0.01"
    bars, listings = jobs.current_bars(spark, data), jobs.listings(spark, data)
    dates = bars.select(F.col("date").alias("as_of")).filter("as_of >= '2025-06-01'").distinct()
    every, own = (jobs.daily.alert_backfill(bars, listings, dates, own_dates=flag) for flag in (False, True))
    want = sorted(tuple(r) for r in every.filter("as_of = date").collect())
    assert want and sorted(tuple(r) for r in own.collect()) == want


def _bars_with_gaps(spark):
    """Made-up falling prices: A has missing closes and volumes, B ends early, C has too few bars."""
    first, rows = dt.date(2024, 1, 1), []
    for ticker, days in (("A", range(500)), ("B", range(90)), ("C", range(480, 492))):
        for i in days:
            close = None if ticker == "A" and i % 97 in (3, 40) else 90 - i / 9 + 4 * math.sin(i / 5)
            rows.append((ticker, first + dt.timedelta(days=i), close, None if i % 31 == 7 else 600_000 + 977 * i))
    return spark.createDataFrame(rows, "ticker string, date date, close double, volume long")


def test_windows_are_replayed_without_copies_of_their_bars(spark):
    bars = _bars_with_gaps(spark)
    dates = bars.select(F.col("date").alias("as_of")).distinct()
    found = daily.alerting_windows(bars, dates)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    columns = ["ticker", "as_of", "date", "close", "rsi", "macd_diff_signal", "delta", "daily_mean_volume"]
    got = sorted(map(tuple, found.select(columns).collect()))

    windows = bars.join(dates, F.col("date").between(F.date_sub("as_of", daily.LOOKBACK_DAYS), F.col("as_of")))
    history = latest_bar(daily.indicator_history(windows, ["ticker", "as_of"]), ["ticker", "as_of"])
    want = history.filter("rsi < 30 and close > 10").select(columns).collect()
    assert got == sorted(map(tuple, want))
    assert {row[0] for row in got} == {"A", "B"} and any(row[1] > row[2] for row in got)

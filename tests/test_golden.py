"""Hand-computed cases for the indicator, signal, screen and research rules."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from barwise.functions.ema import with_ema
from barwise.operators import policy, research, screen, universe
from barwise.operators.bars import with_price_change, with_rolling_mean
from barwise.operators.indicators import (
    with_action_signal,
    with_chaikin,
    with_macd,
    with_rsi,
)
from barwise.operators.universe import quarantine_tickers
from barwise.plans import daily
from tests.helpers import approx_list, bars, column, day


def test_ema_span_three(spark):
    out = with_ema(bars(spark, [10.0, 11.0, 12.0, 13.0]), "close", "ema", span=3)
    approx_list(column(out, "ema"), [10, 10.666667, 11.428571, 12.266667])


def test_ema_null_modes(spark):
    df = bars(spark, [10.0, None, 12.0])
    approx_list(column(with_ema(df, "close", "ema", span=3, ignore_na=True), "ema"), [10, 10, 11.333333])
    approx_list(column(with_ema(df, "close", "ema", span=3, ignore_na=False), "ema"), [10, 10, 11.6])


def test_ema_null_before_first_value(spark):
    out = with_ema(bars(spark, [None, None, 4.0, None]), "close", "ema", span=3)
    assert column(out, "ema") == [None, None, 4.0, 4.0]


def test_macd_two_bars(spark):
    out = with_macd(bars(spark, [10.0, 11.0]))
    rows = out.orderBy("date").collect()
    assert (rows[0]["macd"], rows[0]["signal_line"], rows[0]["macd_diff_signal"]) == (0.0, 0.0, 0.0)
    approx_list([rows[1]["macd"], rows[1]["signal_line"], rows[1]["macd_diff_signal"]], [0.022436, 0.012464, 0.009972])


def test_rsi_alternating(spark):
    closes = [100.0]
    for i in range(14):
        closes.append(closes[-1] + (2 if i % 2 == 0 else -1))
    got = column(with_rsi(bars(spark, closes)), "rsi")
    assert got[:14] == [None] * 14
    approx_list(got[14:], [66.666667])


def test_rsi_limits(spark):
    up = column(with_rsi(bars(spark, [float(i) for i in range(15)])), "rsi")
    down = column(with_rsi(bars(spark, [float(20 - i) for i in range(15)])), "rsi")
    flat = column(with_rsi(bars(spark, [5.0] * 15)), "rsi")
    assert (up[14], down[14], flat[14]) == (100.0, 0.0, None)


def test_rsi_null_close_blanks_fifteen_bars(spark):
    closes = [float(i % 5) for i in range(40)]
    closes[20] = None
    got = column(with_rsi(bars(spark, closes)), "rsi")
    assert all(v is None for v in got[20:35])
    assert got[35] is not None


def test_chaikin_example(spark):
    df = bars(spark, [12.0, 10.0, 11.0], highs=[12.0, 12.0, 11.0], lows=[10.0, 10.0, 11.0], volumes=[100, 50, 70])
    out = with_chaikin(df)
    approx_list(column(out, "money_flow"), [100, -50, 0])
    approx_list(column(out, "ch_osc"), [0, -7.142857, -5.487058])


def test_accumulation_line_never_null(spark):
    df = bars(spark, [12.0, 10.0, 11.0], highs=[12.0, 12.0, None], lows=[10.0, 10.0, 11.0], volumes=[100, 50, 70])
    out = with_chaikin(df, cumulative=True)
    approx_list(column(out, "ad_line"), [100, 50, 50])


def test_action_signal_cases(spark):
    df = spark.createDataFrame(
        [(29.0, -1.0, -0.1), (29.0, -1.0, 0.1), (29.0, -1.0, 0.0), (29.0, -1.0, None), (30.0, -1.0, -0.1)],
        "rsi double, macd_diff_signal double, delta double",
    )
    got = [r["action_signal"] for r in with_action_signal(df).collect()]
    assert got == ["Buy", "Sell", "No signal", "No signal", "No signal"]


def _history_row(spark, rsi, close, dmv, signal="Buy", ticker="T", date=dt.date(2024, 1, 2)):
    return spark.createDataFrame(
        [(ticker, date, close, rsi, -1.0, dmv, signal)],
        "ticker string, date date, close double, rsi double, macd_diff_signal double, daily_mean_volume bigint, action_signal string",
    )


def test_screen_limits_are_strict(spark):
    assert screen.alert_screen(_history_row(spark, 35.0, 20.0, 900000)).count() == 0
    assert screen.alert_screen(_history_row(spark, 20.0, 10.0, 900000)).count() == 0
    assert screen.alert_screen(_history_row(spark, 20.0, 20.0, 500000)).count() == 0
    assert screen.alert_screen(_history_row(spark, 20.0, 20.0, 500001)).count() == 1
    assert screen.alert_screen(_history_row(spark, None, 20.0, 900000)).count() == 0


def test_mean_volume_truncates(spark):
    df = spark.createDataFrame([("T", day(0), 500000), ("T", day(1), 500001)], "ticker string, date date, volume bigint")
    assert screen.mean_volume(df).first()["daily_mean_volume"] == 500000


def test_universe_keeps_missing_industry(spark):
    listings = spark.createDataFrame(
        [("A", "A", "a", "Mining", "X"), ("B", "B", "b", None, "X"), ("C", "C", "c", "mining", "X")],
        "ticker string, symbol2 string, company_name string, industry string, exchange string",
    )
    kept = sorted(r["ticker"] for r in universe.universe_filter(listings).collect())
    assert kept == ["B", "C"]


def test_key_mismatch_and_stale_ticker_alert(spark):
    listings = spark.createDataFrame(
        [("A.B", "A-B", "Alpha", "Technology", "X"), ("S", "S", "Stale", "Energy", "X")],
        "ticker string, symbol2 string, company_name string, industry string, exchange string",
    )
    history = _history_row(spark, 20.0, 20.0, 900000, ticker="A-B", date=dt.date(2024, 1, 5)).unionByName(
        _history_row(spark, 25.0, 20.0, 900000, ticker="S", date=dt.date(2024, 1, 2))
    )
    history = history.withColumn("volume", F.lit(1)).withColumn("macd", F.lit(0.0))
    alerts = daily.daily_alerts(history, listings).collect()
    assert [(r["ticker"], r["company_name"]) for r in alerts] == [("A-B", None), ("S", "Stale")]


def test_detrend_example(spark):
    series = research.research_series(bars(spark, [10.0, 12.0, 11.0, 15.0]))
    fit = research.linear_trend(series).first()
    approx_list([fit["slope"], fit["intercept"]], [1.4, 9.9])
    approx_list(column(research.detrend(series), "detrended_price_adj"), [1.8, 2.4, 0.0, 2.6])


def test_single_bar_trend(spark):
    fit = research.linear_trend(research.research_series(bars(spark, [7.5]))).first()
    assert (fit["slope"], fit["intercept"], fit["bars"]) == (0.0, 7.5, 1)


def test_market_states(spark):
    df = spark.createDataFrame([(25.0, -1.0), (100.0, 1.0), (40.0, 0.0), (None, 1.0), (0.0, 2.0)], "rsi double, macd_diff_signal double")
    got = [r["state"] for r in research.with_market_state(df).collect()]
    assert got == ["RSI<50 & MACD < 0", None, None, None, "RSI<25 & MACD > 0"]


def test_visit_decay(spark):
    steps = spark.createDataFrame([("T", day(i), "S1") for i in range(3)], "ticker string, date date, state string")
    approx_list(column(research.with_visit_decay(steps), "epsilon"), [0.9, 0.8775, 0.8555625])


def test_q_update_fold(spark):
    log = spark.createDataFrame(
        [("T", day(i), "S1", "B", r) for i, r in enumerate([1.0, -0.5, 2.0])] + [("T", day(5), "S1", "b", 9.0)],
        "ticker string, date date, state string, action string, reward double",
    )
    row = policy.q_values(log).first()
    approx_list([row["q"]], [2.608])
    assert row["updates"] == 3


def test_q_over_many_months_equals_the_updates_one_by_one(spark):
    rng = random.Random(1)
    rewards = {"S1": [rng.uniform(-1, 1) for _ in range(400)], "S2": [-1.0] + [0.0] * 2500, "S3": [1.0, None, 1.0], "S4": [0.0] * 50 + [2.0]}
    log = [("T", day(i), state, "H", r) for state, given in rewards.items() for i, r in enumerate(given)]
    got = {r["state"]: r for r in policy.q_values(spark.createDataFrame(log, "ticker string, date date, state string, action string, reward double")).collect()}
    for state in ("S1", "S2", "S4"):
        q = 0.0
        for r in rewards[state]:
            q += 0.8 * (r + 0.5 * q)
        assert got[state]["q"] == pytest.approx(q, rel=1e-9)
    assert got["S2"]["q"] == -math.inf and got["S2"]["updates"] == 2501
    assert got["S3"]["q"] is None and got["S3"]["updates"] == 3


def test_q_values_and_table_keep_the_given_number_of_tasks(spark):
    log = [(f"T{i}", day(n), "RSI<25 & MACD < 0", "S", 1.0) for i in range(20) for n in range(40)]
    values = policy.q_values(spark.createDataFrame(log, "ticker string, date date, state string, action string, reward double"), partitions=7)
    table = policy.q_table(values)
    assert values.rdd.getNumPartitions() == table.rdd.getNumPartitions() == 7
    assert values.count() == 20 and table.count() == 160


def test_greedy_tie_order(spark):
    table = spark.createDataFrame(
        [("T", "S1", 0.0, 1.0, 1.0), ("T", "S2", 0.0, 0.0, 0.0), ("T", "S3", 2.0, 2.0, 1.0)],
        "ticker string, state string, B double, S double, H double",
    )
    got = {r["state"]: (r["best_action"], r["all_tied"]) for r in policy.greedy_policy(table).collect()}
    assert got == {"S1": ("S", False), "S2": ("B", True), "S3": ("B", False)}


def test_q_table_fills_eight_states(spark):
    values = spark.createDataFrame([("T", "RSI<25 & MACD < 0", "S", 1.5, 1)], "ticker string, state string, action string, q double, updates bigint")
    rows = policy.q_table(values).collect()
    assert len(rows) == 8
    assert sum(r["S"] for r in rows) == 1.5 and all(r["B"] == 0.0 for r in rows)


def test_price_change_and_rolling_mean_by_hand(spark):
    rows = bars(spark, [10.0, 12.0, None, 11.0, 10.5, 10.5])
    changed = with_price_change(rows)
    assert column(changed, "change") == [None, 2.0, None, None, -0.5, 0.0]
    assert column(changed, "gain") == [None, 2.0, None, None, 0.0, 0.0]
    assert column(changed, "loss") == [None, 0.0, None, None, 0.5, 0.0]
    assert column(with_rolling_mean(rows, n=2), "rolling_mean") == [None, 11.0, None, None, 10.75, 10.5]


def test_quarantine_reasons_by_hand(spark):
    window = bars(spark, [1.0, 2.0], "A").union(bars(spark, [1.0, 2.0], "B", volumes=[None, None])).union(bars(spark, [1.0], "Z"))
    symbols = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    assert sorted(map(tuple, quarantine_tickers(window, symbols).collect())) == [("B", "no_volume", 2), ("C", "no_rows", 0)]

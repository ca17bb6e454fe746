"""Hand-computed cases of alert outcomes, announcement moves, trades, fetch plans, source conflicts and trends."""

import datetime as dt

import pytest

from barwise.operators import coverage, research, trading
from tests.helpers import bars, day


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_alert_outcomes(spark):
    alerts = spark.createDataFrame([("T", day(0), "Buy"), ("T", day(0), "Buy"), ("T", day(2), "Buy")], "ticker string, date date, action string")
    got = {r["horizon"]: r for r in trading.alert_outcomes(alerts, bars(spark, [20.0, 25.0, 20.0, 10.0]), [1, 2, 9]).collect()}
    assert (got[1]["alerts"], got[1]["measured"], got[1]["up_share"]) == (2, 2, 0.5)
    assert got[1]["mean_return"] == pytest.approx((0.25 - 0.5) / 2)
    assert (got[2]["measured"], got[2]["mean_return"]) == (1, 0.0)
    assert (got[9]["alerts"], got[9]["measured"], got[9]["mean_return"], got[9]["up_share"]) == (2, 0, None, None)


def test_earnings_moves(spark):
    t = dt.datetime(2024, 1, 1)
    calendar = spark.createDataFrame(
        [(1, " t", "Q1", day(3), None, t), (2, "T", "Q1", day(1), "after_close", t + dt.timedelta(1)), (3, "T", "Q2", day(9), None, t)],
        "event_id long, ticker string, fiscal_period string, announce_date date, timing string, updated_at timestamp",
    )
    (got,) = trading.earnings_moves(bars(spark, [10.0, 11.0, 22.0, 22.0]), calendar).collect()
    assert (got["announcement_days"], got["announcement_move"], got["other_days"]) == (1, 1.0, 2)
    assert got["other_move"] == pytest.approx(0.05)


def test_trade_gains_never_sell_what_is_not_held(spark):
    t = dt.datetime(2024, 1, 1)
    schema = "action_id long, ticker string, date date, action string, logged_at timestamp"
    logged = [(1, "T", day(0), "S", t), (2, "T", day(1), "H", t), (3, "T", day(1), "B", t), (4, "T", day(2), "S", t), (5, "T", day(7), "B", t)]
    got = trading.trade_gains(spark.createDataFrame(logged, schema), bars(spark, [10.0, 12.0, 11.0])).orderBy("date").collect()
    assert [tuple(r)[2:] for r in got] == [("S", 0, 0.0, 0.0), ("B", 1, -12.0, 0.0), ("S", 0, -1.0, -1.0), ("B", 0, -1.0, -1.0)]


def test_next_trades_sell_only_what_is_held(spark):
    table = spark.createDataFrame([(k, "x", b, s, h) for k, b, s, h in [("A", 1.0, 3.0, 2.0), ("B", 1.0, 3.0, 2.0), ("C", 0.0, 0.0, 0.0), ("D", 1.0, 3.0, 2.0)]], "ticker string, state string, B double, S double, H double")
    states = spark.createDataFrame([(k, day(1), "x") for k in "ABC"] + [("D", day(1), "x"), ("D", day(2), None)], "ticker string, date date, state string")
    gains = spark.createDataFrame([(k, day(1), n) for k, n in zip("ABCD", [1, 0, 1, 1])], "ticker string, date date, shares long")
    got = {r["ticker"]: r["action"] for r in trading.next_trades(table, states, gains).collect()}
    assert got == {"A": "S", "B": "H", "C": None, "D": None}


def test_fetch_plan_joins_days_over_breaks_in_trading(spark):
    symbols = spark.createDataFrame([("T",), ("NEW",)], "ticker string")
    plan = coverage.fetch_plan(bars(spark, [None, 1.0, None]), symbols, [day(0), day(1), day(2), day(5)])
    assert rows(plan) == [("NEW", day(0), day(5), 4), ("T", day(0), day(0), 1), ("T", day(2), day(5), 2)]


def test_source_conflicts(spark):
    feed, other = bars(spark, [10.0, 10.0, 10.0, 10.0]), bars(spark, [10.01, 10.0, None, 10.0], volumes=[1_000_000, 1_000_000, None, 5])
    got = coverage.source_conflicts(feed=feed, json=other, csv=bars(spark, [10.0])).collect()
    assert sorted(r["date"] for r in got) == [day(0), day(3)]


def test_indicator_trend(spark):
    series = bars(spark, [1.0, 2.0, 6.0, 2.5]).selectExpr("ticker", "date", "close as rsi", "100D as macd_diff_signal")
    last = research.indicator_trend(series).orderBy("date").collect()
    assert [(r["macd_direction"], r["rsi_direction"]) for r in last] == [(None, None)] * 3 + [("flat", "down")]

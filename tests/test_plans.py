"""Plan shape: no Python in the hot path, map-side combined merge, one shuffle for the indicator chain."""

import datetime as dt
import re

from barwise import jobs
from barwise.operators import research, trading
from barwise.operators.bars import merge_bar_deliveries
from barwise.plans import daily
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_is_hash_aggregated_with_partial_step(spark):
    plan = _plan(merge_bar_deliveries(jobs.feed(spark, f"{data_root()}/sf0.001")))
    assert "SortAggregate" not in plan
    assert "partial_max_by" in plan


def test_history_has_no_python_and_pushes_the_lookback(spark):
    data = f"{data_root()}/sf0.001"
    history, _ = daily.signal_history(jobs.feed(spark, data), jobs.listings(spark, data), dt.date(2026, 12, 31))
    plan = _plan(history)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "GreaterThanOrEqual(date,2025-12-31)" in plan
    # The whole indicator chain runs on one clustering by ticker: every
    # window sits above the first exchange of the plan.
    above_first_exchange = plan.split("Exchange", 1)[0]
    assert plan.count("Window [") == above_first_exchange.count("Window [") > 10
    assert "Exchange hashpartitioning(ticker#" in plan.split("Window [")[-1].split("HashAggregate")[0]


def test_alerted_history_reads_the_feed_once_and_moves_no_delivery_ids(spark):
    data = f"{data_root()}/sf0.001"
    plan = _plan(jobs.alerted_history_job(spark, data, as_of="2026-12-31"))
    assert plan.count("bar_feed.parquet") == 1
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("row_id" in line for line in exchanges)


STEPS = "ticker string, date date, state string, reward double, close double, epsilon double"
ACTIONS = "ticker string, date date, action string, action_choice string, logged_at timestamp, action_id long"


def test_decision_log_is_joined_in_the_given_number_of_tasks(spark):
    steps, actions = spark.createDataFrame([], STEPS), spark.createDataFrame([], ACTIONS)
    plan = _plan(research.decision_log_from_steps(steps, actions, partitions=37))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, date#\d+, 37\)", plan)) == 2


def test_trade_gains_move_bars_once_to_the_given_number_of_tasks(spark):
    bars, actions = spark.createDataFrame([], "ticker string, date date, close double"), spark.createDataFrame([], ACTIONS)
    plan = _plan(trading.trade_gains(actions, bars, partitions=37))
    above_union = plan.split("Union", 1)[0]
    assert re.findall(r"Exchange (\S+)\(ticker#\d+, (\d+)\)", above_union) == [("hashpartitioning", "37")]
    assert above_union.count("Exchange") == 1 and "Join" not in plan

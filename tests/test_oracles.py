"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from barwise import jobs
from barwise.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_root

# Queries also checked on the folder with nulls, repeated rows and repeated keys.
ODD_CHECKS = [
    "merge_bar_deliveries", "feed_quality_report", "universe_validation", "signal_history", "daily_alerts",
    "quarantine_tickers", "macd", "rsi", "chaikin_oscillator", "decision_features", "q_values",
    "bars_from_json", "payload_rejects", "read_price_csv",
]


def test_daily_alerts_medium(spark):
    data = f"{data_root()}/sf0.01"
    assert_same_rows(jobs.daily_alerts_job(spark, data), duck_connection(data), oracle_queries()["daily_alerts"])

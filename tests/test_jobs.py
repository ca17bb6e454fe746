"""Side outputs of the daily and research jobs, and reruns of the same run date."""

import datetime as dt
import os

from barwise import jobs
from barwise.sources import history
from tests.conftest import data_root


def _parquet_rows(spark, path):
    return spark.read.parquet(path).count()


def test_daily_run_outputs_and_rerun(spark, tmp_path):
    data = f"{data_root()}/sf0.01"
    out = str(tmp_path / "daily")
    first = [tuple(r) for r in jobs.daily_run_job(spark, data, out_dir=out).collect()]
    day = jobs.run_date(spark, data)
    second = [tuple(r) for r in jobs.daily_run_job(spark, data, out_dir=out).collect()]
    assert first == second and len(first) > 0
    alerted = {r[0] for r in first}
    exported = history.read_history(spark, f"{out}/history_export")
    assert {r["ticker"] for r in exported.select("ticker").distinct().collect()} == alerted
    reports = spark.read.parquet(f"{out}/ticker_reports")
    assert {r["ticker"] for r in reports.select("ticker").distinct().collect()} == alerted
    assert reports.count() == 5 * exported.count()
    digest = spark.read.parquet(f"{out}/alert_digest/run_date={day.isoformat()}").collect()
    assert len(digest) == 1 and digest[0]["alert_count"] == len(first)
    assert _parquet_rows(spark, f"{out}/alerts") == len(first)


def test_skip_day_writes_no_digest(spark, tmp_path):
    data = f"{data_root()}/sf0.001"
    out = str(tmp_path / "daily")
    day = jobs.run_date(spark, data)
    jobs.daily_run_job(spark, data, out_dir=out, skip_days=[day.weekday()]).collect()
    assert not os.path.exists(f"{out}/alert_digest/run_date={day.isoformat()}")
    assert jobs.alert_digest_job(spark, data, skip_days=[day.weekday()]).count() == 0
    assert jobs.alert_digest_job(spark, data).count() == 1


def test_ticker_reports_replace_only_their_run_date(spark, tmp_path):
    data = f"{data_root()}/sf0.01"
    out = str(tmp_path / "reports")
    day = jobs.run_date(spark, data)
    earlier = day - dt.timedelta(days=1)
    jobs.ticker_reports_job(spark, data, as_of=earlier, out_dir=out).collect()
    before = os.listdir(out)
    jobs.ticker_reports_job(spark, data, as_of=day, out_dir=out).collect()
    jobs.ticker_reports_job(spark, data, as_of=day, out_dir=out).collect()
    after = os.listdir(out)
    assert set(before) <= set(after)
    names = {r["report_name"] for r in spark.read.parquet(out).select("report_name").distinct().collect()}
    assert all(n.endswith(day.isoformat()) or n.endswith(earlier.isoformat()) for n in names)


def test_research_run_writes_every_table(spark, tmp_path):
    data = f"{data_root()}/sf0.001"
    out = str(tmp_path / "research")
    first = sorted(jobs.research_run_job(spark, data, out_dir=out).collect())
    assert len(first) > 0 and len(first) % 8 == 0
    for table in ("decision_log", "epsilon_table", "q_table", "greedy_policy"):
        assert _parquet_rows(spark, f"{out}/{table}") > 0
    again = jobs.research_run_job(spark, data, out_dir=out)
    assert sorted(again.collect()) == first

"""Outputs of days without alerts, of reruns and of payloads that are unusual but valid."""

import datetime as dt

from barwise import jobs

DATE = '"date": "2025-01-02T00:00:00.000Z"'


def _payloads(spark, texts):
    rows = [(i, "T", 200, text, dt.datetime(2025, 1, 3)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "payload_id long, symbol string, status int, payload string, fetched_at timestamp")


def test_a_day_without_alerts_has_no_reports(spark, data_dir, tmp_path):
    reports = jobs.ticker_reports_job(spark, f"{data_dir}/sf0.001", as_of="2016-01-20", out_dir=str(tmp_path))
    assert reports.count() == 0 and dict(reports.dtypes)["ticker"] == "string"


def test_a_skipped_rerun_leaves_no_digest(spark, data_dir, tmp_path):
    run = dict(as_of="2016-03-16", out_dir=str(tmp_path))
    digests = f"{tmp_path}/alert_digest"
    jobs.daily_run_job(spark, f"{data_dir}/sf0.001", **run)
    assert spark.read.parquet(digests).count() == 1
    jobs.daily_run_job(spark, f"{data_dir}/sf0.001", skip_days=[2], **run)
    assert spark.read.parquet(digests).count() == 0


def test_results_of_one_input_folder_outlast_a_run_on_another(spark, data_dir):
    first = jobs.feed_quality_report_job(spark, f"{data_dir}/sf0.001")
    expected = first.count()
    jobs.feed_quality_report_job(spark, f"{data_dir}/odd")
    assert len(first.collect()) == expected > 0

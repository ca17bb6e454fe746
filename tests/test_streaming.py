"""Streams over a feed split into files: restart and replay give the batch result."""

import datetime as dt
import math
import os
import shutil

import pyarrow.parquet as pq
import pytest

from barwise import jobs
from barwise.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_root


UPDATES = "ticker string, date date, open double, high double, low double, close double, volume long, fetched_at timestamp, row_id long, deliveries long"


def _split_feed(source_dir: str, target: str, parts: int = 4) -> list[str]:
    """Write the feed as ``parts`` files in delivery order; returns the file paths."""
    table = pq.read_table(f"{source_dir}/bar_feed.parquet").sort_by([("fetched_at", "ascending"), ("row_id", "ascending")])
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/deliveries-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def split_feed(tmp_path):
    source = f"{data_root()}/sf0.001"
    staging = tmp_path / "all"
    files = _split_feed(source, str(staging))
    # The feed table as a folder of part files.
    feed_dir = tmp_path / "feed" / "bar_feed.parquet"
    feed_dir.mkdir(parents=True)
    for p in files[:2]:
        shutil.copy(p, feed_dir)
    return source, files, feed_dir, tmp_path


def _finish(files, feed_dir):
    for p in files[2:]:
        shutil.copy(p, feed_dir)
    # A file delivered twice: every row is a replay of a known row_id.
    shutil.copy(files[0], feed_dir / "deliveries-replayed.parquet")


def test_bar_upsert_restart_and_replay(spark, split_feed):
    source, files, feed_dir, tmp = split_feed
    out = str(tmp / "bars_out")
    run = dict(out_dir=out, max_files_per_trigger=1)
    first = jobs.stream_bar_upsert_job(spark, str(feed_dir.parent), **run).count()
    assert first > 0
    _finish(files, feed_dir)
    final = jobs.stream_bar_upsert_job(spark, str(feed_dir.parent), **run)
    assert_same_rows(final, duck_connection(source), oracle_queries()["merge_bar_deliveries"])


def test_signal_history_stream(spark, split_feed):
    source, files, feed_dir, tmp = split_feed
    run = dict(out_dir=str(tmp / "history_out"), max_files_per_trigger=2, listings_dir=source)
    jobs.stream_signal_history_job(spark, str(feed_dir.parent), **run)
    _finish(files, feed_dir)
    final = jobs.stream_signal_history_job(spark, str(feed_dir.parent), **run)
    assert_same_rows(final, duck_connection(source), oracle_queries()["stream_signal_history"])


def test_alert_event_stream_equals_backfill(spark, split_feed):
    source, files, feed_dir, tmp = split_feed
    run = dict(out_dir=str(tmp / "alerts_out"), max_files_per_trigger=2, listings_dir=source)
    jobs.stream_alert_events_job(spark, str(feed_dir.parent), **run)
    _finish(files, feed_dir)
    final = jobs.stream_alert_events_job(spark, str(feed_dir.parent), **run)
    first = jobs.feed(spark, source).agg({"date": "min"}).first()[0]
    expected = jobs.alert_backfill_job(spark, source, start=first)
    key = ["as_of", "ticker", "company_name", "industry"]
    got = sorted(tuple(r) for r in final.orderBy(*key).collect())
    want = sorted(tuple(r) for r in expected.orderBy(*key).collect())
    assert len(got) == len(want) and got == want
    assert all(isinstance(r[0], dt.date) for r in got)


def test_streams_read_a_feed_that_is_a_single_file(spark, tmp_path):
    source = f"{data_root()}/sf0.001"
    bars = jobs.stream_bar_upsert_job(spark, source, out_dir=str(tmp_path / "bars"))
    assert_same_rows(bars, duck_connection(source), oracle_queries()["merge_bar_deliveries"])
    history = jobs.stream_signal_history_job(spark, source, out_dir=str(tmp_path / "history"))
    assert_same_rows(history, duck_connection(source), oracle_queries()["stream_signal_history"])
    alerts = jobs.stream_alert_events_job(spark, source, out_dir=str(tmp_path / "alerts"))
    first = jobs.feed(spark, source).agg({"date": "min"}).first()[0]
    expected = jobs.alert_backfill_job(spark, source, start=first)
    assert sorted(map(tuple, alerts.collect()), key=str) == sorted(map(tuple, expected.select(*alerts.columns).collect()), key=str)

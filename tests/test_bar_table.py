"""Merging deliveries into the table of current bars, on small made-up feeds."""

import datetime as dt
import os

import pytest

from barwise import jobs
from barwise.operators import bars
from barwise.schemas import BAR_FEED
from barwise.sources import bar_table

T = dt.datetime(2024, 3, 1, 20)


def _row(row_id, ticker, month, close, hours=0):
    return (row_id, ticker, dt.date(2024, month, 5), 1.0, float("nan"), 1.0, close, 10, T + dt.timedelta(hours=hours))


def _add(spark, data_dir, name, rows):
    spark.createDataFrame(rows, BAR_FEED).coalesce(1).write.parquet(f"{data_dir}/staged-{name}")
    os.makedirs(f"{data_dir}/bar_feed.parquet", exist_ok=True)
    part = next(f for f in os.listdir(f"{data_dir}/staged-{name}") if f.startswith("part-"))
    os.link(f"{data_dir}/staged-{name}/{part}", f"{data_dir}/bar_feed.parquet/{name}.parquet")


def _months(table):
    """Files of each month; a month that is written again has new ones."""
    return {month: sorted(os.listdir(f"{table}/bars/{month}")) for month in os.listdir(f"{table}/bars") if month.startswith("month=")}


FIRST = [_row(1, "A", 1, 10.0), _row(2, "A", 2, 11.0), _row(3, "B", 2, 20.0, 5), _row(3, "B", 2, 20.0, 5), _row(4, "B", 3, 21.0)]
# A correction, an older delivery, a repeated one and a new bar of February and April.
SECOND = [_row(5, "A", 2, 11.5, 1), _row(6, "B", 2, 19.0), _row(1, "A", 1, 10.0), _row(7, "A", 4, 12.0)]


def test_later_files_change_only_the_months_they_reach(spark, tmp_path):
    data, table = str(tmp_path / "data"), str(tmp_path / "table")
    _add(spark, data, "first", FIRST)
    jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    before = _months(table)
    assert set(before) == {"month=2024-01", "month=2024-02", "month=2024-03"}
    _add(spark, data, "second", SECOND)
    found = jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    after = _months(table)
    assert {m for m in after if after[m] != before.get(m)} == {"month=2024-02", "month=2024-04"}
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, jobs.current_bars(spark, data).collect()))
    assert {(r.ticker, r.date.month): (r.close, r.deliveries) for r in found.collect()} == {
        ("A", 1): (10.0, 1), ("A", 2): (11.5, 2), ("B", 2): (20.0, 2), ("B", 3): (21.0, 1), ("A", 4): (12.0, 1)}
    # Neither a run without new files nor one with known deliveries only writes any month.
    jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    _add(spark, data, "again", SECOND[:2] + FIRST[:1])
    jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    assert _months(table) == after


def test_a_run_that_ended_while_it_replaced_months_is_made_good(spark, tmp_path, monkeypatch):
    data, table = str(tmp_path / "data"), str(tmp_path / "table")
    _add(spark, data, "first", FIRST)
    jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    _add(spark, data, "second", SECOND)
    replace = bar_table._replace_months

    def lose_a_month(bars, table):
        replace(bars.filter("month <> '2024-02'"), table)
        spark.createDataFrame([], bars.drop("month").schema).write.mode("overwrite").parquet(f"{table}/bars/month=2024-02")
        raise OSError("made-up end of the run")

    monkeypatch.setattr(bar_table, "_replace_months", lose_a_month)
    with pytest.raises(OSError, match="made-up"):
        jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    monkeypatch.setattr(bar_table, "_replace_months", replace)
    found = jobs.merge_bar_deliveries_job(spark, data, out_dir=table)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, jobs.current_bars(spark, data).collect()))


def test_a_single_file_that_grows_and_an_empty_feed(spark, tmp_path):
    data, table = str(tmp_path / "data"), str(tmp_path / "table")
    for rows in ([], FIRST, FIRST + SECOND):
        _add(spark, data, f"v{len(rows)}", rows)
        os.replace(f"{data}/bar_feed.parquet/v{len(rows)}.parquet", f"{data}/one.parquet")
        bar_table.merge_new_files(spark, f"{data}/one.parquet", table)
        want = jobs.merge_bar_deliveries(spark.createDataFrame(rows, BAR_FEED))
        assert sorted(map(tuple, bar_table.read_bars(spark, table).collect())) == sorted(map(tuple, want.collect()))


def test_a_larger_feed_is_merged_in_more_partitions(spark, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    feed = [_row(12 * i + month, f"T{i}", month, float(i)) for i in range(30) for month in range(1, 13)]
    _add(spark, data, "first", feed)
    monkeypatch.setattr(bars, "ROWS_PER_PARTITION", 20)
    for rows in (jobs.current_bars(spark, data), jobs.bars_by_ticker(spark, data)):
        assert rows.rdd.getNumPartitions() == 18
        assert sorted((r.ticker, r.date.month, r.close, r.deliveries) for r in rows.collect()) == sorted((r[1], r[2].month, r[6], 1) for r in feed)
    monkeypatch.setattr(bar_table, "PARTITIONS_PER_FILE", 6)
    merged = jobs.merge_bar_deliveries_job(spark, data, out_dir=str(tmp_path / "table"))
    assert {sum(f.endswith(".parquet") and f.startswith("part-") for f in files) for files in _months(str(tmp_path / "table")).values()} <= {2, 3}
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, jobs.current_bars(spark, data).collect()))

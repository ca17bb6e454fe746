"""Runnable jobs: each takes a session and the folder of landed tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
landed tables with fixed schemas, compose the operators, write the side
outputs a job owns (under ``barwise.session.output_root``) and return the
job's result. Parameters default as the daily job does: the run date is the
latest date in the delivery feed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.ema import with_ema
from barwise.operators import coverage, earnings, policy, quality, reports, research, screen, trading, universe
from barwise.operators.bars import (
    lookback,
    lookback_bars,
    latest_date,
    merge_bar_deliveries,
    partitions_for,
    with_price_change,
    with_rolling_mean,
)
from barwise.operators.indicators import (
    money_flow_column,
    with_chaikin,
    with_global_min_flag,
    with_histogram_delta,
    with_macd,
    with_mean_volume,
    with_momentum,
    with_rsi,
)
from barwise.plans import daily
from barwise.schemas import ALERT_COLUMNS, HISTORY_COLUMNS
from barwise.session import checkpoint_root, output_path
from barwise.sources import bar_table
from barwise.sources import history as history_io
from barwise.sources import payloads as payload_io
from barwise.sources import price_csv
from barwise.sources.tables import read_table, read_table_or_none, table_path
from barwise.streaming import feed as feed_streams
from barwise.streaming import prices, signals

# ---------------------------------------------------------------------------
# Inputs


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per ticker and trading day, the latest delivery winning."""
    deliveries = feed(spark, data_dir)
    return merge_bar_deliveries(deliveries, partitions_for(deliveries))


def bars_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with each ticker's whole series in one partition, and more partitions the larger the feed."""
    deliveries = feed(spark, data_dir)
    partitions = partitions_for(deliveries)
    return merge_bar_deliveries(deliveries, partitions).repartition(partitions, "ticker")


def run_date(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> dt.date:
    """The given run date, or the latest date in the delivery feed."""
    return daily.to_date(as_of) or latest_date(feed(spark, data_dir))


def _source_tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _out(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> str:
    """The given output folder, or one of the job's own for each input folder."""
    return out_dir or output_path(spark, f"{name}/{_source_tag(data_dir)}")


def _overwrite_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back (cuts the lineage)."""
    _overwrite_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _day_dir(root: str, column: str, day: dt.date) -> str:
    return f"{root}/{column}={day.isoformat()}"


# ---------------------------------------------------------------------------
# Bars and indicators over each ticker's whole history


def merge_bar_deliveries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge what the feed has got since the last run into the table of current bars, and return the table."""
    table = _out(spark, data_dir, "current_bars", out_dir)
    bar_table.merge_new_files(spark, table_path(data_dir, "bar_feed"), table)
    return bar_table.read_bars(spark, table)


def lookback_job(spark: SparkSession, data_dir: str, as_of=None, days: int = daily.LOOKBACK_DAYS) -> DataFrame:
    return lookback_bars(current_bars(spark, data_dir), run_date(spark, data_dir, as_of), days)


def ema_job(
    spark: SparkSession, data_dir: str, column: str = "close", span: float | None = 12, com: float | None = None,
    ignore_na: bool = True,
) -> DataFrame:
    bars = current_bars(spark, data_dir)
    if com is not None:
        span = None
    return with_ema(bars, column, "ema", span=span, com=com, ignore_na=ignore_na).select("ticker", "date", "ema")


def macd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_macd(current_bars(spark, data_dir))
    return out.select("ticker", "date", "close", "macd", "signal_line", "macd_diff_signal")


def rsi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rsi(current_bars(spark, data_dir)).select("ticker", "date", "close", "rsi")


def price_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_price_change(current_bars(spark, data_dir))
    return out.select("ticker", "date", "close", "change", "gain", "loss")


def rolling_mean_job(spark: SparkSession, data_dir: str, column: str = "close", n: int = 14) -> DataFrame:
    return with_rolling_mean(current_bars(spark, data_dir), column, n).select("ticker", "date", "rolling_mean")


def histogram_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_histogram_delta(with_macd(current_bars(spark, data_dir)))
    return out.select("ticker", "date", "macd_diff_signal", "delta")


def global_min_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_global_min_flag(with_macd(current_bars(spark, data_dir)))
    return out.select("ticker", "date", "macd_diff_signal", "gl_min_ab_be")


def action_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_momentum(current_bars(spark, data_dir))
    return out.select("ticker", "date", "rsi", "macd_diff_signal", "delta", "action_signal")


def money_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(spark, data_dir).select("ticker", "date", money_flow_column().alias("money_flow"))


def chaikin_oscillator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_chaikin(current_bars(spark, data_dir)).select("ticker", "date", "money_flow", "ch_osc")


def accumulation_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = with_chaikin(current_bars(spark, data_dir), cumulative=True)
    return out.select("ticker", "date", "money_flow", "ad_line", "ch_osc")


def screen_all_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every bar of every ticker's whole history (no lookback, no industry filter)."""
    history = with_mean_volume(with_momentum(current_bars(spark, data_dir)))
    return screen.alert_screen(history).filter(F.col("action_signal").isin("Buy", "Sell"))


def feed_quality_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    report = quality.feed_quality_report(feed(spark, data_dir))
    return _written(report, _out(spark, data_dir, "feed_quality_report", out_dir))


# ---------------------------------------------------------------------------
# Universe


def read_universe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings(spark, data_dir)


def universe_filter_job(spark: SparkSession, data_dir: str, excluded: str = universe.EXCLUDED_INDUSTRY) -> DataFrame:
    return universe.universe_filter(listings(spark, data_dir), excluded)


def universe_bars_job(spark: SparkSession, data_dir: str, excluded: str = universe.EXCLUDED_INDUSTRY) -> DataFrame:
    return universe.universe_bars(current_bars(spark, data_dir), listings(spark, data_dir), excluded)


def universe_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe.universe_validation(listings(spark, data_dir), feed(spark, data_dir))


def quarantine_tickers_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    day = run_date(spark, data_dir, as_of)
    window, symbols = daily.window_bars(feed(spark, data_dir), listings(spark, data_dir), day)
    return universe.quarantine_tickers(window, symbols)


# ---------------------------------------------------------------------------
# The daily screen


def _history(spark, data_dir, as_of=None) -> DataFrame:
    day = run_date(spark, data_dir, as_of)
    return daily.signal_history(feed(spark, data_dir), listings(spark, data_dir), day)[0]


def _stored_history(spark: SparkSession, data_dir: str, day: dt.date, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the run date's window bars, then its signal history and quarantine report from them.

    The window (one year of universe bars) is merged from the feed once;
    the history and the report both read the stored window, and the
    returned history is the stored table.
    """
    window, symbols = daily.window_bars(feed(spark, data_dir), listings(spark, data_dir), day)
    stored_window = _written(window, _day_dir(f"{root}/window_bars", "as_of", day))
    history, rejects = daily.history_from_window(stored_window, symbols)
    _overwrite_parquet(rejects, _day_dir(f"{root}/quarantine", "as_of", day))
    return _written(history, _day_dir(f"{root}/history", "as_of", day)), rejects


def signal_history_job(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the run date's signal history and quarantine report; return the history."""
    day = run_date(spark, data_dir, as_of)
    history, _ = _stored_history(spark, data_dir, day, _out(spark, data_dir, "signal_history", out_dir))
    return history


def mean_volume_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return screen.mean_volume(lookback_bars(current_bars(spark, data_dir), run_date(spark, data_dir, as_of)))


def attach_mean_volume_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    window = lookback_bars(current_bars(spark, data_dir), run_date(spark, data_dir, as_of))
    return screen.attach_mean_volume(window).select("ticker", "date", "close", "volume", "daily_mean_volume")


def alert_screen_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return screen.alert_screen(_history(spark, data_dir, as_of))


def latest_bar_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return screen.latest_bar(_history(spark, data_dir, as_of))


def enrich_company_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    latest = screen.latest_bar(_history(spark, data_dir, as_of)).select("ticker", "date", "close")
    return universe.enrich_company(latest, listings(spark, data_dir)).select(
        "ticker", "date", "close", "company_name", "industry"
    )


def _alerts(spark, data_dir, day) -> DataFrame:
    return daily.daily_alerts(_history(spark, data_dir, day), listings(spark, data_dir))


def daily_alerts_job(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The alert list; overwrites the history export of alerted tickers and reports rejected tickers."""
    day = run_date(spark, data_dir, as_of)
    root = _out(spark, data_dir, "daily", out_dir)
    history, _ = _stored_history(spark, data_dir, day, root)
    stored = _written(daily.daily_alerts(history, listings(spark, data_dir)), _day_dir(f"{root}/alerts", "run_date", day))
    history_io.write_history(daily.alerted_history(history), f"{root}/history_export")
    return stored.orderBy(*screen.ALERT_ORDER)


def rank_alerts_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    alerts = _alerts(spark, data_dir, run_date(spark, data_dir, as_of))
    return screen.rank_alerts(alerts)


def alerted_history_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return daily.alerted_history(_history(spark, data_dir, as_of))


def distinct_tickers_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    alerts = _alerts(spark, data_dir, run_date(spark, data_dir, as_of))
    return daily.distinct_tickers(alerts)


def write_history_job(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Overwrite the history export with the alerted tickers' history; return the rows written."""
    path = _out(spark, data_dir, "history_export", out_dir)
    history_io.write_history(alerted_history_job(spark, data_dir, as_of), path)
    return history_io.read_history(spark, path)


def read_history_job(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write the export for the run date, then read it back with its fixed schema."""
    path = _out(spark, data_dir, "history_export", out_dir)
    write_history_job(spark, data_dir, as_of, path)
    return history_io.read_history(spark, path)


def earnings_suppressed_alerts_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    alerts = _alerts(spark, data_dir, run_date(spark, data_dir, as_of))
    calendar = read_table(spark, data_dir, "earnings_calendar")
    return earnings.suppress_announcement_days(alerts, calendar).orderBy(*screen.ALERT_ORDER)


def alert_backfill_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Replay the alert list for every feed date from ``start`` to ``end`` (default: the last year)."""
    last = run_date(spark, data_dir, end)
    first = daily.to_date(start) or (last - dt.timedelta(days=daily.LOOKBACK_DAYS))
    dates = feed(spark, data_dir).select(F.col("date").alias("as_of")).filter(
        F.col("as_of").between(F.lit(first), F.lit(last))
    ).distinct()
    bars = current_bars(spark, data_dir).filter(
        F.col("date").between(F.lit(first - dt.timedelta(days=daily.LOOKBACK_DAYS)), F.lit(last))
    )
    partitions = partitions_for(feed(spark, data_dir))
    return daily.alert_backfill(bars, listings(spark, data_dir), dates, partitions=partitions).orderBy("as_of", *screen.ALERT_ORDER)


def alert_outcomes_job(spark: SparkSession, data_dir: str, horizons: Iterable[int] = trading.HORIZONS) -> DataFrame:
    """How prices moved after every past alert, per action and number of bars ahead."""
    bars = current_bars(spark, data_dir)
    dates = feed(spark, data_dir).select(F.col("date").alias("as_of")).distinct()
    partitions = partitions_for(feed(spark, data_dir))
    alerts = daily.alert_backfill(bars, listings(spark, data_dir), dates, own_dates=True, partitions=partitions)
    return trading.alert_outcomes(alerts.select("ticker", "date", "action"), bars, list(horizons))


def earnings_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.earnings_moves(current_bars(spark, data_dir), read_table(spark, data_dir, "earnings_calendar"))


def fetch_plan_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Date ranges of the lookback that each screened symbol still lacks."""
    day = run_date(spark, data_dir, as_of)
    # At most one row per day of the lookback.
    days = [r[0] for r in lookback(feed(spark, data_dir), day).select("date").distinct().collect()]
    window, symbols = daily.window_bars(feed(spark, data_dir), listings(spark, data_dir), day)
    return coverage.fetch_plan(window, symbols, days)


# ---------------------------------------------------------------------------
# Reports and delivery


def chart_series_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.chart_series(alerted_history_job(spark, data_dir, as_of))


def chart_on_demand_job(spark: SparkSession, data_dir: str, ticker: str | None = None, as_of=None) -> DataFrame:
    """Chart data for one ticker, whatever its industry or alert status.

    Without a ticker, the most recently delivered one is charted.
    """
    bars = feed(spark, data_dir)
    if ticker is None:
        ticker = bars.agg(F.max_by("ticker", F.struct("fetched_at", "ticker"))).first()[0]
    day = run_date(spark, data_dir, as_of)
    window = lookback_bars(current_bars(spark, data_dir).filter(F.col("ticker") == F.lit(ticker)), day)
    return reports.chart_series(with_momentum(window))


def delivery_day_job(
    spark: SparkSession, data_dir: str, skip_days: Iterable[int] = (), start=None, end=None
) -> DataFrame:
    bounds = feed(spark, data_dir).agg(F.min("date"), F.max("date")).first()
    first = daily.to_date(start) or bounds[0]
    last = daily.to_date(end) or bounds[1]
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    return reports.delivery_days(calendar, skip_days)


def alert_digest_job(spark: SparkSession, data_dir: str, as_of=None, skip_days: Iterable[int] = ()) -> DataFrame:
    """The delivery record of the run date's alerts; no row on a skipped weekday."""
    day = run_date(spark, data_dir, as_of)
    alerts = _alerts(spark, data_dir, day)
    return reports.alert_digest(alerts, day, skip_days)


def _write_reports(alerted: DataFrame, day: dt.date, root: str) -> DataFrame:
    rows = reports.ticker_report_rows(reports.chart_series(alerted), day)
    target = _day_dir(root, "run_date", day)
    rows.drop("run_date").write.mode("overwrite").partitionBy("ticker").parquet(target)
    return rows


def ticker_reports_job(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write one chart output per run date and ticker; rewriting a run date replaces only that date."""
    day = run_date(spark, data_dir, as_of)
    root = _out(spark, data_dir, "ticker_reports", out_dir)
    rows = _write_reports(alerted_history_job(spark, data_dir, day), day, root)
    # The schema is given: a day without alerts has no files to infer it from, and tickers may look like numbers.
    stored = spark.read.schema(rows.drop("run_date").schema).parquet(_day_dir(root, "run_date", day))
    return stored.select(
        F.lit(day).alias("run_date"), "ticker", "date", "panel", "series", "value", "tick", "report_name"
    )


def daily_run_job(
    spark: SparkSession, data_dir: str, as_of=None, skip_days: Iterable[int] = (), out_dir: str | None = None
) -> DataFrame:
    """The daily job: alerts, history export, chart outputs and digest for one run date.

    The signal history is written once and read back, so every output of
    the run reads the same stored table instead of recomputing it, and a
    lost executor only repeats the stage it was running. Each output
    replaces that run date's previous one, so a rerun leaves no duplicates.
    """
    day = run_date(spark, data_dir, as_of)
    root = _out(spark, data_dir, "daily_run", out_dir)
    stored_history, _ = _stored_history(spark, data_dir, day, root)
    lists = listings(spark, data_dir)
    alerts = _written(daily.daily_alerts(stored_history, lists), _day_dir(f"{root}/alerts", "run_date", day))
    alerted = daily.alerted_history(stored_history)
    history_io.write_history(alerted, f"{root}/history_export")
    _write_reports(alerted, day, f"{root}/ticker_reports")
    digest_dir = _day_dir(f"{root}/alert_digest", "run_date", day)
    skipped = day.weekday() in set(int(d) for d in skip_days)
    # A skipped day has no digest; one that an earlier run left is replaced by an empty table.
    if not skipped or read_table_or_none(spark, digest_dir) is not None:
        reports.alert_digest(alerts, day, skip_days).drop("run_date").write.mode("overwrite").parquet(digest_dir)
    return alerts.select(*ALERT_COLUMNS).orderBy(*screen.ALERT_ORDER)


# ---------------------------------------------------------------------------
# Landed price sources


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_payloads")


def parse_bar_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_io.parse_bar_date(payloads(spark, data_dir))


def payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_io.payload_rejects(payloads(spark, data_dir))


def bars_from_json_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse payloads into bars; write the bars and the quarantined payloads."""
    landed = payloads(spark, data_dir)
    root = _out(spark, data_dir, "json_bars", out_dir)
    _overwrite_parquet(payload_io.payload_rejects(landed), f"{root}_rejects")
    return _written(payload_io.bars_from_json(landed), root)


def read_price_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse CSV exports into bars; quarantine lines whose date does not parse."""
    files = read_table(spark, data_dir, "price_files")
    root = _out(spark, data_dir, "csv_bars", out_dir)
    _overwrite_parquet(price_csv.csv_rejects(files), f"{root}_rejects")
    return price_csv.read_price_csv(files)


def stack_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    json_bars = payload_io.bars_from_json(payloads(spark, data_dir))
    csv_bars = price_csv.read_price_csv(read_table(spark, data_dir, "price_files"))
    return price_csv.stack_series(json_bars, csv_bars)


def source_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the feed, the service payloads and the CSV exports disagree."""
    return coverage.source_conflicts(
        feed=current_bars(spark, data_dir),
        json=payload_io.bars_from_json(payloads(spark, data_dir)),
        csv=price_csv.read_price_csv(read_table(spark, data_dir, "price_files")),
    ).select("ticker", "date", "feed_close", "json_close", "csv_close", "feed_volume", "json_volume", "csv_volume")


# ---------------------------------------------------------------------------
# Research


def _features(spark, data_dir) -> DataFrame:
    return research.research_features(bars_by_ticker(spark, data_dir))


def linear_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.linear_trend(research.research_series(bars_by_ticker(spark, data_dir)))


def detrend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = research.detrend(research.research_series(bars_by_ticker(spark, data_dir)))
    return out.select("ticker", "date", "close", "trend", "detrended_price", "detrended_price_adj")


def detrended_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = research.detrended_indicators(research.detrend(research.research_series(bars_by_ticker(spark, data_dir))))
    return out.select("ticker", "date", "detrended_price_adj", "rsi", "macd", "signal_line", "macd_diff_signal")


def indicator_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.indicator_trend(detrended_indicators_job(spark, data_dir))


def step_reward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = research.with_step_reward(research.detrend(research.research_series(bars_by_ticker(spark, data_dir))))
    return out.filter(F.col("n") >= 1).select("ticker", "date", "reward")


def market_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("ticker", "date", "rsi", "macd_diff_signal", "state")


def trim_warmup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.trim_warmup(_features(spark, data_dir)).select("ticker", "date", "step")


def state_visit_decay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.state_visit_decay(_features(spark, data_dir))


def epsilon_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.epsilon_table(research.state_visit_decay(_features(spark, data_dir)))


def _decision_log(spark, data_dir) -> DataFrame:
    partitions = partitions_for(feed(spark, data_dir))
    return research.decision_log(_features(spark, data_dir), read_table(spark, data_dir, "trade_actions"), partitions)


def decision_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the decision log table and return it."""
    return _written(_decision_log(spark, data_dir), _out(spark, data_dir, "decision_log", out_dir))


def q_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.q_values(_decision_log(spark, data_dir), partitions_for(feed(spark, data_dir)))


def q_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.q_table(q_values_job(spark, data_dir))


def greedy_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.greedy_policy(q_table_job(spark, data_dir))


def trade_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    partitions = partitions_for(feed(spark, data_dir))
    return trading.trade_gains(read_table(spark, data_dir, "trade_actions"), current_bars(spark, data_dir), partitions)


def next_trades_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next trade of each ticker with logged decisions; the research features are computed once and written."""
    features = _written(_features(spark, data_dir), _out(spark, data_dir, "next_trades_features", out_dir))
    partitions = partitions_for(feed(spark, data_dir))
    # Read back, the features no longer lie by ticker.
    features = features.repartition(partitions, "ticker")
    log = research.decision_log(features, read_table(spark, data_dir, "trade_actions"), partitions)
    return trading.next_trades(policy.q_table(policy.q_values(log, partitions)), features, trade_gains_job(spark, data_dir))


def research_run_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The research job: decision log, Q table, exploration rates and greedy policy, each written.

    The research features are computed once and written; the decision log,
    exploration rates, Q table and policy each read the table before them,
    so reruns replace the outputs and a failure repeats only the unfinished
    stage.
    """
    root = _out(spark, data_dir, "research_run", out_dir)
    steps = research.with_visit_decay(research.trim_warmup(_features(spark, data_dir)))
    stored_steps = _written(
        steps.select("ticker", "date", "state", "reward", "close", "visit", "epsilon"), f"{root}/research_steps"
    )
    actions = read_table(spark, data_dir, "trade_actions")
    partitions = partitions_for(feed(spark, data_dir))
    log = _written(research.decision_log_from_steps(stored_steps, actions, partitions), f"{root}/decision_log")
    visits = stored_steps.filter(F.col("state").isNotNull())
    _overwrite_parquet(research.epsilon_table(visits), f"{root}/epsilon_table")
    table = _written(policy.q_table(policy.q_values(log, partitions)), f"{root}/q_table")
    return _written(policy.greedy_policy(table), f"{root}/greedy_policy")


# ---------------------------------------------------------------------------
# Streaming


def _stream_paths(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> tuple[str, str]:
    """Output folder of a stream and its checkpoint in the cluster's checkpoint folder.

    The checkpoint is keyed by the input folder and the output folder
    together: the same output resumes where it stopped, a new output starts
    from the beginning of the feed.
    """
    root = _out(spark, data_dir, name, out_dir)
    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{root}".encode()).hexdigest()[:16]
    return root, f"{checkpoint_root(spark)}/{name}/{tag}"


def stream_bar_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the delivery feed as a stream into the current-bar table; return the table."""
    root, checkpoint = _stream_paths(spark, "stream_bar_upsert", data_dir, out_dir)
    updates = feed_streams.current_bar_updates(
        feed_streams.feed_stream(spark, table_path(data_dir, "bar_feed"), max_files_per_trigger)
    )
    sink = feed_streams.bar_upsert_sink(f"{root}/bars")
    feed_streams.run_stream(updates, sink, checkpoint)
    return feed_streams.read_current_bars(spark, f"{root}/bars")


def stream_signal_history_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, listings_dir: str | None = None,
) -> DataFrame:
    """Keep the whole-series signal history of the universe current from the feed stream."""
    root, checkpoint = _stream_paths(spark, "stream_signal_history", data_dir, out_dir)
    updates = feed_streams.current_bar_updates(
        feed_streams.feed_stream(spark, table_path(data_dir, "bar_feed"), max_files_per_trigger)
    )
    lists = listings(spark, listings_dir or data_dir)
    sink = signals.signal_history_sink(lists, f"{root}/bars", f"{root}/history", f"{root}/states", f"{root}/staging")
    feed_streams.run_stream(updates, sink, checkpoint)
    return signals.read_signal_history(spark, f"{root}/history", f"{root}/states")


def stream_alert_events_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, listings_dir: str | None = None,
) -> DataFrame:
    """Emit and revise each run date's alerts as the feed stream delivers bars."""
    root, checkpoint = _stream_paths(spark, "stream_alert_events", data_dir, out_dir)
    updates = feed_streams.current_bar_updates(
        feed_streams.feed_stream(spark, table_path(data_dir, "bar_feed"), max_files_per_trigger)
    )
    lists = listings(spark, listings_dir or data_dir)
    sink = signals.alert_events_sink(lists, f"{root}/bars", f"{root}/alerts", f"{root}/staging")
    feed_streams.run_stream(updates, sink, checkpoint)
    alerts = feed_streams.current_rows(spark, f"{root}/alerts", signals.ALERT_KEY)
    return alerts.select("as_of", *ALERT_COLUMNS).orderBy("as_of", *screen.ALERT_ORDER)


def stream_price_sources_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse service payloads and CSV exports as they arrive; return the bars of both, the newest of each day."""
    root, checkpoint = _stream_paths(spark, "stream_price_sources", data_dir, out_dir)
    paths = [table_path(data_dir, name) for name in ("price_payloads", "price_files")]
    arrivals = prices.arrivals(spark, *paths, max_files_per_trigger)
    feed_streams.run_stream(arrivals, prices.price_sink(f"{root}/bars", f"{root}/quarantine", f"{root}/staging"), checkpoint)
    return prices.read_price_bars(spark, f"{root}/bars")

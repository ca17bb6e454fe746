"""DuckDB statements of what the jobs return, over the landed tables as views.

Each ``*_SQL`` constant is one query's result written directly from its
definition: the delivery winner by row number, exponential means as the
sequential fold ``s * d + x`` over the running list of values, rolling
means and lags as plain window functions. The constants are built from the
small helpers below so that every statement spells out the same rules.
"""

from __future__ import annotations

from barwise.functions.ema import alpha_from

RUN = "(PARTITION BY {k} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _run(key: str = "ticker") -> str:
    return RUN.format(k=key)


def ema_sql(x: str, alpha: float, ignore_na: bool = True, key: str = "ticker") -> str:
    """Adjusted exponential mean of ``x`` as a fold over the running list of values."""
    d = f"CAST({1.0 - alpha!r} AS DOUBLE)"
    w = _run(key)
    if ignore_na:
        values = f"list_filter(list({x}) OVER {w}, lambda v: v IS NOT NULL)"
        num = f"list_reduce({values}, lambda s, v: s * {d} + v, CAST(0 AS DOUBLE))"
        den = f"list_reduce(list_transform({values}, lambda v: CAST(1 AS DOUBLE)), lambda s, v: s * {d} + v, CAST(0 AS DOUBLE))"
    else:
        num = f"list_reduce(list(coalesce({x}, CAST(0 AS DOUBLE))) OVER {w}, lambda s, v: s * {d} + v, CAST(0 AS DOUBLE))"
        den = f"list_reduce(list(CASE WHEN {x} IS NULL THEN CAST(0 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END) OVER {w}, lambda s, v: s * {d} + v, CAST(0 AS DOUBLE))"
    return f"(({num}) / nullif({den}, 0.0))"


def _span(s: float) -> float:
    return alpha_from(span=s)


CURRENT_BARS = """
ranked_deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, row_id DESC) AS pick,
         count(DISTINCT row_id) OVER (PARTITION BY ticker, date) AS deliveries
  FROM bar_feed
),
current_bars AS (
  SELECT ticker, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, fetched_at, row_id, deliveries
  FROM ranked_deliveries WHERE pick = 1
)"""

LATEST_FEED_DATE = "(SELECT max(date) FROM bar_feed)"


def momentum_ctes(source: str, price: str = "close", key: str = "ticker", prefix: str = "mo", volume: bool = True) -> str:
    """CTEs ``{prefix}_final``: MACD, RSI, delta, minimum flag, signal and mean volume per series."""
    p = prefix
    mean_volume = (
        f"CAST(trunc(avg(volume) OVER (PARTITION BY {key})) AS BIGINT) AS daily_mean_volume"
        if volume else "NULL AS daily_mean_volume"
    )
    fast, slow, sig = ema_sql(price, _span(12), key=key), ema_sql(price, _span(26), key=key), ema_sql("macd", _span(9), key=key)
    return f"""
{p}_macd AS (
  SELECT *, {fast} - {slow} AS macd FROM {source}
),
{p}_signal AS (
  SELECT *, {sig} AS signal_line FROM {p}_macd
),
{p}_change AS (
  SELECT *, macd - signal_line AS macd_diff_signal,
         {price} - lag({price}) OVER (PARTITION BY {key} ORDER BY date) AS change
  FROM {p}_signal
),
{p}_gain AS (
  SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0.0 END AS gain,
            CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0.0 END AS loss
  FROM {p}_change
),
{p}_means AS (
  SELECT *,
    CASE WHEN count(gain) OVER f14 = 14 THEN avg(gain) OVER f14 END AS avg_gain,
    CASE WHEN count(loss) OVER f14 = 14 THEN avg(loss) OVER f14 END AS avg_loss
  FROM {p}_gain
  WINDOW f14 AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
{p}_rsi AS (
  SELECT *, CASE WHEN avg_gain + avg_loss <> 0 THEN round(100.0 * avg_gain / (avg_gain + avg_loss), 8) END AS rsi
  FROM {p}_means
),
{p}_final AS (
  SELECT *,
    macd_diff_signal - lag(macd_diff_signal) OVER (PARTITION BY {key} ORDER BY date) AS delta,
    CASE WHEN macd_diff_signal <= min(macd_diff_signal) OVER (PARTITION BY {key}) THEN 'below' ELSE 'above' END AS gl_min_ab_be,
    {mean_volume}
  FROM {p}_rsi
),
{p}_signals AS (
  SELECT *,
    CASE WHEN rsi < 30 AND macd_diff_signal < 0 AND delta < 0 THEN 'Buy'
         WHEN rsi < 30 AND macd_diff_signal < 0 AND delta > 0 THEN 'Sell'
         ELSE 'No signal' END AS action_signal
  FROM {p}_final
)"""


HISTORY_COLS = (
    "ticker, date, close, volume, macd, signal_line, macd_diff_signal, rsi, delta, gl_min_ab_be, "
    "action_signal, daily_mean_volume"
)
ALERT_COLS = "ticker, company_name, industry, date, close, rsi, macd, daily_mean_volume, action"


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts)


# Signal history of the screened universe for the latest feed date.
SIGNAL_HISTORY_PARTS = (
    CURRENT_BARS,
    f"""
universe AS (
  SELECT DISTINCT symbol2 AS ticker FROM listings
  WHERE symbol2 IS NOT NULL AND (industry IS NULL OR industry <> 'Mining')
),
window_bars AS (
  SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume FROM current_bars b
  WHERE b.ticker IN (SELECT ticker FROM universe)
    AND b.date BETWEEN {LATEST_FEED_DATE} - INTERVAL 365 DAY AND {LATEST_FEED_DATE}
),
kept_bars AS (
  SELECT * FROM window_bars WHERE ticker IN (SELECT ticker FROM window_bars GROUP BY ticker HAVING count(volume) > 0)
)""",
    momentum_ctes("kept_bars"),
    f"""
history AS (SELECT {HISTORY_COLS} FROM mo_signals)""",
)

DAILY_ALERT_PARTS = SIGNAL_HISTORY_PARTS + (
    f"""
latest AS (
  SELECT * FROM history h WHERE date = (SELECT max(date) FROM history x WHERE x.ticker = h.ticker)
),
alerts AS (
  SELECT l.ticker, c.company_name, c.industry, l.date, l.close, l.rsi, l.macd_diff_signal AS macd,
         l.daily_mean_volume, l.action_signal AS action
  FROM latest l LEFT JOIN listings c ON c.ticker = l.ticker
  WHERE l.rsi < 35 AND l.close > 10 AND l.daily_mean_volume > 500000 AND l.action_signal <> 'No signal'
)""",
)

SIGNAL_HISTORY_SQL = with_ctes(*SIGNAL_HISTORY_PARTS) + "\nSELECT * FROM history"

DAILY_ALERTS_SQL = with_ctes(*DAILY_ALERT_PARTS) + f"\nSELECT {ALERT_COLS} FROM alerts ORDER BY rsi, macd, ticker"

DAILY_RUN_SQL = DAILY_ALERTS_SQL

EARNINGS_SUPPRESSED_ALERTS_SQL = with_ctes(
    *DAILY_ALERT_PARTS,
    """
current_events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_period ORDER BY updated_at DESC, event_id DESC) AS pick
    FROM earnings_calendar) WHERE pick = 1
)""",
) + f"""
SELECT {ALERT_COLS} FROM alerts a
WHERE NOT EXISTS (
  SELECT 1 FROM current_events e
  WHERE upper(trim(e.ticker)) = upper(trim(a.ticker)) AND e.announce_date = a.date)
ORDER BY rsi, macd, ticker"""

RANK_ALERTS_SQL = with_ctes(*DAILY_ALERT_PARTS) + f"""
SELECT CAST(rank() OVER (ORDER BY rsi, macd, ticker) AS INTEGER) AS alert_rank, {ALERT_COLS}
FROM alerts ORDER BY alert_rank, rsi, macd, ticker"""

ALERTED_HISTORY_SQL = with_ctes(*DAILY_ALERT_PARTS) + """
SELECT * FROM history WHERE ticker IN (SELECT ticker FROM alerts)"""

WRITE_HISTORY_SQL = ALERTED_HISTORY_SQL
READ_HISTORY_SQL = ALERTED_HISTORY_SQL

DISTINCT_TICKERS_SQL = with_ctes(*DAILY_ALERT_PARTS) + "\nSELECT DISTINCT ticker FROM alerts"

LATEST_BAR_SQL = with_ctes(*DAILY_ALERT_PARTS) + "\nSELECT * FROM latest"

ENRICH_COMPANY_SQL = with_ctes(*DAILY_ALERT_PARTS) + """
SELECT l.ticker, l.date, l.close, c.company_name, c.industry
FROM latest l LEFT JOIN listings c ON c.ticker = l.ticker"""

ALERT_SCREEN_SQL = with_ctes(*SIGNAL_HISTORY_PARTS) + """
SELECT ticker, date, close, rsi, macd_diff_signal, daily_mean_volume, action_signal FROM history
WHERE rsi < 35 AND close > 10 AND daily_mean_volume > 500000 AND action_signal <> 'No signal'"""

QUARANTINE_TICKERS_SQL = with_ctes(*SIGNAL_HISTORY_PARTS[:2]) + """
SELECT u.ticker,
       CASE WHEN count(w.date) = 0 THEN 'no_rows' ELSE 'no_volume' END AS reason,
       count(w.date) AS bars
FROM universe u LEFT JOIN window_bars w ON w.ticker = u.ticker
GROUP BY u.ticker
HAVING count(w.date) = 0 OR count(w.volume) = 0"""

CHART_SERIES_SQL = with_ctes(*DAILY_ALERT_PARTS) + """,
alerted AS (
  SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date) - 1) % 20 = 0 AS tick
  FROM history WHERE ticker IN (SELECT ticker FROM alerts)
)
SELECT ticker, date, 'price_rsi' AS panel, 'close' AS series, close AS value, tick FROM alerted
UNION ALL SELECT ticker, date, 'price_rsi', 'rsi', rsi, tick FROM alerted
UNION ALL SELECT ticker, date, 'price_macd', 'close', close, tick FROM alerted
UNION ALL SELECT ticker, date, 'price_macd', 'macd', macd, tick FROM alerted
UNION ALL SELECT ticker, date, 'price_macd', 'signal_line', signal_line, tick FROM alerted"""

TICKER_REPORTS_SQL = with_ctes(*DAILY_ALERT_PARTS) + f""",
alerted AS (
  SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date) - 1) % 20 = 0 AS tick
  FROM history WHERE ticker IN (SELECT ticker FROM alerts)
),
points AS (
  SELECT ticker, date, 'price_rsi' AS panel, 'close' AS series, close AS value, tick FROM alerted
  UNION ALL SELECT ticker, date, 'price_rsi', 'rsi', rsi, tick FROM alerted
  UNION ALL SELECT ticker, date, 'price_macd', 'close', close, tick FROM alerted
  UNION ALL SELECT ticker, date, 'price_macd', 'macd', macd, tick FROM alerted
  UNION ALL SELECT ticker, date, 'price_macd', 'signal_line', signal_line, tick FROM alerted
)
SELECT {LATEST_FEED_DATE} AS run_date, ticker, date, panel, series, value, tick,
       ticker || '_' || strftime({LATEST_FEED_DATE}, '%Y-%m-%d') AS report_name
FROM points"""

ALERT_DIGEST_SQL = with_ctes(*DAILY_ALERT_PARTS) + f"""
SELECT {LATEST_FEED_DATE} AS run_date,
       'Momentum alerts for ' || strftime({LATEST_FEED_DATE}, '%Y-%m-%d') AS title,
       count(*) AS alert_count,
       coalesce(list({{'ticker': ticker, 'company_name': company_name, 'industry': industry, 'date': date,
                       'close': close, 'rsi': rsi, 'macd': macd, 'daily_mean_volume': daily_mean_volume,
                       'action': action}} ORDER BY rsi, macd, ticker, company_name NULLS FIRST, industry NULLS FIRST),
                []) AS alerts,
       coalesce(list_sort(list(DISTINCT ticker || '_' || strftime({LATEST_FEED_DATE}, '%Y-%m-%d'))), []) AS report_names
FROM alerts"""

# --- bars and indicators over whole histories ---------------------------------

MERGE_BAR_DELIVERIES_SQL = with_ctes(CURRENT_BARS) + "\nSELECT * FROM current_bars"

LOOKBACK_SQL = with_ctes(CURRENT_BARS) + f"""
SELECT ticker, date, open, high, low, close, volume FROM current_bars
WHERE date BETWEEN {LATEST_FEED_DATE} - INTERVAL 365 DAY AND {LATEST_FEED_DATE}"""

EMA_SQL = with_ctes(CURRENT_BARS) + f"""
SELECT ticker, date, {ema_sql("close", _span(12))} AS ema FROM current_bars"""

WHOLE_HISTORY_PARTS = (CURRENT_BARS, momentum_ctes("current_bars"))

MACD_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + """
SELECT ticker, date, close, macd, signal_line, macd_diff_signal FROM mo_signals"""

RSI_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + "\nSELECT ticker, date, close, rsi FROM mo_signals"

HISTOGRAM_DELTA_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + "\nSELECT ticker, date, macd_diff_signal, delta FROM mo_signals"

GLOBAL_MIN_FLAG_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + "\nSELECT ticker, date, macd_diff_signal, gl_min_ab_be FROM mo_signals"

ACTION_SIGNAL_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + """
SELECT ticker, date, rsi, macd_diff_signal, delta, action_signal FROM mo_signals"""

SCREEN_ALL_DATES_SQL = with_ctes(*WHOLE_HISTORY_PARTS) + """
SELECT ticker, date, close, rsi, macd_diff_signal, daily_mean_volume, action_signal FROM mo_signals
WHERE rsi < 35 AND close > 10 AND daily_mean_volume > 500000 AND action_signal IN ('Buy', 'Sell')"""

PRICE_CHANGE_SQL = with_ctes(CURRENT_BARS) + """,
changes AS (SELECT ticker, date, close, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change FROM current_bars)
SELECT ticker, date, close, change,
       CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0.0 END AS gain,
       CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0.0 END AS loss
FROM changes"""

ROLLING_MEAN_SQL = with_ctes(CURRENT_BARS) + """
SELECT ticker, date,
       CASE WHEN count(close) OVER f = 14 THEN avg(close) OVER f END AS rolling_mean
FROM current_bars
WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

MONEY_FLOW = """CASE WHEN high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN NULL
            WHEN high = low THEN 0.0
            ELSE ((close - low) - (high - close)) / (high - low) * volume END"""

MONEY_FLOW_SQL = with_ctes(CURRENT_BARS) + f"\nSELECT ticker, date, {MONEY_FLOW} AS money_flow FROM current_bars"

CHAIKIN_OSCILLATOR_SQL = with_ctes(
    CURRENT_BARS, f"flows AS (SELECT ticker, date, {MONEY_FLOW} AS money_flow FROM current_bars)"
) + f"""
SELECT ticker, date, money_flow,
       {ema_sql("money_flow", alpha_from(com=3), ignore_na=False)} - {ema_sql("money_flow", alpha_from(com=10), ignore_na=False)} AS ch_osc
FROM flows"""

ACCUMULATION_DISTRIBUTION_SQL = with_ctes(
    CURRENT_BARS,
    f"flows AS (SELECT ticker, date, {MONEY_FLOW} AS money_flow FROM current_bars)",
    f"lines AS (SELECT *, coalesce(sum(money_flow) OVER {_run()}, 0.0) AS ad_line FROM flows)",
) + f"""
SELECT ticker, date, money_flow, ad_line,
       {ema_sql("ad_line", alpha_from(com=3), ignore_na=False)} - {ema_sql("ad_line", alpha_from(com=10), ignore_na=False)} AS ch_osc
FROM lines"""

FEED_QUALITY_REPORT_SQL = with_ctes(CURRENT_BARS) + """,
raw AS (
  SELECT ticker, count(*) AS rows, count(*) - count(DISTINCT row_id) AS replays, count(DISTINCT date) AS bars,
         min(date) AS first_date, max(date) AS last_date, max(fetched_at) AS last_fetched_at
  FROM bar_feed GROUP BY ticker
),
cur AS (
  SELECT ticker,
         count(*) FILTER (WHERE deliveries > 1) AS revised_bars,
         count(*) FILTER (WHERE close IS NULL) AS null_close,
         count(*) FILTER (WHERE volume IS NULL) AS null_volume,
         count(*) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                            AND (high < low OR close < low OR close > high)) AS bad_range
  FROM current_bars GROUP BY ticker
)
SELECT r.ticker, r.rows, r.replays, r.bars, c.revised_bars, c.null_close, c.null_volume, c.bad_range,
       r.first_date, r.last_date, r.last_fetched_at
FROM raw r JOIN cur c USING (ticker)"""

# --- universe -----------------------------------------------------------------

READ_UNIVERSE_SQL = "SELECT ticker, symbol2, company_name, industry, exchange FROM listings"

UNIVERSE_FILTER_SQL = """
SELECT ticker, symbol2, company_name, industry, exchange FROM listings
WHERE industry IS NULL OR industry <> 'Mining'"""

UNIVERSE_BARS_SQL = with_ctes(CURRENT_BARS) + """
SELECT ticker, date, open, high, low, close, volume FROM current_bars
WHERE ticker IN (SELECT symbol2 FROM listings WHERE symbol2 IS NOT NULL AND (industry IS NULL OR industry <> 'Mining'))"""

UNIVERSE_VALIDATION_SQL = """
WITH per_ticker AS (
  SELECT l.ticker,
         count(*) AS listed,
         count(*) FILTER (WHERE l.symbol2 IS NULL) AS symbol2_missing,
         count(*) FILTER (WHERE l.symbol2 IS NOT NULL AND l.symbol2 <> l.ticker) AS symbol2_differs,
         count(*) FILTER (WHERE (l.industry IS NULL OR l.industry <> 'Mining') AND l.symbol2 IS NOT NULL
                            AND l.symbol2 NOT IN (SELECT DISTINCT ticker FROM bar_feed)) AS no_bars
  FROM listings l GROUP BY l.ticker
)
SELECT ticker, 'duplicate_ticker' AS issue, listed AS rows FROM per_ticker WHERE listed > 1
UNION ALL SELECT ticker, 'symbol2_missing', symbol2_missing FROM per_ticker WHERE symbol2_missing > 0
UNION ALL SELECT ticker, 'symbol2_differs', symbol2_differs FROM per_ticker WHERE symbol2_differs > 0
UNION ALL SELECT ticker, 'no_bars', no_bars FROM per_ticker WHERE no_bars > 0"""

MEAN_VOLUME_SQL = with_ctes(CURRENT_BARS) + f"""
SELECT ticker, CAST(trunc(avg(volume)) AS BIGINT) AS daily_mean_volume FROM current_bars
WHERE date BETWEEN {LATEST_FEED_DATE} - INTERVAL 365 DAY AND {LATEST_FEED_DATE}
GROUP BY ticker HAVING count(volume) > 0"""

ATTACH_MEAN_VOLUME_SQL = with_ctes(CURRENT_BARS) + f""",
w AS (SELECT * FROM current_bars WHERE date BETWEEN {LATEST_FEED_DATE} - INTERVAL 365 DAY AND {LATEST_FEED_DATE}),
m AS (SELECT ticker, CAST(trunc(avg(volume)) AS BIGINT) AS daily_mean_volume FROM w GROUP BY ticker HAVING count(volume) > 0)
SELECT w.ticker, w.date, w.close, w.volume, m.daily_mean_volume FROM w JOIN m USING (ticker)"""

DELIVERY_DAY_SQL = """
SELECT CAST(d AS DATE) AS run_date, CAST(isodow(d) - 1 AS INTEGER) AS weekday, true AS deliver
FROM range((SELECT min(date) FROM bar_feed), (SELECT max(date) FROM bar_feed) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"""

# --- research -------------------------------------------------------------------

RESEARCH_PARTS = (
    CURRENT_BARS,
    """
series AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS n
  FROM current_bars WHERE close IS NOT NULL
),
fit AS (
  SELECT ticker, coalesce(regr_slope(close, n), 0.0) AS slope, avg(n) AS mean_n, avg(close) AS mean_close, count(*) AS bars
  FROM series GROUP BY ticker
),
detrended AS (
  SELECT s.*, f.mean_close - f.slope * f.mean_n + f.slope * s.n AS trend,
         s.close - (f.mean_close - f.slope * f.mean_n + f.slope * s.n) AS detrended_price
  FROM series s JOIN fit f USING (ticker)
),
adjusted AS (
  SELECT *, detrended_price + abs(min(detrended_price) OVER (PARTITION BY ticker)) AS detrended_price_adj FROM detrended
)""",
    momentum_ctes("adjusted", price="detrended_price_adj", prefix="dt", volume=False),
    """
features AS (
  SELECT *,
    detrended_price_adj - lag(detrended_price_adj) OVER (PARTITION BY ticker ORDER BY date) AS reward,
    CASE WHEN macd_diff_signal IS NULL OR macd_diff_signal = 0 OR rsi IS NULL OR rsi >= 100 OR rsi < 0 THEN NULL
         ELSE (CASE WHEN rsi < 25 THEN 'RSI<25' WHEN rsi < 50 THEN 'RSI<50' WHEN rsi < 75 THEN 'RSI<75' ELSE 'RSI<100' END)
              || (CASE WHEN macd_diff_signal < 0 THEN ' & MACD < 0' ELSE ' & MACD > 0' END) END AS state
  FROM dt_rsi
),
steps AS (
  SELECT *, n - 15 AS step,
    CASE WHEN state IS NOT NULL THEN row_number() OVER (PARTITION BY ticker, state ORDER BY date) END AS visit
  FROM features WHERE n >= 16
),
decisions AS (
  SELECT s.ticker, s.date, s.state, a.action, s.reward, s.close AS price, a.action_choice,
         CASE WHEN s.state IS NOT NULL THEN 0.9 * pow(0.975, s.visit - 1) END AS epsilon
  FROM steps s LEFT JOIN trade_actions a ON a.ticker = s.ticker AND a.date = s.date
),
q_cells AS (
  SELECT ticker, state, action,
         list_reduce(list(reward ORDER BY date), lambda q, r: q + CAST(0.8 AS DOUBLE) * (r + CAST(0.5 AS DOUBLE) * q),
                     CAST(0 AS DOUBLE)) AS q,
         count(*) AS updates
  FROM decisions WHERE state IS NOT NULL AND action IN ('B', 'S', 'H')
  GROUP BY ticker, state, action
),
state_list AS (
  SELECT ['RSI<25 & MACD < 0', 'RSI<25 & MACD > 0', 'RSI<50 & MACD < 0', 'RSI<50 & MACD > 0',
          'RSI<75 & MACD < 0', 'RSI<75 & MACD > 0', 'RSI<100 & MACD < 0', 'RSI<100 & MACD > 0'] AS states
),
q_grid AS (
  SELECT s.ticker, s.state,
         coalesce(max(q) FILTER (WHERE c.action = 'B'), CAST(0 AS DOUBLE)) AS "B",
         coalesce(max(q) FILTER (WHERE c.action = 'S'), CAST(0 AS DOUBLE)) AS "S",
         coalesce(max(q) FILTER (WHERE c.action = 'H'), CAST(0 AS DOUBLE)) AS "H"
  FROM (SELECT ticker, unnest(states) AS state FROM (SELECT DISTINCT ticker FROM q_cells), state_list) s
  LEFT JOIN q_cells c ON c.ticker = s.ticker AND c.state = s.state
  GROUP BY s.ticker, s.state
),
policy AS (
  SELECT ticker, state,
         CASE WHEN "B" >= "S" AND "B" >= "H" THEN 'B' WHEN "S" >= "H" THEN 'S' ELSE 'H' END AS best_action,
         "B" = "S" AND "S" = "H" AS all_tied
  FROM q_grid
)""",
)

LINEAR_TREND_SQL = with_ctes(*RESEARCH_PARTS[:2]) + """
SELECT ticker, slope, mean_close - slope * mean_n AS intercept, bars FROM fit"""

DETREND_SQL = with_ctes(*RESEARCH_PARTS[:2]) + """
SELECT ticker, date, close, trend, detrended_price, detrended_price_adj FROM adjusted"""

DETRENDED_INDICATORS_SQL = with_ctes(*RESEARCH_PARTS[:3]) + """
SELECT ticker, date, detrended_price_adj, rsi, macd, signal_line, macd_diff_signal FROM dt_rsi"""

STEP_REWARD_SQL = with_ctes(*RESEARCH_PARTS[:2]) + """
SELECT ticker, date, reward FROM (
  SELECT ticker, date, n, detrended_price_adj - lag(detrended_price_adj) OVER (PARTITION BY ticker ORDER BY date) AS reward
  FROM adjusted) WHERE n >= 1"""

MARKET_STATE_SQL = with_ctes(*RESEARCH_PARTS) + "\nSELECT ticker, date, rsi, macd_diff_signal, state FROM features"

TRIM_WARMUP_SQL = with_ctes(*RESEARCH_PARTS) + "\nSELECT ticker, date, step FROM steps"

STATE_VISIT_DECAY_SQL = with_ctes(*RESEARCH_PARTS) + """
SELECT ticker, date, state, visit, 0.9 * pow(0.975, visit - 1) AS epsilon FROM steps WHERE state IS NOT NULL"""

EPSILON_TABLE_SQL = with_ctes(*RESEARCH_PARTS) + """,
visits AS (SELECT ticker, state, count(*) AS visits FROM steps WHERE state IS NOT NULL GROUP BY ticker, state)
SELECT s.ticker, s.state, coalesce(v.visits, 0) AS visits, 0.9 * pow(0.975, coalesce(v.visits, 0)) AS epsilon
FROM (SELECT ticker, unnest(states) AS state FROM (SELECT DISTINCT ticker FROM visits), state_list) s
LEFT JOIN visits v ON v.ticker = s.ticker AND v.state = s.state"""

DECISION_FEATURES_SQL = with_ctes(*RESEARCH_PARTS) + "\nSELECT * FROM decisions"

Q_VALUES_SQL = with_ctes(*RESEARCH_PARTS) + "\nSELECT * FROM q_cells"

Q_TABLE_SQL = with_ctes(*RESEARCH_PARTS) + '\nSELECT ticker, state, "B", "S", "H" FROM q_grid'

GREEDY_POLICY_SQL = with_ctes(*RESEARCH_PARTS) + "\nSELECT * FROM policy"

RESEARCH_RUN_SQL = GREEDY_POLICY_SQL


def statements() -> dict[str, str]:
    """Query name -> SQL for every ``*_SQL`` constant of this module."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }


# --- streams: final tables after the whole feed is consumed ---------------------

STREAM_BAR_UPSERT_SQL = MERGE_BAR_DELIVERIES_SQL

STREAM_SIGNAL_HISTORY_SQL = with_ctes(
    CURRENT_BARS,
    """
universe AS (
  SELECT DISTINCT symbol2 AS ticker FROM listings
  WHERE symbol2 IS NOT NULL AND (industry IS NULL OR industry <> 'Mining')
),
kept_bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM current_bars
  WHERE ticker IN (SELECT ticker FROM universe)
    AND ticker IN (SELECT ticker FROM current_bars GROUP BY ticker HAVING count(volume) > 0)
)""",
    momentum_ctes("kept_bars"),
) + f"\nSELECT {HISTORY_COLS} FROM mo_signals"

# --- landed price sources -------------------------------------------------------

# A literal NaN is not JSON to DuckDB; it reads as null, which is what a NaN price becomes.
PAYLOAD_PARTS = (
    """
payload_text AS (
  SELECT *, replace(payload, 'NaN', 'null') AS j FROM price_payloads
),
payload_arrays AS (
  SELECT payload_id, symbol, status, fetched_at,
         CASE WHEN json_valid(j) AND json_type(j) = 'ARRAY'
              THEN from_json(j, '[{"date":"VARCHAR","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volume":"BIGINT"}]')
         END AS recs
  FROM payload_text
),
payload_records AS (
  SELECT payload_id, symbol, status, fetched_at,
         CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position, unnest(recs) AS r
  FROM payload_arrays WHERE status = 200 AND recs IS NOT NULL
),
parsed_records AS (
  SELECT payload_id, symbol, fetched_at, position, r.date AS raw_date,
         CAST(try_strptime(r.date, '%Y-%m-%dT%H:%M:%S.%gZ') AS DATE) AS date,
         r.open AS open, r.high AS high, r.low AS low, r.close AS close, r.volume AS volume
  FROM payload_records
),
payload_checks AS (
  SELECT a.payload_id, a.symbol, a.status, a.fetched_at,
         CAST(len(a.recs) AS BIGINT) AS records,
         CASE WHEN a.status <> 200 THEN 'status'
              WHEN a.recs IS NULL THEN 'unparseable'
              WHEN len(a.recs) = 0 THEN 'empty'
              WHEN EXISTS (SELECT 1 FROM parsed_records p WHERE p.payload_id = a.payload_id AND p.date IS NULL) THEN 'bad_date'
         END AS reason
  FROM payload_arrays a
),
json_bars AS (
  SELECT ticker, date, open, high, low, close, volume, payload_id, fetched_at FROM (
    SELECT p.symbol AS ticker, p.date, p.open, p.high, p.low, p.close, p.volume, p.payload_id, p.fetched_at,
           row_number() OVER (PARTITION BY p.symbol, p.date ORDER BY p.fetched_at DESC, p.payload_id DESC, p.position DESC) AS pick
    FROM parsed_records p JOIN payload_checks v ON v.payload_id = p.payload_id AND v.reason IS NULL)
  WHERE pick = 1
)""",
)

PARSE_BAR_DATE_SQL = with_ctes(*PAYLOAD_PARTS) + """
SELECT payload_id, position, raw_date, date, date IS NOT NULL AS ok FROM parsed_records"""

PAYLOAD_REJECTS_SQL = with_ctes(*PAYLOAD_PARTS) + """
SELECT payload_id, symbol, status, reason, records FROM payload_checks WHERE reason IS NOT NULL"""

BARS_FROM_JSON_SQL = with_ctes(*PAYLOAD_PARTS) + "\nSELECT * FROM json_bars"

CSV_PARTS = (
    """
csv_files AS (
  SELECT upper(regexp_replace(file_name, '\\.[cC][sS][vV]$', '')) AS ticker, file_id, modified_at,
         string_split(content, chr(10)) AS lines
  FROM price_files
),
csv_headers AS (
  SELECT *, string_split(regexp_replace(lines[1], chr(13) || '$', ''), ',') AS header FROM csv_files
),
csv_lines AS (
  SELECT ticker, file_id, modified_at, header,
         generate_subscripts(lines, 1) AS line_number, unnest(lines) AS raw
  FROM csv_headers
),
csv_fields AS (
  SELECT ticker, file_id, modified_at, header, line_number, string_split(regexp_replace(raw, chr(13) || '$', ''), ',') AS f
  FROM csv_lines WHERE line_number > 1 AND regexp_replace(raw, chr(13) || '$', '') <> ''
),
csv_values AS (
  SELECT ticker, file_id, modified_at, line_number,
         CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(nullif(nullif(f[list_position(header, 'Open')], ''), 'null') AS DOUBLE) AS open,
         TRY_CAST(nullif(nullif(f[list_position(header, 'High')], ''), 'null') AS DOUBLE) AS high,
         TRY_CAST(nullif(nullif(f[list_position(header, 'Low')], ''), 'null') AS DOUBLE) AS low,
         TRY_CAST(nullif(nullif(f[list_position(header, 'Close')], ''), 'null') AS DOUBLE) AS close,
         TRY_CAST(nullif(nullif(f[list_position(header, 'Volume')], ''), 'null') AS BIGINT) AS volume
  FROM csv_fields
),
csv_bars AS (
  SELECT ticker, date, open, high, low, close, volume, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY modified_at DESC, file_id DESC, line_number DESC) AS pick
    FROM csv_values WHERE date IS NOT NULL)
  WHERE pick = 1
)""",
)

READ_PRICE_CSV_SQL = with_ctes(*CSV_PARTS) + "\nSELECT * FROM csv_bars"

STACK_SERIES_SQL = with_ctes(*PAYLOAD_PARTS, *CSV_PARTS) + """
SELECT 'json' AS source, ticker, date, open, high, low, close, volume, payload_id, fetched_at, CAST(NULL AS BIGINT) AS file_id
FROM json_bars
UNION ALL
SELECT 'csv', ticker, date, open, high, low, close, volume, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), file_id
FROM csv_bars"""

# Chart data of the most recently delivered ticker over its lookback window.
CHART_ON_DEMAND_SQL = with_ctes(
    CURRENT_BARS,
    f"""
chosen AS (
  SELECT ticker FROM bar_feed ORDER BY fetched_at DESC, ticker DESC LIMIT 1
),
window_bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM current_bars
  WHERE ticker = (SELECT ticker FROM chosen)
    AND date BETWEEN {LATEST_FEED_DATE} - INTERVAL 365 DAY AND {LATEST_FEED_DATE}
)""",
    momentum_ctes("window_bars"),
    """
ticked AS (
  SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date) - 1) % 20 = 0 AS tick FROM mo_signals
)""",
) + """
SELECT ticker, date, 'price_rsi' AS panel, 'close' AS series, close AS value, tick FROM ticked
UNION ALL SELECT ticker, date, 'price_rsi', 'rsi', rsi, tick FROM ticked
UNION ALL SELECT ticker, date, 'price_macd', 'close', close, tick FROM ticked
UNION ALL SELECT ticker, date, 'price_macd', 'macd', macd, tick FROM ticked
UNION ALL SELECT ticker, date, 'price_macd', 'signal_line', signal_line, tick FROM ticked"""

"""Research features per ticker: linear trend, detrended price, indicators on it,
step reward, market state, warm-up trim and visit-decayed exploration rate.

A research series is a ticker's current bars with a non-null close,
numbered ``n = 0, 1, ...`` by date over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.indicators import with_macd, with_rsi

WARMUP_BARS = 15
FIRST_STEP = WARMUP_BARS + 1
EPSILON_START = 0.9
EPSILON_DECAY = 0.975

# The eight market states: RSI band by MACD histogram sign.
RSI_BANDS = ["RSI<25", "RSI<50", "RSI<75", "RSI<100"]
STATES = [f"{band} & MACD {sign} 0" for band in RSI_BANDS for sign in ("<", ">")]



def _by_ticker():
    return Window.partitionBy("ticker")


def _by_date():
    return Window.partitionBy("ticker").orderBy("date")


def research_series(bars: DataFrame) -> DataFrame:
    """Bars with a close, numbered n = 0, 1, ... per ticker by date."""
    priced = bars.filter(F.col("close").isNotNull()).select("ticker", "date", "close")
    return priced.withColumn("n", (F.row_number().over(_by_date()) - 1).cast("long"))


def with_trend(series: DataFrame) -> DataFrame:
    """Add least-squares ``slope`` and ``intercept`` of close on n, and ``bars``, per ticker.

    Window aggregates over the whole series, so the fit looks ahead and no
    join back is needed. A single bar gives slope 0 and its close.
    """
    slope = F.coalesce(F.regr_slope("close", "n").over(_by_ticker()), F.lit(0.0))
    mean_n = F.avg("n").over(_by_ticker())
    mean_close = F.avg("close").over(_by_ticker())
    return (
        series.withColumn("slope", slope)
        .withColumn("intercept", mean_close - F.col("slope") * mean_n)
        .withColumn("bars", F.count(F.lit(1)).over(_by_ticker()))
    )


def linear_trend(series: DataFrame) -> DataFrame:
    """One row per ticker: slope, intercept and number of bars of the fit."""
    fit = series.groupBy("ticker").agg(
        F.coalesce(F.regr_slope("close", "n"), F.lit(0.0)).alias("slope"),
        F.avg("n").alias("mean_n"),
        F.avg("close").alias("mean_close"),
        F.count(F.lit(1)).alias("bars"),
    )
    return fit.select(
        "ticker", "slope", (F.col("mean_close") - F.col("slope") * F.col("mean_n")).alias("intercept"), "bars"
    )


def detrend(series: DataFrame) -> DataFrame:
    """Add ``trend``, ``detrended_price`` and ``detrended_price_adj`` (shifted so its minimum is 0)."""
    out = with_trend(series)
    out = out.withColumn("trend", F.col("intercept") + F.col("slope") * F.col("n"))
    out = out.withColumn("detrended_price", F.col("close") - F.col("trend"))
    low = F.min("detrended_price").over(_by_ticker())
    return out.withColumn("detrended_price_adj", F.col("detrended_price") + F.abs(low))


def detrended_indicators(detrended: DataFrame) -> DataFrame:
    """RSI and MACD on the detrended, shifted price of the research series."""
    out = with_macd(detrended, price="detrended_price_adj")
    return with_rsi(out, price="detrended_price_adj")


def _direction(column: str):
    """'down', 'up' or 'flat' against the mean of the three rows before; null unless all four values exist."""
    before = _by_date().rowsBetween(-3, -1)
    gap = F.round(F.col(column) - F.when(F.count(column).over(before) == 3, F.avg(column).over(before)), 8)
    return F.when(gap < 0, "down").when(gap > 0, "up").when(gap == 0, "flat")


def indicator_trend(indicators: DataFrame) -> DataFrame:
    """Direction of the MACD histogram and of RSI on each bar."""
    return indicators.select(
        "ticker", "date", "macd_diff_signal", "rsi",
        _direction("macd_diff_signal").alias("macd_direction"), _direction("rsi").alias("rsi_direction"),
    )


def with_step_reward(df: DataFrame) -> DataFrame:
    """Add ``reward``: change of the detrended price from the previous bar (null on n = 0)."""
    return df.withColumn("reward", F.col("detrended_price_adj") - F.lag("detrended_price_adj").over(_by_date()))


def market_state_column(rsi: str = "rsi", hist: str = "macd_diff_signal"):
    """One of the eight states, or null for RSI missing or >= 100 and a zero or missing histogram."""
    r, h = F.col(rsi), F.col(hist)
    band = (
        F.when(r < 0, None)
        .when(r < 25, "RSI<25")
        .when(r < 50, "RSI<50")
        .when(r < 75, "RSI<75")
        .when(r < 100, "RSI<100")
    )
    sign = F.when(h < 0, " & MACD < 0").when(h > 0, " & MACD > 0")
    return F.concat(band, sign)


def with_market_state(df: DataFrame) -> DataFrame:
    return df.withColumn("state", market_state_column())


def trim_warmup(df: DataFrame) -> DataFrame:
    """Step rows: n >= 16 (15 warm-up bars dropped, the next bar starts no step), ``step = n - 15``."""
    return df.filter(F.col("n") >= FIRST_STEP).withColumn("step", (F.col("n") - WARMUP_BARS).cast("long"))


def with_visit_decay(steps: DataFrame) -> DataFrame:
    """Add ``visit`` (1, 2, ... per ticker and state by date) and ``epsilon`` = 0.9 * 0.975^(visit - 1).

    Rows with a null state get null for both. The rate is the one before
    this visit's own decay.
    """
    w = Window.partitionBy("ticker", "state").orderBy("date")
    visit = F.when(F.col("state").isNotNull(), F.row_number().over(w).cast("long"))
    epsilon = F.lit(EPSILON_START) * F.pow(F.lit(EPSILON_DECAY), F.col("visit") - 1)
    return steps.withColumn("visit", visit).withColumn("epsilon", epsilon)


def research_features(bars: DataFrame) -> DataFrame:
    """Every research bar with detrended price, indicators, reward and state (before trimming)."""
    out = detrended_indicators(detrend(research_series(bars)))
    return with_market_state(with_step_reward(out))


def state_visit_decay(features: DataFrame) -> DataFrame:
    steps = trim_warmup(features).filter(F.col("state").isNotNull())
    return with_visit_decay(steps).select("ticker", "date", "state", "visit", "epsilon")


def ticker_states(tickers: DataFrame) -> DataFrame:
    """Each ticker paired with each of the eight states (an explode, not a join)."""
    return tickers.select("ticker", F.explode(F.array(*[F.lit(s) for s in STATES])).alias("state"))


def epsilon_table(visits: DataFrame) -> DataFrame:
    """Exploration rate per ticker and state after all visits: 0.9 * 0.975^visits, 0.9 when unvisited."""
    counts = visits.groupBy("ticker", "state").agg(F.count(F.lit(1)).alias("visits"))
    grid = ticker_states(counts.select("ticker").distinct())
    out = grid.join(counts, ["ticker", "state"], "left").withColumn("visits", F.coalesce("visits", F.lit(0)).cast("long"))
    return out.withColumn("epsilon", F.lit(EPSILON_START) * F.pow(F.lit(EPSILON_DECAY), F.col("visits"))).select(
        "ticker", "state", "visits", "epsilon"
    )


def decision_log(features: DataFrame, actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Step rows with state, reward, price and epsilon, left-joined to the logged actions.

    The join is exact on ticker and date; a date logged twice gives two rows.
    """
    return decision_log_from_steps(with_visit_decay(trim_warmup(features)), actions, partitions)


def decision_log_from_steps(steps: DataFrame, actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """The decision log from step rows that already carry state, reward, close and epsilon.

    With ``partitions`` so many tasks join steps and actions, which bounds what
    each of them sorts. Without it Spark's settings decide.
    """
    steps = steps.select("ticker", "date", "state", "reward", "close", "epsilon")
    logged = actions.select("ticker", "date", "action", "action_choice")
    if partitions:
        steps, logged = (rows.repartition(partitions, "ticker", "date") for rows in (steps, logged))
    joined = steps.join(logged, ["ticker", "date"], "left")
    return joined.select(
        "ticker", "date", "state", "action", "reward", F.col("close").alias("price"), "action_choice", "epsilon"
    )

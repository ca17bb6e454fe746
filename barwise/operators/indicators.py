"""Momentum indicators per ticker and bar: MACD, RSI, histogram change, minimum flag,
signals, money flow and the Chaikin oscillator.

Each function adds columns to a frame of bars that is unique in
(``key``, ``order``). All windows partition by the ticker, so a chain of
indicators shares one shuffle and runs as local sorts and window scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_list
from barwise.functions.ema import alpha_from, with_emas
from barwise.operators.bars import rolling_mean_column, with_price_change

# A signal needs an RSI below this.
OVERSOLD = 30.0


def with_macd(
    df: DataFrame,
    price: str = "close",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    key: str | Sequence[str] = "ticker",
    order: str = "date",
    keep_block: str | None = None,
) -> DataFrame:
    """Add ``macd`` (fast minus slow mean), ``signal_line`` and ``macd_diff_signal``.

    Means are adjusted exponential means by span with nulls not ageing the
    weights. There is no warm-up: on the first priced bar all three are 0.
    The MACD line has no null after its first value, so the signal line is
    positioned by row number, taken in the same pass as the price positions.
    """
    keys = as_list(key)
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    out = df.withColumn("__macd_row", rn)
    out = with_emas(
        out, price, {"__ema_fast": alpha_from(span=fast), "__ema_slow": alpha_from(span=slow)},
        ignore_na=True, key=keys, order=order,
    )
    out = out.withColumn("macd", F.col("__ema_fast") - F.col("__ema_slow")).drop("__ema_fast", "__ema_slow")
    out = with_emas(
        out, "macd", {"signal_line": alpha_from(span=signal)}, ignore_na=True, key=keys, order=order,
        row_positions="__macd_row", keep_block=keep_block,
    )
    return out.withColumn("macd_diff_signal", F.col("macd") - F.col("signal_line")).drop("__macd_row")


def with_rsi(
    df: DataFrame,
    price: str = "close",
    periods: int = 14,
    decimals: int = 8,
    key: str | Sequence[str] = "ticker",
    order: str = "date",
) -> DataFrame:
    """Add ``rsi`` = 100 * mean gain / (mean gain + mean loss) over ``periods`` bars.

    Simple means (not Wilder smoothing), null unless all ``periods`` changes
    exist, so the first value is on bar ``periods + 1``. Only gains give
    100, only losses 0, a flat window null. Rounded to ``decimals`` so that
    threshold tests do not depend on summation order.
    """
    out = with_price_change(df, price, key, order)
    gain = rolling_mean_column("gain", periods, key, order)
    loss = rolling_mean_column("loss", periods, key, order)
    out = out.withColumn("__avg_gain", gain).withColumn("__avg_loss", loss)
    total = F.col("__avg_gain") + F.col("__avg_loss")
    rsi = F.when(total != 0, F.round(F.lit(100.0) * F.col("__avg_gain") / total, decimals))
    return out.withColumn("rsi", rsi).drop("change", "gain", "loss", "__avg_gain", "__avg_loss")


def with_histogram_delta(
    df: DataFrame, hist: str = "macd_diff_signal", key: str | Sequence[str] = "ticker", order: str | Sequence[str] = "date"
) -> DataFrame:
    """Add ``delta``: the histogram minus that of the ticker's previous bar."""
    w = Window.partitionBy(*as_list(key)).orderBy(*as_list(order))
    return df.withColumn("delta", F.col(hist) - F.lag(hist).over(w))


def with_global_min_flag(df: DataFrame, hist: str = "macd_diff_signal", key: str | Sequence[str] = "ticker") -> DataFrame:
    """Add ``gl_min_ab_be``: 'below' on bars at the series minimum of the histogram, else 'above'.

    The minimum is taken over the whole series in the frame, later bars
    included; a null histogram is 'above'.
    """
    low = F.min(hist).over(Window.partitionBy(*as_list(key)))
    return df.withColumn("gl_min_ab_be", F.when(F.col(hist) <= low, "below").otherwise("above"))


def action_signal_column(rsi: str = "rsi", hist: str = "macd_diff_signal", delta: str = "delta", oversold: float = OVERSOLD):
    """'Buy' when oversold with a negative, falling histogram; 'Sell' when it is rising."""
    setup = (F.col(rsi) < oversold) & (F.col(hist) < 0)
    return (
        F.when(setup & (F.col(delta) < 0), "Buy")
        .when(setup & (F.col(delta) > 0), "Sell")
        .otherwise("No signal")
    )


def with_action_signal(df: DataFrame, oversold: float = OVERSOLD) -> DataFrame:
    return df.withColumn("action_signal", action_signal_column(oversold=oversold))


def with_mean_volume(df: DataFrame, volume: str = "volume", key: str | Sequence[str] = "ticker") -> DataFrame:
    """Add ``daily_mean_volume``: the mean of the series' volumes, truncated to a whole number."""
    return df.withColumn("daily_mean_volume", F.avg(volume).over(Window.partitionBy(*as_list(key))).cast("long"))


def with_momentum(df: DataFrame, price: str = "close", key: str | Sequence[str] = "ticker", order: str = "date") -> DataFrame:
    """MACD, RSI, histogram change, minimum flag and action signal in one chain.

    Ordered so that the chain needs three local sorts per partition: RSI
    with the price positions, the price means, and the signal line with the
    histogram change (ordered by the signal line's block, then date, which
    is the date order).
    """
    out = with_rsi(df, price, key=key, order=order)
    out = with_macd(out, price, key=key, order=order, keep_block="__signal_block")
    out = with_histogram_delta(out, key=key, order=["__signal_block", order]).drop("__signal_block")
    out = with_global_min_flag(out, key=key)
    return with_action_signal(out)


def money_flow_column(high: str = "high", low: str = "low", close: str = "close", volume: str = "volume"):
    """((close - low) - (high - close)) / (high - low) * volume.

    0 on a flat bar (high equals low); null when any input is null.
    """
    h, lo, c, v = F.col(high), F.col(low), F.col(close), F.col(volume)
    missing = h.isNull() | lo.isNull() | c.isNull() | v.isNull()
    return F.when(missing, F.lit(None).cast("double")).when(h == lo, F.lit(0.0)).otherwise(
        ((c - lo) - (h - c)) / (h - lo) * v
    )


def with_chaikin(
    df: DataFrame,
    fast_com: float = 3,
    slow_com: float = 10,
    cumulative: bool = False,
    key: str | Sequence[str] = "ticker",
    order: str = "date",
) -> DataFrame:
    """Add ``money_flow`` and ``ch_osc`` = EMA(com fast) - EMA(com slow) of the flow.

    The means let null flows age the weights. With ``cumulative`` the
    oscillator runs on ``ad_line``, the running sum of the flow from the
    first bar (a null flow adds nothing).
    """
    out = df.withColumn("money_flow", money_flow_column())
    source = "money_flow"
    if cumulative:
        run = Window.partitionBy(*as_list(key)).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("ad_line", F.coalesce(F.sum("money_flow").over(run), F.lit(0.0)))
        source = "ad_line"
    out = with_emas(
        out, source, {"__ch_fast": alpha_from(com=fast_com), "__ch_slow": alpha_from(com=slow_com)},
        ignore_na=False, key=key, order=order,
    )
    return out.withColumn("ch_osc", F.col("__ch_fast") - F.col("__ch_slow")).drop("__ch_fast", "__ch_slow")

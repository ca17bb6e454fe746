"""What signals and logged decisions were worth: alert outcomes, moves on announcement days, trade gains, next trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import time_then_id_key
from barwise.operators.earnings import current_events, normalized_ticker

HORIZONS = (1, 5, 20)


def _by_date():
    return Window.partitionBy("ticker").orderBy("date")


def _so_far():
    return _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def alert_outcomes(alerts: DataFrame, bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Returns after alerts (ticker, date, action), per action and number of bars ahead.

    A return is missing when the later bar does not exist or has no close.
    It is not turned round for Sell.
    """
    ahead = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(_by_date()).alias("later")) for h in horizons])
    found = bars.select("ticker", "date", "close", ahead.alias("ahead")).join(alerts.distinct(), ["ticker", "date"])
    rows = found.select("action", "close", F.inline("ahead"))
    return rows.groupBy("action", "horizon").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("later").alias("measured"),
        F.avg(F.col("later") / F.col("close") - 1).alias("mean_return"),
        F.avg((F.col("later") > F.col("close")).cast("double")).alias("up_share"),
    )


def earnings_moves(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean absolute one-bar move per ticker on bars that an announcement hits, and on the others.

    An announcement hits the first bar on or after its date, or after it when
    it came after the close. Tickers match trimmed and upper-cased.
    """
    events = current_events(calendar.withColumn("ticker", normalized_ticker(F.col("ticker"))))
    known = F.when(F.col("timing") == "after_close", F.date_add("announce_date", 1)).otherwise(F.col("announce_date"))
    days = events.groupBy(F.col("ticker").alias("__key")).agg(F.collect_set(known).alias("__known"))
    before, last_day = F.lag("close").over(_by_date()), F.lag("date").over(_by_date())
    moves = bars.select(
        "ticker", "date", F.when(before != 0, F.abs(F.col("close") / before - 1)).alias("move"), last_day.alias("last_day")
    ).filter(F.col("move").isNotNull())
    moves = moves.join(days, normalized_ticker(F.col("ticker")) == F.col("__key"))
    hit = F.exists("__known", lambda day: (day <= F.col("date")) & (day > F.col("last_day")))
    moves = moves.select("ticker", "move", hit.alias("hit"))
    return moves.groupBy("ticker").agg(
        F.count_if("hit").alias("announcement_days"),
        F.avg(F.when(F.col("hit"), F.col("move"))).alias("announcement_move"),
        F.count_if(~F.col("hit")).alias("other_days"),
        F.avg(F.when(~F.col("hit"), F.col("move"))).alias("other_move"),
    ).filter("announcement_days > 0")


def trade_gains(actions: DataFrame, bars: DataFrame, partitions: int | None = None) -> DataFrame:
    """Shares, cash and gain per ticker and logged date; nothing is sold that is not held.

    'B' buys and 'S' sells one share at the date's close. The holding is the
    running sum of the steps less its lowest value below zero so far, which is
    what remains when sales without a share are left out. Closes and actions are
    dealt out together, once, by ticker, to ``partitions`` tasks (default: Spark's
    setting).
    """
    order = time_then_id_key("logged_at", "action_id")
    logged = actions.withColumn("__order", order).groupBy("ticker", "date").agg(
        F.max_by("action", "__order").alias("action"), F.lit(True).alias("logged")
    )
    days = bars.select("ticker", "date", "close").unionByName(logged, allowMissingColumns=True)
    days = days.repartition(*([partitions] if partitions else []), "ticker")
    # A day has at most one bar and one action.
    days = days.groupBy("ticker", "date").agg(F.max("close").alias("close"), F.max("action").alias("action"), F.max("logged").alias("logged"))
    days = days.withColumn("__any", F.max("logged").over(Window.partitionBy("ticker"))).filter("__any").drop("__any")
    step = F.when(F.col("close").isNull(), 0).when(F.col("action") == "B", 1).when(F.col("action") == "S", -1).otherwise(0)
    days = days.withColumn("__sum", F.sum(step).over(_so_far()))
    days = days.withColumn("shares", F.col("__sum") - F.least(F.min("__sum").over(_so_far()), F.lit(0)))
    days = days.withColumn("__bought", F.col("shares") - F.lag("shares", 1, 0).over(_by_date()))
    days = days.withColumn("cash", F.coalesce(F.sum(-F.col("__bought") * F.col("close")).over(_so_far()), F.lit(0.0)))
    days = days.withColumn("__price", F.last("close", ignorenulls=True).over(_so_far()))
    gain = F.when(F.col("shares") == 0, F.col("cash")).otherwise(F.col("cash") + F.col("shares") * F.col("__price"))
    return days.filter("logged").select(
        "ticker", "date", "action", "shares", F.round("cash", 6).alias("cash"), F.round(gain, 6).alias("gain")
    )


def next_trades(table: DataFrame, states: DataFrame, gains: DataFrame) -> DataFrame:
    """The best allowed action of each ticker of the Q table in its latest state; 'S' needs a share.

    Null without a state, and where all three values are equal.
    """
    latest = states.groupBy("ticker").agg(F.max("date").alias("date"), F.max_by("state", "date").alias("state"))
    held = gains.groupBy("ticker").agg(F.max_by("shares", "date").alias("shares"))
    now = table.select("ticker").distinct().join(latest, "ticker", "left").join(held, "ticker", "left")
    b, s, h = F.col("B"), F.col("S"), F.col("H")
    sell = F.when(F.col("shares") > 0, s).otherwise(F.lit(float("-inf")))
    best = F.when((b >= sell) & (b >= h), "B").when(sell >= h, "S").otherwise("H")
    learned = F.col("state").isNotNull() & ~((b == s) & (s == h))
    return now.join(table, ["ticker", "state"], "left").select("ticker", "date", "state", "shares", F.when(learned, best).alias("action"))

"""Current bars from the delivery feed, the lookback window and per-bar price changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_list, nan_to_null, time_then_id_key
from barwise.schemas import BAR_COLUMNS, CURRENT_BAR_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]
# Tasks that merge deliveries or go along whole series get about so many rows, however large the feed.
ROWS_PER_PARTITION = 200_000


def partitions_for(feed: DataFrame) -> int:
    """Number of partitions for the feed's deliveries or bars. Of a table as it is stored, only the metadata is read."""
    return max(feed.sparkSession.sparkContext.defaultParallelism, -(-feed.count() // ROWS_PER_PARTITION))


def merge_bar_deliveries(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One current bar per (ticker, date): the latest delivery wins.

    The winner has the latest ``fetched_at``; among equal ``fetched_at`` the
    larger ``row_id`` wins (rows sharing a ``row_id`` are identical replays).
    Prices and volume come from the winner with NaN turned into null;
    ``deliveries`` counts the distinct ``row_id`` values of the key.

    With ``partitions`` the deliveries are dealt out once, by ticker and date,
    to so many tasks, which bounds what each of them holds. Without it Spark's
    settings decide.
    """
    dealt = feed.repartition(partitions, "ticker", "date") if partitions else feed
    ranked = dealt.withColumn("__delivery_order", delivery_order())
    merged = ranked.groupBy("ticker", "date").agg(
        *[F.max_by(c, "__delivery_order").alias(c) for c in PRICE_COLUMNS + ["volume", "fetched_at", "row_id"]],
        F.count_distinct("row_id").alias("deliveries"),
    )
    return merged.select(
        "ticker",
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "fetched_at",
        "row_id",
        "deliveries",
    ).select(*CURRENT_BAR_COLUMNS)


def merged_with_ids(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Like ``merge_bar_deliveries``, with the distinct delivery ids of each bar (``row_ids``) instead of their number."""
    dealt = feed.repartition(partitions, "ticker", "date") if partitions else feed
    once = dealt.withColumn("__delivery_order", delivery_order()).groupBy("ticker", "date", "row_id").agg(
        *[F.first(c).alias(c) for c in PRICE_COLUMNS + ["volume", "fetched_at", "__delivery_order"]]
    )
    merged = once.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume", "fetched_at", "row_id"), "__delivery_order").alias("bar"),
        F.collect_list("row_id").alias("row_ids"),
    )
    return merged.select("ticker", "date", "bar.*", "row_ids")


def upsert_bars(bars: DataFrame, newer: DataFrame) -> DataFrame:
    """Two tables of bars with their delivery ids as one: the latest delivery wins, each id counts once.

    It does not matter which deliveries came to which table, nor whether some came to both.
    """
    value = F.struct(*PRICE_COLUMNS, "volume", "fetched_at", "row_id")
    merged = bars.unionByName(newer).groupBy("ticker", "date").agg(
        F.max_by(value, delivery_order()).alias("bar"), F.array_distinct(F.flatten(F.collect_list("row_ids"))).alias("row_ids")
    )
    return merged.select("ticker", "date", "bar.*", "row_ids")


def delivery_order():
    """Key ordered like (fetched_at, row_id): the latest delivery has the greatest key."""
    return time_then_id_key("fetched_at", "row_id")


def latest_date(df: DataFrame, column: str = "date") -> dt.date | None:
    """Greatest value of ``column``: the default run date of the daily jobs."""
    return df.agg(F.max(column)).first()[0]


def lookback(bars: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Bars dated from ``as_of - days`` to ``as_of``, both inclusive.

    Apply before any indicator: indicator values depend on where the
    series starts. The filter is on a grouping column of the bar merge, so
    Catalyst pushes it into the Parquet scan.
    """
    start = as_of - dt.timedelta(days=days)
    return bars.filter(F.col("date").between(F.lit(start), F.lit(as_of)))


def lookback_bars(bars: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """The lookback window with the seven bar columns only."""
    return lookback(bars, as_of, days).select(*BAR_COLUMNS)


def with_price_change(
    df: DataFrame, price: str = "close", key: str | Sequence[str] = "ticker", order: str = "date"
) -> DataFrame:
    """Add ``change`` (this bar minus the previous row), ``gain`` and ``loss``.

    The previous row is used even when its price is null, so a null price
    blanks the change of its own bar and of the next one.
    """
    w = Window.partitionBy(*as_list(key)).orderBy(order)
    change = F.col(price) - F.lag(price).over(w)
    return (
        df.withColumn("change", change)
        .withColumn("gain", F.when(F.col("change") > 0, F.col("change")).when(F.col("change").isNotNull(), 0.0))
        .withColumn("loss", F.when(F.col("change") < 0, -F.col("change")).when(F.col("change").isNotNull(), 0.0))
    )


def rolling_mean_column(column: str, n: int, key: str | Sequence[str] = "ticker", order: str = "date"):
    """Trailing mean over ``n`` rows, null unless all ``n`` values are present."""
    frame = Window.partitionBy(*as_list(key)).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(column).over(frame) == n, F.avg(column).over(frame))


def with_rolling_mean(
    df: DataFrame, column: str = "close", n: int = 14, output: str = "rolling_mean",
    key: str = "ticker", order: str = "date",
) -> DataFrame:
    return df.withColumn(output, rolling_mean_column(column, n, key, order))

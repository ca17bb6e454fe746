"""Q values, Q table and greedy policy scored from a decision log.

Each (ticker, state, action) cell starts at 0 and is updated in date order
by q <- q + 0.8 * (reward + 0.5 * q), i.e. 1.4 * q + 0.8 * reward. There is
no next-state term, so cells are independent. An update is a linear map of q,
and so are several in a row: n steps make 1.4^n * q + gain. The steps of each
month are summed up to such a map in parallel, however many rows a cell has,
and only the maps, one a month, are applied one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.research import STATES

ACTIONS = ["B", "S", "H"]
LEARNING_RATE = 0.8
DISCOUNT = 0.5
# What one update makes of the value before it.
GROWTH = 1 + LEARNING_RATE * DISCOUNT


def q_values(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """q and number of updates per ticker, state and action; unknown actions and null states are skipped.

    With ``partitions`` steps and months are dealt out to so many tasks, which
    bounds what each of them sorts. Without it Spark's settings decide.
    """
    tasks = [partitions] if partitions else []
    usable = log.filter(F.col("state").isNotNull() & F.col("action").isin(*ACTIONS))
    cell, month = ["ticker", "state", "action"], F.trunc("date", "month").alias("month")
    steps = usable.select(*cell, month, "date", "reward").repartition(*tasks, *cell, "month")
    newest_first = Window.partitionBy(*cell, "month").orderBy(F.desc("date"), F.desc("reward"))
    gain = F.lit(LEARNING_RATE) * F.col("reward") * F.pow(F.lit(GROWTH), F.row_number().over(newest_first) - 1)
    # A missing reward leaves its cell without a value.
    known = F.count("gain") == F.count(F.lit(1))
    months = steps.withColumn("gain", gain).groupBy(*cell, "month").agg(
        F.when(known, F.sum("gain")).alias("gain"), F.count(F.lit(1)).alias("steps")
    )
    maps = F.sort_array(F.collect_list(F.struct("month", "steps", "gain")))
    q = F.aggregate(maps, F.lit(0.0), lambda q, m: F.pow(F.lit(GROWTH), m["steps"]) * q + m["gain"])
    return months.repartition(*tasks, "ticker").groupBy(*cell).agg(q.alias("q"), F.sum("steps").alias("updates"))


def q_table(values: DataFrame) -> DataFrame:
    """Eight states by B, S and H per ticker with a value, 0 where nothing was learned."""

    def learned(state: str, action: str) -> Column:
        q = F.first(F.when((F.col("state") == state) & (F.col("action") == action), F.col("q")), ignorenulls=True)
        return F.coalesce(q, F.lit(0.0)).alias(action)

    rows = F.array(*[F.struct(F.lit(s).alias("state"), *[learned(s, a) for a in ACTIONS]) for s in STATES])
    return values.groupBy("ticker").agg(rows.alias("rows")).select("ticker", F.inline("rows"))


def greedy_policy(table: DataFrame) -> DataFrame:
    """Best action per ticker and state; ties go to the first of B, S, H."""
    b, s, h = F.col("B"), F.col("S"), F.col("H")
    best = F.when((b >= s) & (b >= h), "B").when(s >= h, "S").otherwise("H")
    return table.select("ticker", "state", best.alias("best_action"), ((b == s) & (s == h)).alias("all_tied"))

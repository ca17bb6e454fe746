"""Bias-adjusted exponential moving average as a chain of Spark window aggregates.

For decay ``d = 1 - alpha`` the adjusted mean at bar ``t`` is

    ema_t = sum_i d^(p_t - p_i) * x_i / sum_i d^(p_t - p_i)

over the non-null ``x_i`` at or before ``t``. ``p`` is the bar's position:
its row number when nulls age the weights (``ignore_na=False``), or the
running count of non-null values when they do not (``ignore_na=True``).

Because ``d^p_t`` cancels, the mean is a ratio of two running sums of
``d^-p_i``-weighted terms, which Spark evaluates as ordinary window sums in
the JVM. ``d^-p`` overflows a double after a few thousand bars, so positions
are cut into blocks of ``B`` positions and weights restart at each block:

    ema_t = (N_b(t) + d^B * N_(b-1)) / (D_b(t) + d^B * D_(b-1))

where ``N_b(t)``, ``D_b(t)`` are the running sums inside the current block and
``N_(b-1)``, ``D_(b-1)`` the totals of the previous block, read from its last
row. ``B`` keeps every
weight below ``e^300``; terms two blocks back weigh less than ``e^-40``
relative to the current value and are below double precision, so the result
equals the exact definition for a series of any length.

The mean is evaluated on rows with a value and carried forward over null rows,
where the definition repeats the previous mean in both null modes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import as_list

# Largest exponent a block weight may reach (weights stay below e^300).
_MAX_WEIGHT_EXP = 300.0
# Smallest exponent by which terms two blocks back must be discounted
# (e^-40 is below the precision of a double).
_MIN_DISCOUNT_EXP = 40.0


def alpha_from(span: float | None = None, com: float | None = None, alpha: float | None = None) -> float:
    """Smoothing factor from exactly one of span (2/(s+1)), centre of mass (1/(1+c)) or alpha."""
    given = [v is not None for v in (span, com, alpha)]
    if sum(given) != 1:
        raise ValueError("pass exactly one of span, com or alpha")
    if span is not None:
        if span < 1:
            raise ValueError("span must be at least 1")
        return 2.0 / (span + 1.0)
    if com is not None:
        if com < 0:
            raise ValueError("com must be non-negative")
        return 1.0 / (1.0 + com)
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    return float(alpha)


def _groups(alphas: dict[str, float]) -> list[list[str]]:
    """Group outputs whose decays can share one block size (and so one sort)."""
    rates = sorted((-math.log(1.0 - a), name) for name, a in alphas.items() if a < 1.0)
    groups: list[list[str]] = []
    current: list[tuple[float, str]] = []
    for rate, name in rates:
        if current and rate / current[0][0] * _MIN_DISCOUNT_EXP > _MAX_WEIGHT_EXP:
            groups.append([n for _, n in current])
            current = []
        current.append((rate, name))
    if current:
        groups.append([n for _, n in current])
    return groups


def growing_weights(spark: SparkSession, alphas: Sequence[float], n: int) -> np.ndarray:
    """Weights of ``n`` values in a row for each alpha, 1 for the first. They are Spark's own, equal to the last digit."""
    weights = [F.exp(F.col("id") * F.lit(-math.log(1.0 - alpha))) for alpha in alphas]
    return np.array(spark.range(n, numPartitions=1).select(*weights).collect()).T


def with_emas(
    df: DataFrame,
    source: str,
    outputs: dict[str, float],
    ignore_na: bool = True,
    key: str | Sequence[str] = "ticker",
    order: str | Sequence[str] = "date",
    row_positions: str | None = None,
    keep_block: str | None = None,
    sums: bool = False,
) -> DataFrame:
    """Add one adjusted exponential mean of ``source`` per entry of ``outputs`` (name -> alpha).

    Means over the same column share their position and, where the decays
    allow, their block layout, so several of them cost one local sort.
    The rows must be unique in ``key`` + ``order``.

    ``row_positions`` names an existing 1-based row-number column along
    ``order``. Pass it only when ``source`` has no null after its first value
    (a mean of a mean, for example): row numbers then differ from positions
    by a constant, which cancels in the ratio, and no window is needed to
    number the rows again. ``keep_block`` keeps the block number of the
    (single) group under that name: windows ordered by it and ``order``
    reuse this mean's sort.

    With ``sums`` the means continue a series whose earlier rows are not in the
    frame. Columns ``<name>_sum`` and ``<name>_weight`` have the weighted sum of
    its earlier values and their weight (null: there are none), the same on all
    rows of a key. They come back with the values up to each row included.
    """
    keys = as_list(key)
    orders = as_list(order)
    x = F.col(source)
    has_value = x.isNotNull()
    run = Window.partitionBy(*keys).orderBy(*orders).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos_name = f"__pos_{source}"
    if row_positions is not None:
        position = F.col(row_positions)
    else:
        position = F.count(x).over(run) if ignore_na else F.row_number().over(run)
    out = df.withColumn(pos_name, position)

    for name in [n for n, a in outputs.items() if a >= 1.0]:
        # alpha = 1: the mean is the latest value, carried over null rows.
        out = out.withColumn(name, F.last(x, ignorenulls=True).over(run))

    for group in _groups(outputs):
        rates = {n: -math.log(1.0 - outputs[n]) for n in group}
        block = max(1, int(_MAX_WEIGHT_EXP / max(rates.values())))
        blk_name = f"__blk_{group[0]}"
        blk = F.col(blk_name)
        offset = (F.col(pos_name) - 1) - blk * block
        in_block = (
            Window.partitionBy(*keys, blk_name)
            .orderBy(*orders)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        # Same order as ``run`` (blocks never decrease along it); served by the
        # sort of ``in_block``, so each group of means costs one local sort.
        along = Window.partitionBy(*keys).orderBy(blk, *orders)
        carry = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = along.rowsBetween(Window.unboundedPreceding, -1)
        block_end = ~F.lead(blk).over(along).eqNullSafe(blk)
        out = out.withColumn(blk_name, F.floor((F.col(pos_name) - 1) / F.lit(block)))
        out = out.withColumn(f"__end_{group[0]}", block_end)
        end = F.col(f"__end_{group[0]}")
        for name in group:
            rate = rates[name]
            weight = F.exp(offset * F.lit(rate))
            num_name, den_name = f"__num_{name}", f"__den_{name}"
            out = out.withColumn(num_name, F.sum(F.when(has_value, weight * x)).over(in_block))
            out = out.withColumn(den_name, F.sum(F.when(has_value, weight)).over(in_block))
            # Totals of the previous block: the in-block sums at its last row.
            prev_num = F.last(F.when(end, F.coalesce(F.col(num_name), F.lit(0.0))), ignorenulls=True).over(before)
            prev_den = F.last(F.when(end, F.coalesce(F.col(den_name), F.lit(0.0))), ignorenulls=True).over(before)
            discount = F.lit(math.exp(-rate * block))
            num = F.col(num_name) + discount * F.coalesce(prev_num, F.lit(0.0))
            den = F.col(den_name) + discount * F.coalesce(prev_den, F.lit(0.0))
            if not sums:
                value = F.when(has_value, num / den)
                out = out.withColumn(name, F.last(value, ignorenulls=True).over(carry)).drop(num_name, den_name)
                continue
            # In terms of the current row, whose value has weight 1.
            now, since_start = F.exp(-offset * F.lit(rate)), F.exp(-F.col(pos_name) * F.lit(rate))
            total, weight = (
                now * F.coalesce(part, F.lit(0.0)) + since_start * F.coalesce(f"{name}_{kind}", F.lit(0.0))
                for part, kind in ((num, "sum"), (den, "weight"))
            )
            latest = F.last(F.when(has_value, total / weight), ignorenulls=True).over(carry)
            earlier = F.when(F.col(f"{name}_weight") > 0, F.col(f"{name}_sum") / F.col(f"{name}_weight"))
            out = out.withColumns({name: F.coalesce(latest, earlier), f"{name}_sum": total, f"{name}_weight": weight})
            out = out.drop(num_name, den_name)
        out = out.drop(f"__end_{group[0]}")
        out = out.withColumnRenamed(blk_name, keep_block) if keep_block else out.drop(blk_name)
    return out.drop(pos_name)


def with_ema(
    df: DataFrame,
    source: str,
    output: str,
    span: float | None = None,
    com: float | None = None,
    alpha: float | None = None,
    ignore_na: bool = True,
    key: str | Sequence[str] = "ticker",
    order: str | Sequence[str] = "date",
) -> DataFrame:
    """Add the adjusted exponential mean of ``source`` by span, centre of mass or alpha."""
    return with_emas(df, source, {output: alpha_from(span, com, alpha)}, ignore_na, key, order)

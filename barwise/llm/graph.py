"""Links, groups and connected components for the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.runtime import stored


def join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for all i; ``parent`` maps every member to the least of its set."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = parent[parent]
            if (above == parent).all():
                break
            parent[:] = above


def in_slices(df: DataFrame, key: Sequence[str], row_id: str, most_rows: int) -> DataFrame:
    """Cut groups of more than ``most_rows`` rows into groups in which all their pairs still meet.

    A large group falls into slices by a hash of ``row_id``, and each two
    slices form a group of their own. Adds ``slice`` (the row's own) and
    ``low`` and ``high`` (the two slices that meet): rows of different slices
    share exactly one group of ``key`` + ``low`` + ``high``, rows of one slice
    share the one where ``low = high``, among others.
    """
    slices = F.ceil(F.col("count") / F.lit(most_rows)).cast("int").alias("slices")
    large = stored(df.groupBy(*key).count().filter(F.col("count") > most_rows).select(*key, slices), "large-groups")
    known = df.join(large, list(key), "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = known.withColumn("slice", F.pmod(F.xxhash64(row_id), F.col("slices")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return met.withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}).drop("slices", "other")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with a link to another one.

    Alternating star operations: every node links its larger neighbours, then
    its smaller ones, to the least node it knows, until all point at their
    component's least node. Each step is an aggregation that combines before
    the shuffle and a plain join, whose hot keys Spark can split.
    """
    both_known = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    edges = links.filter(both_known).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        turned = edges.select(F.col("component").alias("node"), F.col("node").alias("component"))
        around = edges.union(turned)
        least = stored(around.groupBy("node").agg(F.least(F.min("component"), "node").alias("least")), "least")
        larger = around.filter("component > node").join(least, "node")
        edges = stored(larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct(), "links")

        least = stored(edges.groupBy("node").agg(F.min("component").alias("least")), "least")
        smaller = edges.join(least, "node").filter("component <> least")
        smaller = smaller.select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(smaller.union(least.withColumnRenamed("least", "component")).distinct(), "links")

        digest = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if digest == state:
            return edges
        state = digest

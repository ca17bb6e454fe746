"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors again and again by a random direction, near the
median. Vectors close to a split go to both sides, so close neighbours seldom
part, and it takes one tree of many to bring them together. Vectors are
compared within the leaves, verified pairs are united, and the members of each
united set are compared once more to count their direct links.

Vectors of each length have trees of their own, fitted on a sample of them of at
most ``SAMPLE_BYTES``, chosen by a hash of their id; every vector is then sent
through every tree of its length. Trees get deeper with the table, so that leaves
stay small, as long as the sample has a few vectors for each leaf. Equal vectors
count as one until the end, and large groups are cut up without parting any pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.graph import connected_components, in_slices, join_sets
from barwise.llm.runtime import stored
from barwise.llm.vectors import by_group, directions, lengths, matrix, usable

SAMPLE_BYTES = 1 << 26
SAMPLED_PER_LEAF = 4
TREES = 8
LEAF_ROWS = 2000
LARGEST_GROUP = 2000
# Members of one component that are compared by one task to count their links.
COUNTED_TOGETHER = 256
# Half the width of the band around a split that goes to both sides, in standard deviations along the split.
SPILL = 0.15
_ROWS_AT_ONCE = 512

# Directions, thresholds and half widths of the bands of all splits.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def grow_tree(sample: np.ndarray, levels: int, seed: int) -> Tree:
    """Splits level by level; the children of node i are 2i + 1 and 2i + 2."""
    rng = np.random.default_rng(seed)
    splits = directions(rng.standard_normal(((1 << levels) - 1, sample.shape[1])))
    # Where a node has too few sampled vectors to tell, directions that are spread evenly set the band.
    thresholds, bands = np.zeros(len(splits)), np.full(len(splits), SPILL / math.sqrt(sample.shape[1]))
    inside = [np.arange(len(sample))]
    for i, split in enumerate(splits):
        along = sample[inside[i]] @ split
        if len(along):
            thresholds[i] = np.quantile(along, rng.uniform(0.4, 0.6))
        if len(along) >= SAMPLED_PER_LEAF:
            bands[i] = SPILL * along.std()
        inside += [inside[i][along <= thresholds[i]], inside[i][along > thresholds[i]]]
    return splits, thresholds, bands


def leaves_of(vectors: np.ndarray, tree: Tree, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that a row reaches."""
    splits, thresholds, bands = tree
    rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for _ in range(levels):
        beyond = np.einsum("ij,ij->i", vectors[rows], splits[node]) - thresholds[node]
        left, right = beyond <= bands[node], beyond > -bands[node]
        rows, node = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return rows, node


def _leaves(vector: str, forests: dict[int, tuple[int, list[Tree]]]) -> Column:
    """All leaves that each vector reaches in the trees for its length (levels and trees), as numbers; 0 for the only vector of its length."""

    @F.arrow_udf("array<long>")
    def route(column: pa.Array) -> pa.Array:
        sizes, found = lengths(column), [(np.zeros(0, np.int64),) * 2]
        for length in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == length)
            if length not in forests:
                found.append((at, np.zeros(len(at), np.int64)))
                continue
            levels, trees = forests[length]
            vectors = directions(matrix(column.take(pa.array(at))))
            for i, tree in enumerate(trees):
                reached, leaf = leaves_of(vectors, tree, levels)
                found.append((at[reached], leaf * len(trees) + i))
        rows, leaves = (np.concatenate(x) for x in zip(*found))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(column)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(leaves[np.argsort(rows, kind="stable")]))

    return route(vector)


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Only vectors of the same label and length are compared; a null label, and vectors
    without a direction, link with nothing. Repeated rows count as vectors of
    their own that link with each other.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    able = usable(rows.filter("label is not null and vec_id is not null"), "vector")
    distinct = stored(able.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    forests = {}
    for length, n in distinct.groupBy(F.size("vector")).count().filter(F.col("count") > 1).collect():
        most = SAMPLE_BYTES // (8 * length)
        levels = max(1, min(math.ceil(math.log2(n / LEAF_ROWS)), int(math.log2(most / SAMPLED_PER_LEAF))))
        share = F.pmod(F.xxhash64("node"), F.lit(n // most + 1)) == 0
        sample = distinct.filter((F.size("vector") == length) & share).select("vector").limit(most).toArrow().column(0).combine_chunks()
        forests[length] = levels, [grow_tree(directions(matrix(sample)), levels, seed) for seed in range(TREES)]

    @by_group
    def link(group: pa.RecordBatch) -> pa.RecordBatch:
        nodes, found = group.column(1).to_numpy(), directions(matrix(group.column(2)))
        parent = np.arange(len(nodes))
        for at in range(0, len(nodes), _ROWS_AT_ONCE):
            a, b = np.nonzero(found[at : at + _ROWS_AT_ONCE] @ found.T >= least_cosine)
            join_sets(parent, a + at, b)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[parent[linked]])], ["a", "b"])

    @by_group
    def count(group: pa.RecordBatch) -> pa.RecordBatch:
        """Copies that each row's vector links with, among rows of the other slice or, in a group of one slice, of the same."""
        _, nodes, own, low, high, copies = (group.column(i).to_numpy() for i in range(6))
        found = directions(matrix(group.column(6)))
        met = (low == high)[0]
        links = np.zeros(len(nodes), np.int64)
        for at in range(0, len(nodes), _ROWS_AT_ONCE):
            part = slice(at, at + _ROWS_AT_ONCE)
            near = found[part] @ found.T >= least_cosine
            near &= nodes[part, None] != nodes if met else own[part, None] != own
            links[part] = near @ copies
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links)], ["node", "links"])

    def grouped(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("group", *columns).repartition("group").sortWithinPartitions("group")

    reached = distinct.select("node", "label", "vector", F.size("vector").alias("length"), F.explode(_leaves("vector", forests)).alias("leaf"))
    met = in_slices(reached, ["label", "length", "leaf"], "node", LARGEST_GROUP)
    met = met.withColumn("group", F.xxhash64("label", "length", "leaf", "low", "high"))
    components = stored(connected_components(grouped(met, "node", "vector").mapInArrow(link, "a long, b long"), "a", "b"), "vector-components")

    whole = components.union(components.select(F.col("component").alias("node"), "component").distinct())
    members = in_slices(distinct.join(whole, "node"), ["component"], "node", COUNTED_TOGETHER)
    members = members.withColumn("group", F.xxhash64("component", "low", "high"))
    counted = grouped(members, "node", "slice", "low", "high", "copies", "vector").mapInArrow(count, "node long, links long")
    links = counted.groupBy("node").agg(F.sum("links").alias("links"))

    known = stored(distinct.join(components, "node", "left").join(links, "node", "left"), "vector-links")
    component = F.coalesce("component", "node", "vec_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

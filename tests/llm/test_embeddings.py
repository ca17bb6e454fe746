import math

import numpy as np
import pytest

from barwise.llm import embedding_dedup, nearest
from barwise.llm.runtime import ready, setting

SCHEMA = "vec_id long, embedding array<float>, label int, node string, rank int"


def vectors():
    """Random directions, close families of several sizes, exact copies and unusable rows."""
    rng = np.random.default_rng(5)
    rows = [rng.standard_normal(16) for _ in range(150)]
    for base, size in ((0, 40), (1, 6), (2, 2)):
        rows += [rows[base] + 0.05 * rng.standard_normal(16) for _ in range(size)]
    rows += [rows[3]] * 12
    labels = [i % 3 if i < 150 else 0 for i in range(len(rows))]
    order = rng.permutation(len(rows))
    found = [(int(n), rows[i].astype("f4").tolist(), labels[i], "x", 1) for n, i in enumerate(order)]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    found += [(1000 + i, v, 0, None, None) for i, v in enumerate(odd)]
    return found + [(2000, rows[3].tolist(), None, None, None), found[7]]


@pytest.mark.parametrize("leaf_rows, most_rows", [(2000, 2000), (30, 9)])
def test_links_equal_brute_force(spark, monkeypatch, leaf_rows, most_rows):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(embedding_dedup, "LARGEST_GROUP", most_rows)
    monkeypatch.setattr(embedding_dedup, "COUNTED_TOGETHER", most_rows)
    rows = vectors()
    got = embedding_dedup.near_duplicate_vectors(ready(spark).createDataFrame(rows, SCHEMA), 0.98).collect()
    usable = [i for i, r in enumerate(rows) if r[0] < 1000]
    x = np.array([rows[i][1] for i in usable], "f8")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in usable])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    ids = np.array([rows[i][0] for i in usable])
    component = ids.copy()
    for _ in range(20):
        component = np.where(near, component, 10**9).min(axis=1)
    expected = [(int(i), int(n) - 1, int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), component)]
    expected += [(r[0], 0, r[0], True) for r in rows if r[0] >= 1000]
    assert sorted(tuple(r) for r in got) == sorted(expected)


@pytest.mark.parametrize("dimensions", [64, 768])
def test_pairs_at_the_limit_meet_in_some_leaf(dimensions):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.standard_normal((4000, dimensions)) for _ in range(2))
    a = embedding_dedup.directions(a)
    across = embedding_dedup.directions(b - a * (a * b).sum(axis=1, keepdims=True))
    near = 0.98 * a + math.sqrt(1 - 0.98**2) * across
    levels, reached, met = 7, 0, np.zeros(len(a), bool)
    for seed in range(embedding_dedup.TREES):
        tree = embedding_dedup.grow_tree(np.concatenate([a, near]), levels, seed)
        (rows, leaves), (near_rows, near_leaves) = (embedding_dedup.leaves_of(v, tree, levels) for v in (a, near))
        both = np.intersect1d(rows << 32 | leaves, near_rows << 32 | near_leaves)
        met[both >> 32] = True
        reached += len(rows) / len(a)
    print(f"{dimensions} dimensions: {met.mean():.4f} of pairs meet, a vector reaches {reached:.1f} leaves of {embedding_dedup.TREES} trees")
    assert met.mean() > 0.99 and reached < 3 * embedding_dedup.TREES


@pytest.mark.parametrize("block", [4096, 20])
def test_neighbours_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", block)
    rows = vectors()[:-1]
    df = ready(spark).createDataFrame(rows, SCHEMA)
    got = nearest.nearest_neighbours(df.filter("vec_id % 5 = 0"), df, 5).collect()
    able = [(r[0], np.array(r[1], "f4").astype("f8")) for r in rows if r[0] < 1000 or r[0] == 2000]
    expected = {}
    for name, v in able:
        if name % 5 == 0:
            scored = sorted((-nearest.cosines(v[None], w[None])[0], other) for other, w in able if other != name)[:5]
            expected |= {(name, i + 1): (other, -score) for i, (score, other) in enumerate(scored)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == expected


def test_all_blocks_meet_when_partitions_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", 5)
    x = np.random.default_rng(3).standard_normal((200, 8))
    df = ready(spark).createDataFrame([(i, v.tolist(), 0, "x", 1) for i, v in enumerate(x)], SCHEMA)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        got = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest_neighbours(df.filter("vec_id % 10 = 0"), df, 3).collect()}
    x = x.astype("f4").astype("f8")
    near = [np.argsort([-2.0 if i == q else -nearest.cosines(x[q][None], v[None])[0] for i, v in enumerate(x)]) for q in range(0, 200, 10)]
    assert got == {(10 * q, rank): int(order[rank]) for q, order in enumerate(near) for rank in (1, 2, 3)}


def test_each_length_is_compared_within_itself(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF_ROWS", 30)
    rows = vectors()[:-1]
    short = [(5000 + i, [1.0, float(i // 2), 0.5], 0, "x", 1) for i in range(8)]
    frames = [ready(spark).createDataFrame(r, SCHEMA) for r in (rows, short, rows + short)]
    links = [{tuple(r) for r in embedding_dedup.near_duplicate_vectors(df, 0.999).collect()} for df in frames]
    assert {r[0]: r[1] for r in links[1]} == {5000 + i: 1 for i in range(8)}
    assert links[2] == links[0] | links[1]
    near = nearest.nearest_neighbours(frames[1], frames[2], 1).collect()
    assert {r.query_id: r.vec_id for r in near} == {5000 + i: 5000 + (i ^ 1) for i in range(8)}


def test_empty_tables(spark):
    df = ready(spark).createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(df, 0.98).count() == 0
    assert nearest.nearest_neighbours(df, df, 5).count() == 0

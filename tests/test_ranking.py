"""Global rank without a single-partition window, against a brute-force count."""

import random

from barwise.functions.ranking import with_global_rank


def test_rank_matches_brute_force(spark):
    random.seed(3)
    rows = [(random.choice([1.0, 2.0, 3.0, None]), random.randint(0, 5), f"t{random.randint(0, 9)}") for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b int, c string")

    def key(row):
        a, b, c = row[:3]
        return (a is not None, a if a is not None else 0.0, b, c) + tuple(row[3:])

    got = sorted((tuple(r) for r in with_global_rank(df, ["a", "b", "c"], output="r", partitions=5).collect()), key=key)
    expected = sorted(((a, b, c, 1 + sum(1 for o in rows if key(o) < key((a, b, c)))) for a, b, c in rows), key=key)
    assert got == expected

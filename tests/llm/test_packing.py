from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import packing
from barwise.llm.runtime import ready


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("per_problem", [4096, 60])
def test_every_piece_has_its_place(spark, monkeypatch, per_problem):
    monkeypatch.setattr(packing, "PIECES_PER_PROBLEM", per_problem)
    rng = np.random.default_rng(2)
    lengths = [0, 100, 100, 250, *rng.integers(1, 100, 400).tolist()]
    docs = [(i, array("I", range(n)).tobytes(), "x") for i, n in enumerate(lengths)] + [(3, array("I", range(250)).tobytes(), None)]
    df = ready(spark).createDataFrame(docs, "doc_id long, ids binary, offset string")
    pieces = df.select("doc_id", "offset", F.explode(packing.cut("ids", 100)).alias("p")).select("doc_id", "offset", "p.*")
    rows = packing.pack(pieces, 100).collect()
    assert sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 3) == [(0, 0, 50)] * 2 + [(1, 50, 100)] * 2 + [(2, 150, 100)] * 2
    for r in rows:
        assert list(array("I", r.ids)) == list(range(r.start, r.start + r.length))
    assert len(rows) == len(lengths) + 2 + 3
    used = assert_gapless(rows, 100)
    fewest = packing.fewest_sequences(np.array([r.length for r in rows]), 100)
    assert fewest <= used <= (1.06 if per_problem > 400 else 1.15) * fewest


def test_evolution_mends_what_best_fit_leaves():
    better = 0
    for seed in range(8):
        rng = np.random.default_rng(seed)
        cuts = [np.diff([0, *sorted(rng.choice(np.arange(200, 800), 2, replace=False)), 1000]) for _ in range(12)]
        lengths = np.concatenate(cuts)
        first, evolved = (packing.evolve(lengths, 1000, [], n, np.random.default_rng(0))[0] for n in (0, 200))
        assert packing.fitness(lengths, evolved) <= packing.fitness(lengths, first)
        better += packing.fitness(lengths, evolved) < packing.fitness(lengths, first)
    assert better >= 2


def test_empty_table(spark):
    assert packing.pack(ready(spark).createDataFrame([], "doc_id long, length long"), 100).count() == 0

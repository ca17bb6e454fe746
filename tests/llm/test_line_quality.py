from itertools import product

import numpy as np

from barwise.llm import line_quality
from barwise.llm.runtime import ready, table

PROSE = "The river runs past the old mill, and the road follows it to the town.\nFew people walk there in winter."
NOISE = "BUY!! NOW!! BUY!! NOW!! $$$ %%%\nCHEAP!! CHEAP!! CHEAP!! ### $$$"


def test_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    lines = line_quality.read_lines(["a\nb\nc\nd", "x", "p\nq\nr"])
    good, step = rng.standard_normal(8), rng.standard_normal((2, 2))
    found = line_quality.good_lines(*line_quality.forward_backward(good, step, lines))
    for start, n in zip(lines.starts, lines.counts):
        weight, total = np.zeros(n), 0.0
        for labels in product((0, 1), repeat=int(n)):
            w = np.exp(sum(good[start + i] * y for i, y in enumerate(labels)) + sum(step[a, b] for a, b in zip(labels, labels[1:])))
            weight, total = weight + w * np.array(labels), total + w
        assert np.allclose(found[start : start + n], weight / total)


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    field = line_quality.train(documents, labels.filter("doc_id % 5 <> 0"))
    rows = documents.join(labels, "doc_id").filter("doc_id % 5 = 0").select("quality", line_quality.quality("text", field).alias("score")).collect()
    right = [(r.score >= 0.3) == bool(r.quality) for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) >= 0.95


def test_odd_documents(spark):
    docs = [(i, t, "x") for i, t in enumerate([PROSE, NOISE] * 20)] + [(100, None, None), (101, "", "x"), (102, "\n" * 3000, "x"), (103, PROSE * 9000, "x"), (None, NOISE, "x")]
    df = ready(spark).createDataFrame(docs, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(None, 1), (3, None), (7, 5)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in df.select("doc_id", line_quality.quality("text", line_quality.train(df, labels)).alias("score")).collect()}
    assert len(scored) == 45 and all(0 <= s <= 1 for s in scored.values())
    assert scored[0] > 0.7 > 0.3 > scored[1] and scored[103] > 0.7 > 0.3 > scored[None]
    untrained = line_quality.train(df.limit(0), labels.limit(0))
    assert df.limit(0).select(line_quality.quality("text", untrained)).count() == 0

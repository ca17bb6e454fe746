import math
import random
import time
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import katz
from barwise.llm.runtime import ready


def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " \n", "The THE the unseen words", "w0 " * 3000]
    return [(i, t, i % 4 != 1, "x") for i, t in enumerate(texts)] + [(None, "w1 w2", True, "x"), (5, texts[5], False, None)]


def by_definition(rows):
    """Scores straight from the formulas, with the model in dictionaries."""
    split = [[*(t or "").encode().lower().split(), "END"] for _, t, _, _ in rows]
    lengths = range(1, katz.LONGEST + 1)
    ending = lambda ws, n: [tuple((["START"] * (n - 1) + ws)[i : i + n]) for i in range(len(ws))]
    counts = {n: Counter(s for ws, r in zip(split, rows) if r[2] for s in ending(ws, n)) for n in lengths}
    d = {n: katz.good_turing(np.bincount([min(c, 7) for c in counts[n].values()] or [0], minlength=8)) for n in lengths}
    n_tokens = sum(counts[1].values())
    alone = lambda w: (counts[1][(w,)] + 0.5) / (n_tokens + 0.5 * (len(counts[1]) + 1))
    after = {}
    for n in lengths[1:]:
        for s, c in counts[n].items():
            after.setdefault(s[:-1], {})[s[-1]] = (c, c * d[n][min(c, 6)])

    @cache
    def weights(h):
        total, mass = (sum(x) for x in zip(*after[h].values()))
        total += total - mass <= 1e-9 * total
        return total, (1 - mass / total) / (1 - sum(likely(h[1:], w) for w in after[h]))

    @cache
    def likely(h, w):
        if not h:
            return alone(w)
        if h not in after:
            return likely(h[1:], w)
        return after[h][w][1] / weights(h)[0] if w in after[h] else weights(h)[1] * likely(h[1:], w)

    words = [s[0] for s in counts[1]]
    for h in [*after][:50]:
        # The words of training and one unseen word.
        assert math.isclose(sum(likely(h, w) for w in [*words, "UNSEEN"]), 1)
    scores = []
    for ws in split:
        score = sum(math.log10(likely(s[:-1], s[-1])) for s in ending(ws, katz.LONGEST))
        scores.append((len(ws), sum((w,) in counts[1] for w in ws), n_tokens, sum(math.log10(alone(w)) for w in ws), score))
    return scores


@pytest.mark.parametrize("block, part", [(1 << 20, 1_500_000), (500, 400)])
def test_scores_equal_the_definition(spark, monkeypatch, block, part):
    for name, value in (("TOKENS_PER_BLOCK", block), ("TOKENS_PER_PARTITION", part)):
        monkeypatch.setattr(katz, name, value)
    rows = corpus()
    df = ready(spark).createDataFrame(rows, "doc_id long, text string, training boolean, block string")
    got = sorted(((r[0] if r[0] is not None else -1, *r[1:]) for r in katz.score_documents(df, "training").collect()), key=str)
    expected = sorted(((r[0] if r[0] is not None else -1, *s) for r, s in zip(rows, by_definition(rows))), key=str)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, rel=1e-9)


def test_pairs_of_many_words_are_learned(spark):
    words = [f"w{i}" for i in range(300_000)]
    learned = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
    rows = [(i, text, True) for i, text in enumerate(learned * 2)] + [(-1, learned[7], False), (-2, " ".join(reversed(words[7000:8000])), False)]
    scores = katz.score_documents(ready(spark).createDataFrame(rows, "doc_id long, text string, training boolean"), "training")
    known, turned = (r.score for r in scores.filter("doc_id < 0").orderBy(F.desc("doc_id")).collect())
    # Each text begins twice among 600, and each word is followed by the next one both times.
    assert known == pytest.approx(math.log10(2 / 601) + 1000 * math.log10(2 / 3)) and turned < -5000


def test_counting_a_block_takes_little_more_than_sorting_it():
    rng = np.random.default_rng(4)
    tokens, words = rng.integers(0, 100_000, 500_000).astype("<u4"), rng.integers(0, 1 << 63, 100_000).astype("<u8")
    sequences = katz.Sequences({"sizes": [100] * 5000, "training": [i % 5 > 0 for i in range(5000)], "words": words.tobytes(), "tokens": katz.packed(tokens)})

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    counting = min(seconds(lambda: sequences.counted(lambda keys: keys > 0)) for _ in range(3))
    sorting = min(seconds(lambda: np.argsort(np.concatenate(sequences.keys))) for _ in range(3))
    assert counting < 4 * sorting


def test_empty_tables(spark):
    schema = "doc_id long, text string, training boolean"
    assert katz.score_documents(ready(spark).createDataFrame([], schema), "training").count() == 0
    row = katz.score_documents(spark.createDataFrame([(1, "a b", False)], schema), "training").first()
    assert row.train_tokens == 0 and row.n_known == 0 and math.isfinite(row.score)

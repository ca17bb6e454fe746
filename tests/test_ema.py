"""The window-based exponential mean against pandas' ewm, on long series with nulls."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.functions.ema import alpha_from, with_emas


@pytest.mark.parametrize("ignore_na", [True, False])
def test_matches_pandas_on_long_series(spark, ignore_na):
    rng = np.random.default_rng(7)
    n = 6000
    frames = []
    for t in range(2):
        x = rng.normal(50, 3, n)
        x[rng.random(n) < 0.1] = np.nan
        if t == 1:
            x[500:2500] = np.nan  # a null run longer than a block
        frames.append(pd.DataFrame({"ticker": f"T{t}", "date": np.arange(n), "x": x}))
    pdf = pd.concat(frames)
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    alphas = {"s12": alpha_from(span=12), "s26": alpha_from(span=26), "c3": alpha_from(com=3), "c10": alpha_from(com=10)}
    got = with_emas(df, "x", alphas, ignore_na=ignore_na).toPandas().sort_values(["ticker", "date"])
    for name, a in alphas.items():
        want = pdf.groupby("ticker")["x"].transform(lambda s: s.ewm(alpha=a, adjust=True, ignore_na=ignore_na).mean())
        np.testing.assert_allclose(got[name].to_numpy(dtype=float), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_appending_bars_keeps_earlier_values(spark):
    rows = [("T", i, float(100 + (i * 7) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "ticker string, date int, x double")
    full = {r["date"]: r["e"] for r in with_emas(df, "x", {"e": alpha_from(span=9)}).collect()}
    head = {r["date"]: r["e"] for r in with_emas(df.filter("date < 200"), "x", {"e": alpha_from(span=9)}).collect()}
    assert all(abs(full[d] - v) < 1e-12 for d, v in head.items())


def test_other_tickers_do_not_matter(spark):
    a = [("A", i, float(i % 13)) for i in range(100)]
    b = [("B", i, float(i % 5)) for i in range(100)]
    alone = with_emas(spark.createDataFrame(a, "ticker string, date int, x double"), "x", {"e": 0.2})
    mixed = with_emas(spark.createDataFrame(a + b, "ticker string, date int, x double").repartition(3), "x", {"e": 0.2})
    left = {r["date"]: r["e"] for r in alone.collect()}
    right = {r["date"]: r["e"] for r in mixed.filter("ticker = 'A'").collect()}
    assert left == right


@pytest.mark.parametrize("ignore_na", [True, False])
def test_sums_continue_a_series_cut_anywhere(spark, ignore_na):
    rng = np.random.default_rng(4)
    x = [None if rng.random() < 0.1 else float(v) for v in rng.normal(50, 3, 4000)]
    alphas = {"e": alpha_from(span=12), "f": alpha_from(com=10)}
    sums = ["e_sum", "e_weight", "f_sum", "f_weight"]
    got, state = [], [None] * 4
    for first, last in ((0, 3), (3, 4), (4, 3000), (3000, 4000)):
        rows = [("T", i, x[i], *state) for i in range(first, last)]
        part = spark.createDataFrame(rows, "ticker string, date int, x double, e_sum double, e_weight double, f_sum double, f_weight double")
        found = with_emas(part, "x", alphas, ignore_na=ignore_na, sums=True).orderBy("date").collect()
        got += [(r.e, r.f) for r in found]
        state = [found[-1][name] for name in sums]
    series = pd.Series(x, dtype=float)
    for i, alpha in enumerate(alphas.values()):
        want = series.ewm(alpha=alpha, adjust=True, ignore_na=ignore_na).mean()
        np.testing.assert_allclose(np.array([g[i] for g in got], float), want.to_numpy(), rtol=1e-9)

"""Properties of the indicators on generated series."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from barwise.operators.indicators import with_momentum, with_rsi
from barwise.operators.research import detrend, research_series

SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
START = dt.date(2024, 1, 1)

prices = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False)), min_size=1, max_size=60
)


def _frame(spark, closes, ticker="T"):
    rows = [(ticker, START + dt.timedelta(days=i), c, 1000) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=15, deadline=None)
@given(closes=prices)
def test_rsi_is_a_percentage(spark, closes):
    for row in with_rsi(_frame(spark, closes)).collect():
        assert row["rsi"] is None or 0.0 <= row["rsi"] <= 100.0


@settings(max_examples=10, deadline=None)
@given(closes=prices, other=prices)
def test_other_tickers_and_row_order_do_not_matter(spark, closes, other):
    alone = with_momentum(_frame(spark, closes)).collect()
    mixed_input = _frame(spark, list(reversed(other)), "U").unionByName(_frame(spark, closes)).repartition(3)
    mixed = with_momentum(mixed_input).filter("ticker = 'T'").collect()
    assert sorted(alone) == sorted(mixed)


@settings(max_examples=10, deadline=None)
@given(closes=st.lists(st.floats(min_value=1, max_value=100, allow_nan=False), min_size=2, max_size=40))
def test_residuals_sum_to_zero(spark, closes):
    rows = detrend(research_series(_frame(spark, closes))).collect()
    scale = max(abs(c) for c in closes)
    assert abs(sum(r["detrended_price"] for r in rows)) <= 1e-9 * scale * len(rows)
    assert min(r["detrended_price_adj"] for r in rows) >= -1e-9 * scale

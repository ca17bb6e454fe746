import datetime as dt
import math

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

START = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def bars(spark, closes, ticker="T", highs=None, lows=None, volumes=None):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        v = volumes[i] if volumes else 1_000_000
        rows.append((ticker, day(i), h, lo, c, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def column(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def approx_list(got, expected, tol=1e-6):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        if e is None:
            assert g is None, (got, expected)
        else:
            assert g is not None and math.isclose(g, e, rel_tol=tol, abs_tol=tol), (got, expected)

"""Fixed schemas of the input tables and of the tables the jobs write.

Every reader applies one of these schemas instead of inferring one, so a
change in the landed data surfaces as an error or a null, never as a
silently different column type.
"""

from pyspark.sql import types as T

BAR_FEED = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("symbol2", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("exchange", T.StringType()),
    ]
)

PRICE_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_start", T.DateType()),
        T.StructField("requested_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRICE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

EARNINGS_CALENDAR = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fiscal_period", T.StringType()),
        T.StructField("announce_date", T.DateType()),
        T.StructField("timing", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TRADE_ACTIONS = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("action", T.StringType()),
        T.StructField("action_choice", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

# One record of a price-service payload. Fields not listed here
# (adj_close, dividend, split) are ignored; a literal NaN price parses as NaN.
PAYLOAD_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("macd", T.DoubleType()),
        T.StructField("signal_line", T.DoubleType()),
        T.StructField("macd_diff_signal", T.DoubleType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("gl_min_ab_be", T.StringType()),
        T.StructField("action_signal", T.StringType()),
        T.StructField("daily_mean_volume", T.LongType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

ALERT_COLUMNS = [
    "ticker",
    "company_name",
    "industry",
    "date",
    "close",
    "rsi",
    "macd",
    "daily_mean_volume",
    "action",
]

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

CURRENT_BAR_COLUMNS = BAR_COLUMNS + ["fetched_at", "row_id", "deliveries"]

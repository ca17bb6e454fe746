"""Landed CSV price exports (one file per symbol) parsed into daily bars.

Each row of the landed table holds one whole file. Lines are split and
read by header name in Spark, so files of any number are parsed in
parallel and a bad line is quarantined with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICE_FIELDS = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}
ISO_DATE = "yyyy-MM-dd"


def csv_lines(files: DataFrame) -> DataFrame:
    """Data lines of every file: ticker, file_id, modified_at, line_number (1 = header), fields.

    Lines end in LF or CRLF; empty lines are skipped. The ticker is the file
    name without ``.csv``, upper-cased.
    """
    # Split each file and read its header once per file, before the lines
    # are exploded, so the cost stays linear in the file size.
    files = files.select(
        F.upper(F.regexp_replace("file_name", r"(?i)\.csv$", "")).alias("ticker"),
        "file_id",
        "modified_at",
        F.split(F.col("content"), "\n").alias("lines"),
    ).withColumn("header", F.split(F.regexp_replace(F.element_at("lines", 1), "\r$", ""), ","))
    out = files.select("ticker", "file_id", "modified_at", "header", F.posexplode("lines").alias("index", "raw"))
    out = out.withColumn("line", F.regexp_replace("raw", "\r$", "")).filter(
        (F.col("index") > 0) & (F.col("line") != "")
    )
    return out.select(
        "ticker",
        "file_id",
        "modified_at",
        (F.col("index") + 1).cast("long").alias("line_number"),
        "header",
        "line",
        F.split("line", ",", -1).alias("fields"),
    )


def _field(name: str):
    """Field of a line by header name; empty and 'null' fields are null."""
    pos = F.array_position(F.col("header"), name)
    value = F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", pos.cast("int")))
    return F.when(~value.isin("", "null"), value)


def parsed_lines(files: DataFrame) -> DataFrame:
    lines = csv_lines(files)
    date = F.try_to_date(F.element_at("fields", 1), ISO_DATE)
    prices = [_field(PRICE_FIELDS[c]).try_cast("double").alias(c) for c in ("open", "high", "low", "close")]
    volume = _field(PRICE_FIELDS["volume"]).try_cast("bigint").alias("volume")
    return lines.select("ticker", "file_id", "modified_at", "line_number", "line", date.alias("date"), *prices, volume)


def csv_rejects(files: DataFrame) -> DataFrame:
    """Lines whose date does not parse, with file and line number."""
    return rejected_lines(parsed_lines(files))


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("date").isNull()).select(
        "file_id", "ticker", "line_number", "line", F.lit("bad_date").alias("reason")
    )


def read_price_csv(files: DataFrame) -> DataFrame:
    """One bar per (ticker, date) from the CSV exports.

    Identical lines collapse; differing lines for one date keep the later
    line of the file; between files the later ``modified_at`` wins, then
    the larger ``file_id``.
    """
    good = parsed_lines(files).filter(F.col("date").isNotNull())
    value = F.struct("open", "high", "low", "close", "volume", "file_id")
    order = F.struct("modified_at", "file_id", "line_number")
    latest = good.groupBy("ticker", "date").agg(F.max_by(value, order).alias("b"))
    return latest.select("ticker", "date", "b.open", "b.high", "b.low", "b.close", "b.volume", "b.file_id")


def stack_series(json_bars: DataFrame, csv_bars: DataFrame) -> DataFrame:
    """All JSON bars followed by all CSV bars, aligned by column name; nothing is deduplicated."""
    tagged_json = json_bars.withColumn("source", F.lit("json"))
    tagged_csv = csv_bars.withColumn("source", F.lit("csv"))
    stacked = tagged_json.unionByName(tagged_csv, allowMissingColumns=True)
    return stacked.select(
        "source", "ticker", "date", "open", "high", "low", "close", "volume", "payload_id", "fetched_at", "file_id"
    )



def landed_files(spark, path: str) -> DataFrame:
    """CSV exports in a folder as landed rows: one row per file with its whole text.

    Spark's CSV source maps every file by the header of the first one; a
    file whose columns come in another order would be misread, so each file
    is read whole and parsed by its own header. ``file_id`` is a hash of the
    file path and only breaks ties between files of equal modification time.
    """
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_price_csv_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Bars and rejected lines from a folder of CSV exports; returns (bars, rejects)."""
    files = landed_files(spark, path)
    return read_price_csv(files), csv_rejects(files)

"""Read the landed input tables of one data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from barwise import schemas

TABLE_SCHEMAS = {
    "bar_feed": schemas.BAR_FEED,
    "listings": schemas.LISTINGS,
    "price_payloads": schemas.PRICE_PAYLOADS,
    "price_files": schemas.PRICE_FILES,
    "earnings_calendar": schemas.EARNINGS_CALENDAR,
    "trade_actions": schemas.TRADE_ACTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its fixed schema; the schema is never inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A written table, or None if there is none at ``path``."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")

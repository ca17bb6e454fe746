"""The history export: signal history of alerted tickers as header-first CSV text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.schemas import HISTORY, HISTORY_COLUMNS

_CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": ""}


def write_history(history: DataFrame, path: str) -> None:
    """Overwrite the export folder at ``path`` with ``history``'s twelve columns.

    Dates are written yyyy-MM-dd, nulls as empty fields, doubles in their
    shortest exact decimal form so that reading back gives equal values.
    """
    history.select(*HISTORY_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the export back with its fixed schema, never inferred."""
    return spark.read.schema(HISTORY).options(**_CSV_OPTIONS).option("mode", "FAILFAST").csv(path)

"""Small column expressions used across the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def day_text(c: str | Column) -> Column:
    """A date written as yyyy-MM-dd."""
    return F.date_format(c, "yyyy-MM-dd")


def as_list(cols: str | Sequence[str]) -> list[str]:
    """Column names as a list; a single name becomes a one-element list."""
    return [cols] if isinstance(cols, str) else list(cols)


def time_then_id_key(ts: str, ident: str) -> Column:
    """One sortable key ordered like (timestamp, id), for max_by over a latest-wins pick.

    The timestamp in microseconds times 10^20 plus the id shifted to be
    non-negative fits a decimal(38, 0). A scalar key keeps aggregation
    buffers fixed-width, so the pick runs as a hash aggregate combined
    map-side instead of sorting its input first.
    """
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    shifted = F.col(ident).cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")

"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

The statements live in ``barwise.oracles.sql``, one constant per query,
and read the landed tables as views under their own names. They follow
each query's definition directly (exponential means as the sequential fold,
the delivery winner by row number), so they check the window-based Spark
plans independently.
"""

from __future__ import annotations

from barwise.oracles.sql import statements


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return dict(sorted(statements().items()))

"""The ticker universe: industry filter, universe bars, quarantine and listing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.schemas import BAR_COLUMNS

EXCLUDED_INDUSTRY = "Mining"


def universe_filter(listings: DataFrame, excluded: str | None = EXCLUDED_INDUSTRY) -> DataFrame:
    """Listings whose industry is not exactly ``excluded``; a missing industry stays."""
    if excluded is None:
        return listings
    return listings.filter(~F.col("industry").eqNullSafe(F.lit(excluded)))


def universe_symbols(listings: DataFrame, excluded: str | None = EXCLUDED_INDUSTRY) -> DataFrame:
    """Distinct non-null fetch symbols of the filtered universe, as column ``ticker``."""
    return (
        universe_filter(listings, excluded)
        .filter(F.col("symbol2").isNotNull())
        .select(F.col("symbol2").alias("ticker"))
        .distinct()
    )


def restrict_to_symbols(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Bars whose ticker is one of ``symbols.ticker``; each bar appears once.

    A semi join: listing fields are not attached and repeated symbols do
    not fan out. The symbol list is broadcast when its size allows.
    """
    return bars.join(symbols, "ticker", "left_semi")


def universe_bars(bars: DataFrame, listings: DataFrame, excluded: str | None = EXCLUDED_INDUSTRY) -> DataFrame:
    return restrict_to_symbols(bars, universe_symbols(listings, excluded)).select(*BAR_COLUMNS)


def quarantine_tickers(window_bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Universe tickers that cannot be screened, with a reason.

    'no_rows' when the ticker has no bar in the window, else 'no_volume'
    when every volume there is null. Fewer than 15 bars is not a rejection.
    """
    per_ticker = window_bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.count("volume").alias("volumes")
    )
    joined = symbols.join(per_ticker, "ticker", "left")
    reason = F.when(F.col("bars").isNull(), "no_rows").when(F.col("volumes") == 0, "no_volume")
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("ticker", "reason", F.coalesce(F.col("bars"), F.lit(0)).cast("long").alias("bars"))
    )


def enrich_company(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Attach ``company_name`` and ``industry`` by exact listing ticker (left join).

    A ticker listed twice gives two rows; a fetch symbol that differs from
    the listing ticker (``A-B`` against ``A.B``) keeps its row with nulls.
    """
    companies = listings.select("ticker", "company_name", "industry")
    return df.join(companies, "ticker", "left")


def universe_validation(listings: DataFrame, feed: DataFrame, excluded: str | None = EXCLUDED_INDUSTRY) -> DataFrame:
    """Listing rows that would silently lose alerts or company data, one row per ticker and issue.

    Issues: 'duplicate_ticker' (more than one listings row), 'symbol2_missing',
    'symbol2_differs' (fetch symbol not equal to the listing ticker, so alerts
    carry no company fields) and 'no_bars' (a screened symbol with no feed row).
    ``rows`` counts the ticker's listings rows with the issue.
    """
    fed = feed.select(F.col("ticker").alias("symbol2")).distinct().withColumn("has_bars", F.lit(True))
    kept = ~F.col("industry").eqNullSafe(F.lit(excluded)) if excluded is not None else F.lit(True)
    sym = F.col("symbol2")
    counts = (
        listings.join(fed, "symbol2", "left")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count_if(sym.isNull()).alias("symbol2_missing"),
            F.count_if(sym.isNotNull() & (sym != F.col("ticker"))).alias("symbol2_differs"),
            F.count_if(kept & sym.isNotNull() & F.col("has_bars").isNull()).alias("no_bars"),
        )
    )

    def issue(name, rows):
        return F.struct(F.lit(name).alias("issue"), rows.cast("long").alias("rows"))

    issues = counts.select(
        "ticker",
        F.explode(
            F.array(
                issue("duplicate_ticker", F.when(F.col("listed") > 1, F.col("listed")).otherwise(0)),
                issue("symbol2_missing", F.col("symbol2_missing")),
                issue("symbol2_differs", F.col("symbol2_differs")),
                issue("no_bars", F.col("no_bars")),
            )
        ).alias("i"),
    )
    return issues.select("ticker", "i.issue", "i.rows").filter(F.col("rows") > 0)

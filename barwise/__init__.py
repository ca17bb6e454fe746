"""barwise: daily market-bar analytics on Spark.

From daily price bars for any number of tickers the library computes
technical indicators (exponential means, MACD, RSI, Chaikin oscillator),
assigns momentum signals, screens for oversold and liquid stocks, produces
alert, report and digest tables, and runs a research job that detrends
prices, labels market states and scores a supplied trading log into a
Q table and a greedy policy.

Every operator is a ``DataFrame -> DataFrame`` function built on Spark's
windows, joins and aggregates, so that the work is partitioned by ticker
and runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"

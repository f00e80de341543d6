"""equitylens: daily equity analytics on Spark DataFrames.

The library turns raw market feeds (price deliveries, exchange quotes, daily
valuation ratios, quarterly statements and an industry tree) into technical
indicators, growth measures, valuation zones, market-wide rank scores and
letter-graded ratings.  Every step is a DataFrame -> DataFrame function built
from Spark's own expressions, windows, aggregates and joins, so Catalyst plans
the work and nothing passes through the Python driver.

Layout:

* ``sources``   - declared input schemas, readers, conforming and sinks
* ``functions`` - column expressions (safe ratios, points, grades)
* ``operators`` - reusable relational building blocks (latest rows, trailing
  statistics, indicators, distributed ranking, fundamentals, valuation)
* ``plans``     - the end-to-end results and the daily refresh
* ``streaming`` - Structured Streaming jobs that keep tables current
* ``jobs``      - one function per published result taking (spark, root)
"""

from equitylens.settings import BUSINESS_DATE, EMA_PERIODS

__all__ = ["BUSINESS_DATE", "EMA_PERIODS"]

"""platewise: relational analytics and data quality for a meal-delivery service, on Spark.

The package is a set of functions from DataFrames to lazy DataFrames. Sources read tables
with declared schemas, operators hold the reusable relational building blocks (null-aware
anti-joins, latest-row merges, skew-safe joins, band joins), plans build the business
reports, and streaming holds the Structured Streaming jobs over the selection feed.
"""

__version__ = "0.1.0"

"""tillroll: retail sales, tax, promotion and returns analytics on Spark.

The library loads five retail tables (customers, products, promotions,
baskets and returned products), prices every basket line (membership
promotion, then tax, then refund) into one line-item fact, and derives
reports, data-quality checks, basket mining, incremental and streaming
jobs from it.  Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

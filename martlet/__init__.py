"""martlet: product analytics for user, event and order tables on Apache Spark.

The library turns three operational tables -- registered users, the landed
event stream and orders -- into engagement, revenue and conversion reports,
a daily-metrics mart kept current by idempotent refresh and backfill jobs,
the datasets behind a dashboard, and data-quality checks.

Every operator takes DataFrames and returns a DataFrame built from Spark's
own relational operators, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles. Jobs that store results take target
paths as arguments.
"""

__version__ = "0.1.0"

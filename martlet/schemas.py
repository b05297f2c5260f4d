"""Schemas of the source tables and of the daily-metrics mart."""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("is_premium", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("platform", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("product_category", T.StringType()),
])

# The measures of one mart day, in column order.
MART_MEASURES = [
    "total_users", "new_users", "total_events", "total_orders",
    "total_revenue", "avg_order_amount",
]

MART_ROW = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("new_users", T.LongType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(12, 2)),
    T.StructField("avg_order_amount", T.DecimalType(10, 2)),
])

MART = T.StructType(MART_ROW.fields + [T.StructField("created_at", T.TimestampNTZType())])

MART_COLUMNS = [f.name for f in MART.fields]

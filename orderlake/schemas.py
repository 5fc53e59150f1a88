"""Fixed schemas of the two CSV feeds and of the raw tables built from them.

Columns bind by position, so the order of each list is part of the agreement
with the sender.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 columns of an orders.csv file, in feed order.
ORDER_FEED = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", StringType()),
    StructField("employee_id", LongType()),
    StructField("order_date", DateType()),
    StructField("required_date", DateType()),
    StructField("shipped_date", DateType()),
    StructField("ship_via", LongType()),
    StructField("freight", DoubleType()),
    StructField("ship_name", StringType()),
    StructField("ship_address", StringType()),
    StructField("ship_city", StringType()),
    StructField("ship_region", StringType()),
    StructField("ship_postal_code", StringType()),
    StructField("ship_country", StringType()),
])

# The 5 columns of an order_details.csv file, in feed order.
LINE_FEED = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("quantity", LongType()),
    StructField("discount", DoubleType()),
])

ORDER_COLUMNS = [f.name for f in ORDER_FEED.fields]
LINE_COLUMNS = [f.name for f in LINE_FEED.fields]

# Lineage columns added when a file is loaded.
LINEAGE = StructType([
    StructField("source_file", StringType()),
    StructField("landed_at", TimestampType()),
])

RAW_ORDERS = StructType(ORDER_FEED.fields + LINEAGE.fields)
RAW_LINES = StructType(LINE_FEED.fields + LINEAGE.fields)

# Raw table names and the feed each one takes.
FEEDS = {"raw_orders": ORDER_FEED, "raw_order_details": LINE_FEED}

# Landing-file routes: base name of a .csv key -> raw table.
ROUTES = {"orders": "raw_orders", "order_details": "raw_order_details"}

# Sort keys within each file's rows in the raw tables.
CLUSTER_KEYS = {"raw_orders": ["order_id"], "raw_order_details": ["order_id", "product_id"]}

# String columns of the order feed, which normalization trims.
ORDER_TEXT_COLUMNS = [f.name for f in ORDER_FEED.fields if isinstance(f.dataType, StringType)]

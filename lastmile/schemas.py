"""Schemas of the logs, the catalogue and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINE = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
])
ORDER_LINES = T.ArrayType(ORDER_LINE)
ORDER_LINES_DDL = "array<struct<item_id:int,quantity:int>>"

# Raw order topic records: Kafka metadata plus the message bytes.
ORDER_FEED = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

ITEM_MASTER = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
])

# One row per tracking request sent to the carrier, with its reply.
CARRIER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# HTTP bodies posted to the status receiver.
STATUS_FEED = T.StructType([
    T.StructField("recv_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
])

SYNC_LOG = T.StructType([
    T.StructField("sync_type", T.StringType()),
    T.StructField("synced_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "order_feed": ORDER_FEED,
    "item_master": ITEM_MASTER,
    "carrier_replies": CARRIER_REPLIES,
    "status_feed": STATUS_FEED,
    "sync_log": SYNC_LOG,
}

# The per-order reporting table.
REPORT_COLUMNS = ["order_id", "zipcode", "items", "order_timestamp",
                  "tracking_number", "status", "status_date"]

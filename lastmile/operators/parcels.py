"""Parcels: order lines priced and measured from the catalogue, then summed.

A parcel is one group of lines sharing (order_id, zipcode, exact order time).
There is no packing logic and nothing is deduplicated: a resent message or a
repeated item adds again. A total whose lines are all unknown stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.time import PARCEL_TIME_FORMAT, format_utc
from lastmile.operators.catalogue import item_volume
from lastmile.operators.joins import dimension_join
from lastmile.operators.orders import LINE_COLUMNS, explode_lines, first_orders, valid_orders

PARCEL_KEY = ["order_id", "zipcode", "order_ts"]
ENRICHED_COLUMNS = LINE_COLUMNS + ["dimensions", "weight", "price"]
MEASURE_COLUMNS = ["msg_partition", "msg_offset", "line_no", "order_id", "item_id", "quantity",
                   "line_dimensions", "line_weight", "line_cost"]
TOTAL_COLUMNS = PARCEL_KEY + ["total_dimensions", "total_weight", "total_cost"]


def line_enrich(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Attach volume, weight and price to every line; unknown items keep the
    line with null measures. The catalogue is broadcast after a size check."""
    measures = item_volume(items).select("item_id", "dimensions", "weight", "price")
    salt = [c for c in ("msg_partition", "msg_offset", "line_no") if c in lines.columns]
    return dimension_join(lines, measures, "item_id", "left", salt_cols=salt or None)


def line_measures(enriched: DataFrame) -> DataFrame:
    """Line volume, weight and cost as unit value times quantity in 64 bits."""
    qty = F.col("quantity").cast("long")
    return enriched.withColumns({
        "line_dimensions": F.col("dimensions").cast("long") * qty,
        "line_weight": F.col("weight").cast("long") * qty,
        "line_cost": F.col("price").cast("long") * qty,
    })


def measured_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of decoded ``orders`` with their catalogue measures and line totals."""
    lines = explode_lines(orders.select("msg_partition", "msg_offset", "order_id", "zipcode",
                                        "order_ts", "items"))
    return line_measures(line_enrich(lines, items))


def parcel_totals(lines: DataFrame) -> DataFrame:
    """Sum line volume, weight and cost per parcel. Sums skip null lines and
    are null when every line is null; partial sums combine map-side."""
    return (lines.groupBy(*PARCEL_KEY)
            .agg(F.sum("line_dimensions").alias("total_dimensions"),
                 F.sum("line_weight").alias("total_weight"),
                 F.sum("line_cost").alias("total_cost")))


def parcels(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Parcel totals over every valid message of the feed."""
    return parcel_totals(measured_lines(valid_orders(feed), items)).select(*TOTAL_COLUMNS)


def first_record_parcels(feed: DataFrame, items: DataFrame) -> DataFrame:
    """One parcel per order id, from the order's first valid record when it
    has at least one line."""
    first = first_orders(valid_orders(feed)).where(F.col("line_count") > 0)
    return parcel_totals(measured_lines(first, items)).select(*TOTAL_COLUMNS)


def parcel_encode(parcels_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parcels as keyed wire messages: key is the order id as text; value is
    compact JSON with order_id, zipcode, dimensions, weight and creation_date
    (UTC, cut to milliseconds, 'Z'). Null fields are left out; cost is not
    sent. ``keep`` names parcel columns to return beside the message."""
    value = F.to_json(F.struct(
        F.col("order_id").alias("order_id"),
        F.col("zipcode").alias("zipcode"),
        F.col("total_dimensions").alias("dimensions"),
        F.col("total_weight").alias("weight"),
        format_utc(F.col("order_ts"), PARCEL_TIME_FORMAT).alias("creation_date")))
    return parcels_df.select(*(keep or []), F.col("order_id").cast("string").alias("key"), value.alias("value"))

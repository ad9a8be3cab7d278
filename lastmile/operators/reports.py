"""Operational reports over orders, parcels, replies and statuses.

Every report aggregates with partial (map-side) aggregation, so a zipcode or
item holding a large share of the rows reaches the final reducer as one
partial row per map task. Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.text import zipcode_area
from lastmile.functions.time import seconds_between, utc_date, utc_hour, utc_week_start
from lastmile.operators.common import REPLY_ARRIVAL, last_by, ranked

LATE_SECONDS = 120.0


def zipcode_daily_parcels(parcels: DataFrame) -> DataFrame:
    """Daily parcel count, volume, weight and cost per zipcode."""
    return (parcels.groupBy(utc_date(F.col("order_ts")).alias("day"), "zipcode")
            .agg(F.count(F.lit(1)).alias("n_parcels"),
                 F.sum("total_dimensions").alias("total_dimensions"),
                 F.sum("total_weight").alias("total_weight"),
                 F.sum("total_cost").alias("total_cost")))


def top_zipcodes_by_volume(parcels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zipcodes receiving the largest parcel volume."""
    per_zip = (parcels.where(F.col("zipcode").isNotNull()).groupBy("zipcode")
               .agg(F.coalesce(F.sum("total_dimensions"), F.lit(0).cast("long")).alias("volume"),
                    F.count(F.lit(1)).alias("n_parcels")))
    top = ranked(per_zip, [F.col("volume").desc(), F.col("zipcode").asc()], k)
    return top.select("rank", "zipcode", "volume", "n_parcels")


def zipcode_area_rollup(parcels: DataFrame) -> DataFrame:
    """Parcel counts and cost per (area, day), per area and overall."""
    keyed = parcels.select(zipcode_area(F.col("zipcode")).alias("area"),
                           utc_date(F.col("order_ts")).alias("day"), "total_cost")
    rolled = keyed.rollup("area", "day").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_parcels"),
        F.sum("total_cost").alias("total_cost"))
    level = (F.when(F.col("_gid") == 0, F.lit("area_day"))
             .when(F.col("_gid") == 1, F.lit("area")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "area", "day", "n_parcels", "total_cost")


def item_daily_demand(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Daily lines, orders and quantity per item, flagged by whether the
    catalogue knows the item. The flag joins the small per-item result."""
    per_day = (lines.groupBy(utc_date(F.col("order_ts")).alias("day"), "item_id")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_distinct("order_id").alias("n_orders"),
                    F.sum(F.col("quantity").cast("long")).alias("quantity")))
    known = items.select("item_id", F.lit(True).alias("_known"))
    return (per_day.join(known, "item_id", "left")
            .select("day", "item_id", "n_lines", "n_orders", "quantity",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def unknown_item_lines(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines naming items missing from the catalogue, per item id."""
    per_item = (lines.groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_distinct("order_id").alias("n_orders"),
                     F.sum(F.col("quantity").cast("long")).alias("total_quantity")))
    return per_item.join(items.select("item_id"), "item_id", "left_anti")


def top_items_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items ordered in the largest total quantity."""
    per_item = lines.groupBy("item_id").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
    top = ranked(per_item, [F.col("quantity").desc(), F.col("item_id").asc()], k)
    return top.select("rank", "item_id", "quantity")


def order_hourly_profile(first: DataFrame) -> DataFrame:
    """Orders, lines and distinct zipcodes per UTC hour of day."""
    return (first.groupBy(utc_hour(F.col("order_ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(F.col("line_count").cast("long")).alias("n_lines"),
                 F.count_distinct("zipcode").alias("n_zipcodes")))


def order_feed_lag(orders: DataFrame) -> DataFrame:
    """Per UTC day of arrival: records, late records (more than two minutes
    behind their order time) and the largest lag in seconds."""
    lag = seconds_between(F.col("msg_ts"), F.col("order_ts"))
    return (orders.select(utc_date(F.col("msg_ts")).alias("day"), lag.alias("_lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("_lag") > LATE_SECONDS).alias("n_late"),
                 F.max("_lag").alias("max_lag_seconds")))


def status_daily_counts(events: DataFrame) -> DataFrame:
    """Accepted events and distinct orders per UTC day and status text."""
    return (events.groupBy(utc_date(F.col("status_date")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("order_id").alias("n_orders")))


def carrier_reply_daily(replies: DataFrame) -> DataFrame:
    """Requests per UTC day and HTTP status code (null for no reply)."""
    return (replies.groupBy(utc_date(F.col("sent_at")).alias("day"), "status_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("order_ref").alias("n_orders"),
                 F.count("elapsed_ms").alias("n_with_elapsed")))


def order_status_funnel(report: DataFrame) -> DataFrame:
    """Daily funnel from orders to parcels, tracking, statuses and deliveries.
    ``report`` carries ``line_count`` beside the report columns."""
    return (report.groupBy(utc_date(F.col("order_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(F.col("line_count") > 0).alias("n_parcels"),
                 F.count("tracking_number").alias("n_tracked"),
                 F.count("status").alias("n_with_status"),
                 F.count_if(F.col("status") == "delivered").alias("n_delivered")))


def stuck_parcels(ledger: DataFrame, events: DataFrame, status_feed: DataFrame,
                  min_days: int = 7) -> DataFrame:
    """Orders whose last tracking assignment is at least ``min_days`` old at
    the latest status receipt and that have no status event."""
    as_of = status_feed.select(F.max("received_at")).scalar()
    last = last_by(ledger, ["order_id"], list(REPLY_ARRIVAL), ["tracking_number", "sent_at"])
    waiting = last.join(events.select("order_id"), "order_id", "left_anti")
    return (waiting.where(F.col("sent_at") <= as_of - F.expr(f"INTERVAL {min_days} DAYS"))
            .select("order_id", "tracking_number", "sent_at",
                    (seconds_between(as_of, F.col("sent_at")) / F.lit(86400.0)).alias("days_waiting")))


def unmatched_status_events(events: DataFrame, orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Events for unknown orders, or whose tracking number was never assigned
    to their order."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    pairs = ledger.select("order_id", "tracking_number").distinct().withColumn("_paired", F.lit(True))
    joined = (events.join(known, "order_id", "left")
              .join(pairs, ["order_id", "tracking_number"], "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(F.col("_paired").isNull(), F.lit("tracking_mismatch")))
    return (joined.select("recv_id", "order_id", "tracking_number", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def zipcode_weekly_failure_rate(report: DataFrame) -> DataFrame:
    """Per zipcode area and UTC week of the order: orders with a first
    status, how many of those are not 'delivered', and the share."""
    with_status = report.where(F.col("status").isNotNull())
    per_week = (with_status.groupBy(zipcode_area(F.col("zipcode")).alias("area"),
                                    utc_week_start(F.col("order_timestamp")).alias("week_start"))
                .agg(F.count(F.lit(1)).alias("n_orders"),
                     F.count_if(F.col("status") != "delivered").alias("n_failed")))
    return per_week.withColumn("failure_rate", F.col("n_failed").cast("double") / F.col("n_orders"))


def items_ordered_together(first_lines: DataFrame) -> DataFrame:
    """Pairs of items that stand in an order together, and how much more often
    than by chance (``lift``, 1 being chance).

    ``first_lines`` holds the lines of each order's first record. An order has few lines, so its
    pairs are formed inside its own row."""
    baskets = first_lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    with_item = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.select("items", F.explode("items").alias("item_a")).select(
        "item_a", F.explode(F.filter("items", lambda item: item > F.col("item_a"))).alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_orders"))
    one, other = (with_item.select(F.col("item").alias(c), F.col("n").alias(f"_{c}")) for c in ("item_a", "item_b"))
    lift = F.col("n_orders") * baskets.agg(F.count(F.lit(1))).scalar() / (F.col("_item_a") * F.col("_item_b"))
    return counts.join(one, "item_a").join(other, "item_b").select("item_a", "item_b", "n_orders", lift.alias("lift"))


def delivery_wait_curve(ledger: DataFrame, events: DataFrame, posts: DataFrame) -> DataFrame:
    """Share of parcels delivered within so many full days of their first accepted tracking request.

    Parcels still under way at the last receipt of ``posts`` count as open for as long as
    they have waited, so that recent days don't lower the share (a product-limit estimate)."""
    as_of = posts.agg(F.max("received_at")).scalar()
    parcels = ledger.groupBy("order_id").agg(F.min("sent_at").alias("start")).where(F.col("start") <= as_of)
    delivered = events.where("status = 'delivered'").select("order_id", "received_at")
    found = (parcels.join(delivered, "order_id").where("received_at >= start")
             .groupBy("order_id").agg(F.min("received_at").alias("delivered_at")))
    waits = parcels.join(found, "order_id", "left").select(
        "delivered_at", F.floor((F.unix_micros(F.coalesce("delivered_at", as_of)) - F.unix_micros("start")) / 86_400_000_000).cast("int").alias("days"))
    # One row per day from here on, so one task can run through them.
    daily = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count("delivered_at").alias("n_delivered"))
    still, up_to = Window.orderBy(F.desc("days")), Window.orderBy("days")
    left = daily.withColumn("n_open", F.sum("n").over(still)).withColumn(
        "left", F.product(1 - F.col("n_delivered") / F.col("n_open")).over(up_to))
    return left.where("n_delivered > 0").select("days", "n_open", "n_delivered", (1 - F.col("left")).alias("share_delivered"))

"""The parcel stream: order messages in, one keyed parcel message per group out.

Quantities are summed per (order_id, zipcode, order_ts, item) behind a
two-minute event-time watermark. A parcel is emitted once, when the
watermark reaches its order time: its finished item quantities are joined
to the catalogue read for that micro-batch, so catalogue edits show in the
next batch, and summed to volume, weight and cost. A parcel is thus measured
with the catalogue current when it is emitted. Lines already behind the
watermark are dropped and counted in the query progress.
Orders without lines never move the watermark. The checkpoint holds offsets
and open groups, so a restarted stream neither loses nor repeats a message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators.common import keep_where
from lastmile.operators.orders import decode_orders, explode_lines, rejected_orders
from lastmile.operators.parcels import (PARCEL_KEY, line_enrich, line_measures, parcel_encode,
                                        parcel_totals)
from lastmile.sources.tables import append_new, path_kind
from lastmile.streaming.runner import fan_out, start, write_batch

WATERMARK_DELAY = "2 minutes"


def parcel_item_quantities(order_stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Stateful part of the parcel stream: quantity per (parcel, item),
    emitted once when the watermark passes the parcel's order time. All
    items of a parcel share its order time, so they leave in one batch."""
    decoded = decode_orders(order_stream)
    valid = keep_where(decoded, F.col("valid"),
                       ["msg_partition", "msg_offset", "order_id", "zipcode", "order_ts", "items"])
    lines = explode_lines(valid)
    return (lines.withWatermark("order_ts", delay)
            .groupBy(*PARCEL_KEY, "item_id")
            .agg(F.sum(F.col("quantity").cast("long")).alias("quantity")))


def priced_parcels(item_quantities: DataFrame, items: DataFrame) -> DataFrame:
    """Parcel totals of finished (parcel, item) quantities, measured with the
    catalogue as it is now; unknown items and null measures add nothing."""
    return parcel_totals(line_measures(line_enrich(item_quantities, items)))


def parcel_messages(order_stream: DataFrame, items: DataFrame,
                    delay: str = WATERMARK_DELAY) -> DataFrame:
    """Keyed parcel messages (key, value) from a stream of raw order records,
    with the catalogue joined inside the stream (read when it starts)."""
    return parcel_encode(priced_parcels(parcel_item_quantities(order_stream, delay), items))


def start_parcel_stream(spark: SparkSession, order_stream: DataFrame, items, out: str,
                        trigger: dict | None = None, tap=None):
    """Start the parcel stream and its quarantine.

    ``items`` is the catalogue, or a function returning it, which is called
    for every micro-batch so that catalogue edits show in the next batch.
    Messages go to ``<out>/messages`` and, from the same computed batch, to
    ``tap`` (a function of the batch, e.g. a console or topic writer).
    Undecodable records go to ``<out>/quarantine``. Returns both queries.
    """
    catalogue = items if callable(items) else (lambda: items)

    def emit(finished: DataFrame, batch_id: int) -> None:
        messages = parcel_encode(_not_flushed(priced_parcels(finished, catalogue()), out))
        sinks = {"messages": lambda df, bid: write_batch(df, f"{out}/messages", bid)}
        if tap is not None:
            sinks["tap"] = tap
        fan_out(sinks, f"{out}/checkpoints/sinks")(messages, batch_id)

    parcels_q = start(parcel_item_quantities(order_stream), emit,
                      f"{out}/checkpoints/parcels", "append", trigger)
    quarantine_q = start(rejected_orders(order_stream),
                         lambda df, bid: write_batch(df, f"{out}/quarantine", bid),
                         f"{out}/checkpoints/quarantine", "append", trigger)
    return parcels_q, quarantine_q


def held_quantities(spark: SparkSession, out: str) -> DataFrame:
    """What a stopped parcel stream under ``out`` still holds: quantities of (parcel,
    item) whose parcel the watermark hasn't reached. Read from its checkpoint."""
    state = spark.read.format("statestore").load(f"{out}/checkpoints/parcels")
    return state.select("key.*", F.col("value.sum").alias("quantity")).toDF(*PARCEL_KEY, "item_id", "quantity")


def _not_flushed(parcels: DataFrame, out: str) -> DataFrame:
    """``parcels`` without those that ``flush_parcels`` has sent."""
    spark = parcels.sparkSession
    if not path_kind(spark, f"{out}/flushed"):
        return parcels
    sent = spark.read.parquet(f"{out}/flushed").select(*[F.col(c).alias(f"_{c}") for c in PARCEL_KEY])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARCEL_KEY])
    return parcels.join(sent, same, "left_anti")


def flush_parcels(spark: SparkSession, items: DataFrame, out: str) -> DataFrame:
    """Send the parcels that the stopped stream under ``out`` still holds.

    Without a later order nothing would release them. Their messages join the
    stream's under ``<out>/messages``. ``<out>/flushed`` remembers them, so that neither a
    second run nor the stream, started again, sends them again. Returns all
    messages sent this way.
    """
    held = parcel_encode(priced_parcels(held_quantities(spark, out), items), keep=PARCEL_KEY)
    append_new(held, f"{out}/flushed", PARCEL_KEY)
    messages = spark.read.parquet(f"{out}/flushed").select("key", "value")
    write_batch(messages, f"{out}/messages", -1)  # before the stream's first batch
    return messages


def console_tap(df: DataFrame, batch_id: int) -> None:
    """Print every message of a batch as a JSON line, one partition at a time."""
    for row in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(row[0])

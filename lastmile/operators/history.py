"""What happened over time: order timelines, the parcel backlog, lost messages,
and how long messages wait for the parcel stream's watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.time import seconds_between, utc_date
from lastmile.operators.common import ORDER_ARRIVAL
from lastmile.operators.sequence import consecutive_rank, numbered_within, running_max_before
from lastmile.operators.tracking import tracking_request_validate, with_accepted

DELAY_SECONDS = 120


def order_timeline(orders: DataFrame, replies: DataFrame, events: DataFrame) -> DataFrame:
    """Every order record, carrier call and status event of each order id, numbered
    in order of time, with the seconds since the event before.

    At equal times orders come first and statuses last, each in arrival order.
    """

    def part(df: DataFrame, rank: int, source: str, time: str, detail: Column, arrival: tuple) -> DataFrame:
        return df.select("order_id", F.col(time).alias("event_time"), F.lit(source).alias("source"), detail.alias("detail"),
                         F.lit(rank).alias("_rank"), *[c.alias(f"_{i}") for i, c in enumerate(arrival)])

    none = F.lit(None).cast("timestamp")
    valid = tracking_request_validate(replies).where("valid").select("reply_id", "order_id")
    calls = with_accepted(replies).select("reply_id", "sent_at", "accepted.tracking_number").join(valid, "reply_id")
    rows = (part(orders, 0, "order", "order_ts", F.col("zipcode"),
                 (F.col("msg_ts"), F.col("msg_partition").cast("long"), F.col("msg_offset")))
            .unionByName(part(calls, 1, "carrier_call", "sent_at", F.col("tracking_number"), (none, F.lit(0).cast("long"), F.col("reply_id"))))
            .unionByName(part(events, 2, "status", "status_date", F.col("status"),
                              (F.col("received_at"), F.lit(0).cast("long"), F.col("recv_id")))))
    numbered = numbered_within(rows, "order_id", ["event_time", "_rank", "_0", "_1", "_2"], "event_time")
    return numbered.select("order_id", "seq", "event_time", "source", "detail",
                           seconds_between(F.col("event_time"), F.col("previous")).alias("wait_seconds"))


def pending_backlog(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC day: tracking numbers assigned, closed by a first status, and still
    without one at the end of the day.

    Days run without gaps from the first assignment to the last assignment or event.
    """
    sent = ledger.groupBy("order_id", utc_date(F.col("sent_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    seen = events.groupBy("order_id").agg(F.min(utc_date(F.col("received_at"))).alias("closed"))
    rows = sent.join(seen, "order_id", "left")
    waits = F.col("closed").isNull() | (F.col("closed") > F.col("day"))
    # Each assignment adds to the backlog on its day and leaves it on the day of the first event.
    steps = rows.select(F.inline(F.array(
        F.struct("day", F.col("n").alias("new"), F.when(waits, F.col("n")).otherwise(0).alias("step")),
        F.struct(F.when(waits, F.col("closed")).alias("day"), F.lit(0).cast("long").alias("new"), (-F.col("n")).alias("step")))))
    daily = steps.where("day IS NOT NULL").groupBy("day").agg(F.sum("new").alias("n_new"), F.sum("step").alias("step"))
    known = (ledger.select(utc_date(F.col("sent_at")).alias("sent"), utc_date(F.col("sent_at")).alias("seen"))
             .unionByName(events.select(F.lit(None).cast("date").alias("sent"), utc_date(F.col("received_at")).alias("seen"))))
    calendar = known.agg(F.min("sent").alias("a"), F.max("seen").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    upto = Window.orderBy("day")  # one row per day
    totals = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("step", F.lit(0)).alias("step"))
    return totals.select("day", "n_new", (F.col("n_new") - F.col("step")).alias("n_closed"), F.sum("step").over(upto).alias("n_pending"))


def offset_runs(feed: DataFrame) -> DataFrame:
    """Runs of consecutive offsets in each topic partition, with the number of
    messages lost directly before each run.

    Offset minus rank is constant within a run, and a partition's runs are
    compared with the run before through a running maximum.
    """
    place = ["msg_partition", "msg_offset"]
    ranked = consecutive_rank(feed.groupBy(*place).agg(F.min("msg_ts").alias("msg_ts")), place, name="_r")
    runs = ranked.groupBy("msg_partition", (F.col("msg_offset") - F.col("_r")).alias("_run")).agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.min_by("msg_ts", "msg_offset").alias("first_ts"), F.max_by("msg_ts", "msg_offset").alias("last_ts"))
    ends = runs.withColumn("_end", F.struct(F.col("msg_partition").alias("p"), F.col("last_offset").alias("o")))
    after = running_max_before(ends, ["msg_partition", "first_offset"], "_end", name="_before")
    expected = F.when(F.col("_before.p") == F.col("msg_partition"), F.col("_before.o") + 1).otherwise(0)
    return after.select("msg_partition", "first_offset", "last_offset", "first_ts", "last_ts", (F.col("first_offset") - expected).alias("n_lost"))


def judged_lateness(orders: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Records with lines, the largest order time that arrived before each
    (``max_before``), and whether the parcel stream drops it as ``late``."""
    scanned = running_max_before(orders.where(F.col("line_count") > 0), list(ORDER_ARRIVAL), "order_ts", name="max_before")
    behind = F.col("order_ts") < F.col("max_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return scanned.withColumn("late", F.coalesce(behind, F.lit(False)))


def emit_delays(orders: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per UTC day of arrival: messages, late ones, ones still open at the end of
    the feed, and exact quantiles of the seconds from arrival to emission.

    A message leaves when the largest order time reaches its own plus the delay.
    Arrivals that raise the maximum are lined up with all messages by that time,
    latest first, so each message takes up the next such arrival.
    """
    judged = judged_lateness(orders.select(*ORDER_ARRIVAL, "order_ts", "line_count"), delay_seconds)
    due = F.unix_micros("order_ts") + delay_seconds * 1_000_000
    waiting = judged.where("not late").select(*ORDER_ARRIVAL, (-due).alias("_at"), F.lit(1).alias("_kind"), (F.unix_micros("max_before") >= due).alias("_now"))
    raising = judged.where("max_before IS NULL OR order_ts > max_before").select(
        *ORDER_ARRIVAL, (-F.unix_micros("order_ts")).alias("_at"), F.lit(0).alias("_kind"), F.lit(False).alias("_now"))
    lined = waiting.unionByName(raising).withColumn("_mark", F.when(F.col("_kind") == 0, F.struct("_at", "msg_ts")))
    met = running_max_before(lined, ["_at", "_kind", *ORDER_ARRIVAL], "_mark", name="_next").where("_kind = 1")
    emitted = F.when(F.col("_now"), F.col("msg_ts")).otherwise(F.col("_next.msg_ts"))
    delays = met.select(utc_date(F.col("msg_ts")).alias("day"), *ORDER_ARRIVAL, seconds_between(emitted, F.col("msg_ts")).alias("delay"))
    daily = judged.groupBy(utc_date(F.col("msg_ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late"))
    ranked = numbered_within(delays.where("delay IS NOT NULL"), "day", ["delay", *ORDER_ARRIVAL], "delay")
    m = delays.groupBy("day").agg(F.count("delay").alias("m"), F.max("delay").alias("max_seconds"))
    at = lambda percent: F.max(F.when(F.col("seq") == F.expr(f"(m * {percent} + 99) div 100"), F.col("delay")))
    quantiles = ranked.join(F.broadcast(m), "day").groupBy("day").agg(
        at(50).alias("p50_seconds"), at(95).alias("p95_seconds"))
    return (daily.join(m, "day", "left").join(quantiles, "day", "left")
            .select("day", "n", "n_late", (F.col("n") - F.col("n_late") - F.coalesce("m", F.lit(0))).alias("n_open"),
                    "p50_seconds", "p95_seconds", "max_seconds"))

"""Streaming jobs over the order, reply and status logs.

Each job reads its logs with ``readStream`` and writes every micro-batch
under its batch id through ``foreachBatch``, so a replayed batch overwrites
itself. The functions named after queries run a job into a fresh folder
under the shared checkpoint root with an ``availableNow`` trigger and read
the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastmile.operators import orders, statuses
from lastmile.operators.common import ORDER_ARRIVAL, keep_where
from lastmile.operators.history import DELAY_SECONDS, judged_lateness
from lastmile.operators.tracking import accepted_responses
from lastmile.plans.jobs import ARCHIVE_COLUMNS, status_ingest_batch
from lastmile.plans.refresh import merge_increment, read_report
from lastmile.plans.report_store import current_version
from lastmile.schemas import TABLE_SCHEMAS
from lastmile.session import run_folder
from lastmile.sources.tables import own_folder, path_kind, read_table, stream_table
from lastmile.streaming.parcels import WATERMARK_DELAY, flush_parcels, start_parcel_stream
from lastmile.streaming.runner import run_to_end, start, write_batch


# Parcels ------------------------------------------------------------------

def parcel_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed parcel messages of the order stream, each emitted once its
    group is two minutes behind the latest order time."""
    out = run_folder(spark, "parcel-stream")
    queries = start_parcel_stream(spark, stream_table(spark, folder, "order_feed"),
                                  lambda: read_table(spark, folder, "item_master"), out)
    run_to_end(*queries)
    return spark.read.parquet(f"{out}/messages").select("key", "value")


def parcel_flush_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the parcels that the parcel stream holds when orders stop coming."""
    out = run_folder(spark, "parcel-flush")
    items = read_table(spark, folder, "item_master")
    run_to_end(*start_parcel_stream(spark, stream_table(spark, folder, "order_feed"), items, out))
    return flush_parcels(spark, items, out)


def late_orders(orders_df: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Records with lines whose order time is behind the watermark formed by
    the records that arrived before them: the largest earlier order time
    minus the delay. Orders without lines neither move it nor count."""
    watermark = F.col("max_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (judged_lateness(orders_df.select(*ORDER_ARRIVAL, "order_id", "order_ts", "line_count"), delay_seconds)
            .where("late").select("msg_partition", "msg_offset", "order_id", "order_ts", watermark.alias("watermark")))


def stream_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages the parcel stream drops as late, one record at a time."""
    return late_orders(orders.valid_orders(read_table(spark, folder, "order_feed")))


def stream_zipcode_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Records per zipcode in one-hour event-time windows, each window
    emitted once the watermark passes its end."""
    out = run_folder(spark, "zipcode-windows")
    decoded = orders.decode_orders(stream_table(spark, folder, "order_feed"))
    rows = keep_where(decoded, F.col("valid") & (F.col("line_count") > 0), ["zipcode", "order_ts"])
    counts = (rows.withWatermark("order_ts", WATERMARK_DELAY)
              .groupBy(F.window("order_ts", "1 hour"), "zipcode").count()
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "zipcode", F.col("count").alias("n")))
    run_to_end(start(counts, lambda df, bid: write_batch(df, f"{out}/windows", bid),
                     f"{out}/checkpoint", "append"))
    return spark.read.parquet(f"{out}/windows").select("window_start", "window_end", "zipcode", "n")


# Archive and dedup --------------------------------------------------------

def archive_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Store every record of one batch as received, raw JSON beside the
    decoded columns, and the undecodable ones in the quarantine."""
    decoded = orders.decode_orders(batch).select(*ARCHIVE_COLUMNS, "msg_ts")
    decoded.persist()
    try:
        write_batch(decoded, f"{out}/archive", batch_id)
        write_batch(decoded.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine", batch_id)
    finally:
        decoded.unpersist()


def order_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order record as received with its decoded columns or reason."""
    out = run_folder(spark, "order-archive")
    query = start(stream_table(spark, folder, "order_feed"),
                  lambda df, bid: archive_batch(df, out, bid), f"{out}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{out}/archive").select(*ARCHIVE_COLUMNS)


def first_copies(order_stream: DataFrame) -> DataFrame:
    """Per distinct message (SHA-256 digest and length of its bytes): its
    first arrival and the micro-batch times it was first and last seen.

    Run in update mode, the state store keeps one entry per distinct
    message, and each micro-batch emits the messages it touched; a message
    is new in the batch exactly when it was first and last seen in it. The
    first arrival within a batch is a map-side combining ``min_by``."""
    valid = orders.valid_orders(order_stream, with_value=True)
    keyed = valid.select(
        F.sha2(F.col("msg_value"), 256).alias("_digest"), F.length("msg_value").alias("_len"),
        F.struct(*ORDER_ARRIVAL).alias("_arrival"), F.struct(*orders.DECODED_COLUMNS).alias("_row"),
        F.current_timestamp().alias("_seen"))
    return keyed.groupBy("_digest", "_len").agg(
        F.min_by("_row", "_arrival").alias("_first"),
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))


def write_new_copies(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write the messages first seen in this micro-batch."""
    new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select("_first.*")
    write_batch(new, f"{out}/rows", batch_id)


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Order records without resent copies: the first arrival of each
    distinct message."""
    out = run_folder(spark, "order-dedup")
    query = start(first_copies(stream_table(spark, folder, "order_feed")),
                  lambda df, bid: write_new_copies(df, out, bid), f"{out}/checkpoint", "update")
    run_to_end(query)
    return spark.read.parquet(f"{out}/rows").select(*orders.DECODED_COLUMNS)


# Statuses -----------------------------------------------------------------

def status_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted status events appended to the status log."""
    out = run_folder(spark, "status-ingest")
    query = start(stream_table(spark, folder, "status_feed"),
                  lambda df, bid: status_ingest_batch(df, out, bid), f"{out}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{out}/status_log").select(*statuses.EVENT_COLUMNS)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running event and distinct-order counts per status value.

    Two stateful queries share the status stream: one counts events, the
    other first drops repeated (status, order) pairs and then counts. Both
    keep only per-status totals and the seen pairs in their state stores
    and rewrite their small result table every micro-batch."""
    out = run_folder(spark, "status-counts")
    events = statuses.accepted_statuses(stream_table(spark, folder, "status_feed"))
    n = events.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    n_orders = (events.select("status", "order_id").dropDuplicates(["status", "order_id"])
                .groupBy("status").agg(F.count(F.lit(1)).alias("n_orders")))

    def overwrite(path):
        return lambda df, bid: df.write.mode("overwrite").parquet(path)

    run_to_end(start(n, overwrite(f"{out}/n"), f"{out}/checkpoints/n", "complete"),
               start(n_orders, overwrite(f"{out}/n_orders"), f"{out}/checkpoints/n_orders", "complete"))
    return (spark.read.parquet(f"{out}/n").join(spark.read.parquet(f"{out}/n_orders"), "status", "left")
            .select("status", "n", F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders")))


# Reporting table ----------------------------------------------------------

_ENVELOPE = ("source string, msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key binary, "
             "msg_value binary, reply_id bigint, sent_at timestamp, order_ref string, status_code int, "
             "body string, error string, elapsed_ms int, recv_id bigint, received_at timestamp, "
             "endpoint string")


def _envelope(df: DataFrame, source: str) -> DataFrame:
    cols = [c.split()[0] for c in _ENVELOPE.split(", ")]
    types = {c.split()[0]: c.split()[1] for c in _ENVELOPE.split(", ")}
    return df.select(*[F.lit(source).alias("source") if c == "source"
                       else (F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c))
                       for c in cols])


def report_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Merge one micro-batch of the three logs into the report.

    Only this batch's rows are parsed. Accepted replies and status events
    are appended to the parsed tracking ledger and status log under the
    batch id (a replayed batch overwrites its own part); orders inserted now
    look back into those parsed logs. Rejected orders and statuses go to
    the quarantine. What several steps need is staged in files, which are
    read in splits of bounded size, however large the batch is."""
    spark = batch.sparkSession
    with own_folder(spark, f"{out}/staged") as staged:
        batch.write.partitionBy("source").parquet(f"{staged}/rows")

        def received(name: str) -> DataFrame:
            path = f"{staged}/rows/source={name}"
            reader = spark.read.schema(TABLE_SCHEMAS[name])
            return reader.parquet(path) if path_kind(spark, path) else spark.createDataFrame([], TABLE_SCHEMAS[name])

        def stage(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{staged}/{name}")
            return spark.read.schema(df.schema).parquet(f"{staged}/{name}")

        write_batch(accepted_responses(received("carrier_replies")), f"{out}/tracking_ledger", batch_id)
        checked = stage(statuses.status_validate(received("status_feed")), "statuses")
        write_batch(checked.where(F.col("reject_reason").isNull()).select(*statuses.EVENT_COLUMNS),
                    f"{out}/status_log", batch_id)
        write_batch(checked.where(F.col("reject_reason").isNotNull()).select("recv_id", "reject_reason"),
                    f"{out}/quarantine/statuses", batch_id)
        decoded = stage(orders.decode_orders(received("order_feed")).select(
            "msg_partition", "msg_offset", "msg_ts", "order_id", "zipcode", "items", "order_ts", "line_count",
            "reject_reason"), "orders")
        write_batch(decoded.where(F.col("reject_reason").isNotNull()).select(
            "msg_partition", "msg_offset", "reject_reason"), f"{out}/quarantine/orders", batch_id)

        def parsed(name: str, only_this: bool) -> DataFrame:
            df = spark.read.parquet(f"{out}/{name}")
            keep = F.col("batch_id") == batch_id if only_this else F.col("batch_id") <= batch_id
            return df.where(keep).drop("batch_id")

        merge_increment(decoded.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                        parsed("tracking_ledger", True), parsed("tracking_ledger", False),
                        parsed("status_log", True), parsed("status_log", False),
                        current_version(spark, f"{out}/report"))


def refresh_from_streams(spark: SparkSession, folder: str, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the report under ``out`` current from the three logs in ``folder``.

    The checkpoint tracks the files read, so every file is loaded once, however
    late it lands and whatever times its rows carry. ``run_to_end`` tells how many
    rows of each log were read, as counted by the same pass."""
    union = (_envelope(stream_table(spark, folder, "order_feed"), "order_feed")
             .unionByName(_envelope(stream_table(spark, folder, "carrier_replies"), "carrier_replies"))
             .unionByName(_envelope(stream_table(spark, folder, "status_feed"), "status_feed")))
    counted = union.observe("read", *[F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in ("order_feed", "carrier_replies", "status_feed")])
    return start(counted, lambda df, bid: report_batch(df, out, bid), f"{out}/checkpoint", trigger=trigger)


def stream_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting table kept current from the order, reply and status
    streams, one merge per micro-batch."""
    out = run_folder(spark, "report-stream")
    run_to_end(refresh_from_streams(spark, folder, out))
    return read_report(spark, f"{out}/report")

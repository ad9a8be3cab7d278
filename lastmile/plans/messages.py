"""Jobs that send messages which the streams could not: parcels of late orders,
and orders repaired into wire format. A second run sends nothing again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators import orders, parcels
from lastmile.operators.history import judged_lateness
from lastmile.session import run_folder
from lastmile.sources.tables import append_new, read_table


def missed_parcels(records: DataFrame, items: DataFrame) -> DataFrame:
    """Totals of the parcels whose records all arrived behind the parcel stream's watermark."""
    judged = judged_lateness(records)
    known = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parcels.PARCEL_KEY]
    missed = (judged.groupBy(*parcels.PARCEL_KEY).agg(F.bool_and("late").alias("missed")).where("missed")
              .select(*[F.col(c).alias(f"_{c}") for c in parcels.PARCEL_KEY]))
    late = judged.where("late").join(missed, known[0] & known[1] & known[2], "left_semi")
    return parcels.parcel_totals(parcels.measured_lines(late, items)).select(*parcels.TOTAL_COLUMNS)


def send_missed_parcels(spark: SparkSession, folder: str, out: str) -> None:
    """Append the messages of missed parcels, beside their parcel's key, to ``<out>/messages``."""
    totals = missed_parcels(orders.valid_orders(read_table(spark, folder, "order_feed")), read_table(spark, folder, "item_master"))
    append_new(parcels.parcel_encode(totals, keep=parcels.PARCEL_KEY), f"{out}/messages", parcels.PARCEL_KEY)


def missed_parcel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of parcels that the parcel stream dropped as late."""
    out = run_folder(spark, "missed-parcels")
    send_missed_parcels(spark, folder, out)
    return spark.read.parquet(f"{out}/messages").select("key", "value")


def send_repaired_orders(spark: SparkSession, folder: str, out: str) -> None:
    """Append repaired orders to ``<out>/messages`` and put all other rejected records in ``<out>/quarantine``."""
    feed, place = read_table(spark, folder, "order_feed"), ["msg_partition", "msg_offset"]
    append_new(orders.repaired_orders(feed), f"{out}/messages", place)
    sent = spark.read.parquet(f"{out}/messages").select(*place)
    orders.rejected_orders(feed).join(sent, place, "left_anti").write.mode("overwrite").parquet(f"{out}/quarantine")


def order_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected orders in the manual's message shape, sent again in wire format."""
    out = run_folder(spark, "order-repair")
    send_repaired_orders(spark, folder, out)
    return spark.read.parquet(f"{out}/messages")

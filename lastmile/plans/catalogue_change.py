"""Correcting stored parcels when the item table is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators.catalogue import item_volume
from lastmile.operators.joins import dimension_join
from lastmile.operators.orders import explode_lines
from lastmile.operators.parcels import PARCEL_KEY, TOTAL_COLUMNS
from lastmile.sources.tables import path_kind

MEASURES = {"dimensions": "dimensions", "weight": "weight", "cost": "price"}


def compared_parcels(orders: DataFrame, old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Totals of every parcel under both catalogues, from one pass over the lines:
    ``old_dimensions``, ``new_dimensions`` and so on for weight and cost."""

    def side(items: DataFrame, name: str) -> DataFrame:
        return item_volume(items).select("item_id", *[F.col(c).cast("long").alias(f"{name}_{m}") for m, c in MEASURES.items()])

    both = side(old_items, "old").join(side(new_items, "new"), "item_id", "full")
    lines = explode_lines(orders.select("msg_partition", "msg_offset", *PARCEL_KEY, "items"))
    measured = dimension_join(lines, both, "item_id", "left", salt_cols=["msg_partition", "msg_offset", "line_no"])
    return measured.groupBy(*PARCEL_KEY).agg(*[
        F.sum(F.col(f"{name}_{m}") * F.col("quantity")).alias(f"{name}_{m}") for m in MEASURES for name in ("old", "new")])


def changed_parcels(orders: DataFrame, old_items: DataFrame, new_items: DataFrame) -> DataFrame:
    """The parcels whose volume, weight or cost differs between two catalogues; null differs from any number."""
    same = [F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}")) for m in MEASURES]
    return compared_parcels(orders, old_items, new_items).where(~(same[0] & same[1] & same[2]))


def correct_parcels(spark: SparkSession, orders: DataFrame, old_items: DataFrame, new_items: DataFrame, out: str) -> DataFrame:
    """Bring the parcel table under ``out`` from the old catalogue to the new one
    and return the changes, as written.

    The table is kept as numbered versions, since Spark can't replace a table that
    it reads; ``current_parcels`` reads the latest. When ``old_items`` equal
    ``new_items``, nothing changes and no version is written.
    """
    version = _latest(spark, out)
    changes_path = f"{out}/changes/version={version + 1}"
    changed_parcels(orders, old_items, new_items).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    if not changes.isEmpty():
        stored = current_parcels(spark, out)
        key = changes.select(*[F.col(c).alias(f"_{c}") for c in PARCEL_KEY], F.struct(*[f"new_{m}" for m in MEASURES]).alias("_new"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARCEL_KEY]
        totals = [F.when(F.col("_new").isNull(), F.col(f"total_{m}")).otherwise(F.col(f"_new.new_{m}")).alias(f"total_{m}") for m in MEASURES]
        (stored.join(key, same[0] & same[1] & same[2], "left").select(*PARCEL_KEY, *totals)
         .write.mode("overwrite").parquet(f"{out}/parcels/version={version + 1}"))
    return changes


def store_parcels(totals: DataFrame, out: str) -> None:
    """Write the first version of the parcel table under ``out``."""
    totals.select(*TOTAL_COLUMNS).write.mode("overwrite").parquet(f"{out}/parcels/version=0")


def _latest(spark: SparkSession, out: str) -> int:
    version = 0
    while path_kind(spark, f"{out}/parcels/version={version + 1}/_SUCCESS"):
        version += 1
    return version


def current_parcels(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/parcels/version={_latest(spark, out)}")

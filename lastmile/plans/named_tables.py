"""Tables that users read by name: the tracking ledger and the inserted orders.

The ledger is written whole into a new folder for each update, and a view with
its name then moves to that folder, so readers see the old ledger or the new one.
Orders are appended to a catalogue table that is created when it is absent.
Running the same update or insert again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators.orders import first_orders
from lastmile.operators.statuses import ledger_status_update
from lastmile.operators.warehouse import after, analytics_rows, cursor_value
from lastmile.session import run_folder

ORDER_COLUMNS = ("order_id BIGINT, zipcode STRING, items STRING, order_timestamp TIMESTAMP, "
                 "tracking_number STRING, status STRING, status_date TIMESTAMP, sync STRING")
REPEAT_COLUMNS = "msg_partition INT, msg_offset BIGINT, order_id BIGINT, reason STRING, sync STRING"


def update_ledger(ledger: DataFrame, events: DataFrame, path: str, view: str | None = None) -> tuple[str, int]:
    """Write ``ledger`` with the latest statuses in ``events`` to a new folder below
    ``path`` and let ``view`` show it. Returns the folder and the number of changed rows."""
    spark, folder = ledger.sparkSession, f"{path}/{uuid.uuid4().hex[:12]}"
    ledger_status_update(ledger, events).write.parquet(folder)
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}`")
    return folder, spark.read.parquet(folder).where("changed").count()


def create_order_table(spark: SparkSession, table: str, path: str | None = None) -> None:
    """Create ``table`` and ``<table>_repeats`` if they are absent, below ``path`` or in the warehouse."""
    for name, columns in ((table, ORDER_COLUMNS), (f"{table}_repeats", REPEAT_COLUMNS)):
        place = f"LOCATION '{path}/{name}'" if path else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (sync) {place}")


def insert_orders(records: DataFrame, table: str, sync: str) -> int:
    """Append the orders among valid ``records`` whose id ``table`` doesn't hold yet,
    each from its first record, under the name of this ``sync``.

    The other records go to ``<table>_repeats`` with the reason. Returns their number.
    One sync runs at a time.
    """
    spark = records.sparkSession
    first = first_orders(records, ["msg_partition", "msg_offset", "zipcode", "items", "order_ts"])
    new = first.join(spark.table(table).select("order_id"), "order_id", "left_anti")
    rows = analytics_rows(new).drop("msg_partition", "msg_offset").withColumn("sync", F.lit(sync))
    rows.write.insertInto(table)

    # Judged by what the table holds now, so that a sync cut short after the insert finds the same repeats.
    held = spark.table(table).select("order_id", (F.col("sync") == sync).alias("_now"))
    origin = first.select("order_id", F.struct("msg_partition", "msg_offset").alias("_first"))
    is_first = F.struct("msg_partition", "msg_offset") == F.col("_first")
    repeats = (records.select("msg_partition", "msg_offset", "order_id").join(origin, "order_id").join(held, "order_id")
               .where(~is_first | ~F.col("_now"))
               .select("msg_partition", "msg_offset", "order_id",
                       F.when(F.col("_now"), "repeated in sync").otherwise("already in table").alias("reason")))
    known = spark.table(f"{table}_repeats").where(F.col("sync") == sync)
    (repeats.join(known.select("msg_partition", "msg_offset"), ["msg_partition", "msg_offset"], "left_anti")
     .withColumn("sync", F.lit(sync)).write.insertInto(f"{table}_repeats"))
    return spark.table(f"{table}_repeats").where(F.col("sync") == sync).count()


def insert_after_last_sync(records: DataFrame, sync_log: DataFrame) -> DataFrame:
    """What the next sync appends to a table that holds all orders up to the last recorded one."""
    spark, table = records.sparkSession, f"orders_{uuid.uuid4().hex[:12]}"
    path = run_folder(spark, "order-table")
    create_order_table(spark, table, path)
    late = F.coalesce(after(F.col("msg_ts"), cursor_value(sync_log, None)), F.lit(False))
    insert_orders(records.where(~late), table, "before")
    insert_orders(records.where(late), table, "next")
    for name in (table, f"{table}_repeats"):
        spark.sql(f"DROP TABLE {name}")  # the name alone; the files stay in the run's folder
    rows = spark.read.schema(ORDER_COLUMNS).parquet(f"{path}/{table}")
    return rows.where("sync = 'next'").select("order_id", "zipcode", "items", "order_timestamp")

"""Copying the reporting table into a relational warehouse over JDBC.

The warehouse table has the order id as primary key. Spark computes the
change set against the table's current content: new orders are inserted,
orders whose tracking number or status changed are updated. Inserts are
appended through Spark's JDBC writer in parallel; updates are written to a
staging table and applied with one set-based UPDATE in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.schemas import REPORT_COLUMNS

UPDATE_COLUMNS = ["tracking_number", "status", "status_date"]


def report_changes(report: DataFrame, current: DataFrame) -> DataFrame:
    """Rows to write so that ``current`` equals ``report``: ``op`` is
    'insert' for new order ids and 'update' where tracking or status moved."""
    cur = current.select("order_id", *[F.col(c).alias(f"_old_{c}") for c in UPDATE_COLUMNS],
                         F.lit(True).alias("_exists"))
    joined = report.select(*REPORT_COLUMNS).join(cur, "order_id", "left")
    changed = F.lit(False)
    for c in UPDATE_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    op = F.when(F.col("_exists").isNull(), F.lit("insert")).when(changed, F.lit("update"))
    return joined.select(op.alias("op"), *REPORT_COLUMNS).where(F.col("op").isNotNull())


def export_report_jdbc(spark: SparkSession, report: DataFrame, url: str, table: str,
                       properties: dict[str, str], num_partitions: int = 8) -> dict[str, int]:
    """Bring the warehouse table up to date with ``report``."""
    current = spark.read.jdbc(url, table, properties=properties)
    changes = report_changes(report, current).persist()
    try:
        inserts = changes.where("op = 'insert'").drop("op")
        updates = changes.where("op = 'update'").select("order_id", *UPDATE_COLUMNS)
        inserts.repartition(num_partitions).write.jdbc(url, table, mode="append", properties=properties)
        staging = f"{table}_updates"
        updates.write.jdbc(url, staging, mode="overwrite", properties=properties)
        sets = ", ".join(f"{c} = s.{c}" for c in UPDATE_COLUMNS)
        statement = (f"UPDATE {table} SET {sets} FROM {staging} s "
                     f"WHERE {table}.order_id = s.order_id")
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            conn.createStatement().executeUpdate(statement)
        finally:
            conn.close()
        return {"inserted": inserts.count(), "updated": updates.count()}
    finally:
        changes.unpersist()

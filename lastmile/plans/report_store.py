"""The reporting table as versions of files, with an index of its order ids.

Report files lie in one folder per order date and write, and no file is ever
changed. A version names the folder that is current for each date; it counts
once its own table is complete, which Spark marks with ``_SUCCESS`` as the last
step of a write. Readers therefore see the old report or the new one, also when
a write was cut short. The rows that a version inserted or updated lie beside it
and become visible with it. Folders that no version in use names can be
deleted by whoever keeps the storage.

The index holds the order date of every id in the report, sorted by id, so
that row groups can be skipped by their bounds. It tells which dates may need a
change without reading the report. Dates of orders never change, so each
version only adds to the index; many small parts are joined into one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.sources.tables import children, path_kind

REPORT_SCHEMA = ("order_id bigint, zipcode string, items string, order_timestamp timestamp, "
                 "tracking_number string, status string, status_date timestamp, line_count int, "
                 "order_date date")
INDEX_SCHEMA = "order_id bigint, order_date date"
CHANGE_SCHEMA = f"change string, {REPORT_SCHEMA}"
VERSION_SCHEMA = "kind string, order_date date, part string"
INDEX_PARTS = 32  # more are joined into one


@dataclass
class ReportVersion:
    """The files of one version below ``path``: a part per order date, the parts of the index, and what it changed."""
    spark: SparkSession
    path: str
    number: int = 0
    parts: dict = field(default_factory=dict)
    index: list[str] = field(default_factory=list)
    change: str | None = None

    def read(self, dates=None) -> DataFrame:
        """All orders, or those of some dates; only their files are opened."""
        chosen = [part for date, part in self.parts.items() if dates is None or date in dates]
        if not chosen:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(*[f"{self.path}/{part}" for part in chosen])

    def changes(self) -> DataFrame:
        """The orders that this version inserted or updated, as they are in it; ``change`` tells which."""
        if not self.change:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.path}/{self.change}")

    def dates_of(self, order_ids: DataFrame) -> DataFrame:
        """``order_id`` and ``order_date`` of those of the ``order_ids``, repeated or not, that the report holds."""
        bounds = order_ids.agg(F.min("order_id"), F.max("order_id")).first() if self.index else (None, None)
        if bounds[0] is None:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        held = self.spark.read.schema(INDEX_SCHEMA).parquet(*[f"{self.path}/{part}" for part in self.index])
        return held.where(F.col("order_id").between(*bounds)).join(order_ids, "order_id", "left_semi")


def current_version(spark: SparkSession, path: str) -> ReportVersion:
    """The latest complete version of the report at ``path``; an empty one when there is none."""
    done = [int(name.removeprefix("v=")) for name in children(spark, f"{path}/versions")
            if path_kind(spark, f"{path}/versions/{name}/_SUCCESS")]
    if not done:
        return ReportVersion(spark, path)
    # One row for each date and each part of the index, so never many.
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions/v={max(done)}").collect()
    parts = {kind: [r.part for r in rows if r.kind == kind] for kind in ("index", "change")}
    return ReportVersion(spark, path, max(done), {r.order_date: r.part for r in rows if r.kind == "orders"}, parts["index"], *parts["change"])


def publish(held: ReportVersion, inserted: DataFrame, updated: DataFrame, dates: list | None = None) -> ReportVersion:
    """A new version with the orders ``inserted`` and the new rows of those ``updated``; ``held`` itself when there are none.

    ``dates`` are the order dates of both, looked up when not given; only these are written anew. Both frames are
    computed once, for the table of changes; everything else reads that table. Of two writers that start
    from the same version, the second to finish raises an error and changes nothing.
    """
    spark, path = held.spark, held.path
    run = uuid.uuid4().hex[:12]
    (inserted.withColumn("change", F.lit("insert")).unionByName(updated.withColumn("change", F.lit("update")))
     .write.parquet(f"{path}/changes/{run}"))
    changes = ReportVersion(spark, path, change=f"changes/{run}").changes()
    if dates is None:  # one row per day of history
        dates = [r[0] for r in changes.select("order_date").distinct().collect()]
    if not dates:
        return held
    replaced = changes.where(F.col("change") == "update").select("order_id")
    orders = held.read(dates).join(replaced, "order_id", "left_anti").unionByName(changes.drop("change"))
    # Rebalancing gathers each date into few files and still splits a date that holds many of the orders.
    (orders.withColumn("day", F.col("order_date")).hint("rebalance", "day")
     .write.partitionBy("day").parquet(f"{path}/orders/{run}"))
    # A date without any order left has no folder.
    parts = {d: p for d, p in held.parts.items() if d not in dates} | {
        d: f"orders/{run}/day={d}" for d in dates if path_kind(spark, f"{path}/orders/{run}/day={d}")}
    index, entries = held.index, changes.where(F.col("change") == "insert").select("order_id", "order_date")
    if len(index) >= INDEX_PARTS:
        entries = entries.unionByName(spark.read.schema(INDEX_SCHEMA).parquet(*[f"{path}/{part}" for part in index]))
        index = []
    entries.sort("order_id").write.parquet(f"{path}/index/{run}")
    version = ReportVersion(spark, path, held.number + 1, parts, [*index, f"index/{run}"], f"changes/{run}")
    rows = [*[("orders", date, part) for date, part in parts.items()], *[("index", None, part) for part in version.index], ("change", None, version.change)]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/versions/v={version.number}")
    return version

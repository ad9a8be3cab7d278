"""Global order statistics without moving all rows into one partition.

All operators range-partition rows by a unique sort key, work inside each
partition in sorted order, and carry a small per-partition summary (one row
per partition, so broadcasting it is bounded by the partition count) across
partitions. A key value holding many rows does not matter because the sort
key is unique per row. Both checkpoint to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _sorted_partitions(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partition and sort once, then number partitions and rows.

    The sorted partitions are checkpointed to the shared checkpoint folder:
    the per-row pass and the per-partition summary both read the same
    partitions, and a task retried after a lost executor reads them back
    instead of recomputing a range shuffle whose bounds come from sampling.
    """
    from lastmile.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = _partition_count(df, partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    return ordered.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))


def consecutive_rank(df: DataFrame, order: Sequence[str], partitions: int | None = None,
                     name: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``order``, which must be unique per row.

    Ranks are consecutive whatever the partitioning, and deterministic: a
    recomputed task re-reads the same range partition in the same order.
    """
    parts = _sorted_partitions(df, order, partitions)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (parts.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local + F.lit(1))
            .drop("_pid", "_mid", "_offset"))


def running_max_before(df: DataFrame, order: Sequence[str], value: str,
                       partitions: int | None = None, name: str = "max_before") -> DataFrame:
    """Add the largest ``value`` among rows strictly earlier by ``order``
    (unique per row); null for the first row."""
    parts = _sorted_partitions(df, order, partitions)
    w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    inside = parts.withColumn("_inside", F.max(value).over(w))
    maxima = parts.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    carried = maxima.select(
        "_pid", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    return (inside.join(F.broadcast(carried), "_pid")
            .withColumn(name, F.greatest("_inside", "_carry"))
            .drop("_pid", "_mid", "_inside", "_carry"))


def numbered_within(df: DataFrame, key: str, order: Sequence[str], value: str,
                    partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order`` as ``seq``, with ``previous``:
    the ``value`` of the key's row before, null for its first row.

    ``key`` is never null. A key's rows may span many partitions: a partition's
    first key goes on from the rows that earlier partitions hold of it.
    """
    parts = _sorted_partitions(df, [key, *order], partitions)
    w = Window.partitionBy("_pid").orderBy("_mid")
    row = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    begins = F.col("_before").isNull() | (F.col("_before.k") != F.col(key))
    counted = (parts.withColumn("_before", F.lag(row).over(w))
               .withColumn("_start", F.max(F.when(begins, F.col("_mid"))).over(w)))
    ends = counted.groupBy("_pid").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"),
        F.max_by(row, "_mid").alias("_end"), (F.max("_mid") - F.max("_start") + 1).alias("_tail"))
    # One row per partition: rows of its first key in earlier partitions, and the row just before it.
    same_last = Window.partitionBy("_last").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("*", F.sum("_tail").over(same_last).alias("_whole"),
                       F.lag("_end").over(Window.orderBy("_pid")).alias("_entry"))
    tails = ends.groupBy("_last").agg(F.sum("_tail").alias("_open")).withColumnRenamed("_last", "_first")
    carried = ends.join(tails, "_first", "left").select(
        "_pid", "_first", "_entry",
        F.coalesce(F.when(F.col("_first") == F.col("_last"), F.col("_whole")).otherwise(F.col("_open")),
                   F.lit(0)).alias("_carry"))
    goes_on = F.col(key) == F.col("_first")
    before = F.coalesce("_before", "_entry")
    return (counted.join(F.broadcast(carried), "_pid")
            .withColumn("seq", F.col("_mid") - F.col("_start") + 1 + F.when(goes_on, F.col("_carry")).otherwise(0))
            .withColumn("previous", F.when(before["k"] == F.col(key), before["v"]))
            .drop("_pid", "_mid", "_before", "_start", "_first", "_entry", "_carry"))

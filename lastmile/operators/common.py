"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival order of order topic records.
ORDER_ARRIVAL = ("msg_ts", "msg_partition", "msg_offset")
# Arrival order of carrier replies and of posted statuses.
REPLY_ARRIVAL = ("sent_at", "reply_id")
STATUS_ARRIVAL = ("received_at", "recv_id")


def _struct(cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def deal_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of a filtered scan in equal shares by their unique ``keys``.

    Logs are written in order of time, so a window of time lies in few files
    and would be parsed by few tasks, however many cores there are.
    """
    context = df.sparkSession.sparkContext
    return df.repartition(max(context.defaultParallelism, df.rdd.getNumPartitions()), *keys)


def spread(df: DataFrame, dealt: bool = False) -> DataFrame:
    """Give a CPU-heavy step (JSON parsing) one partition per core when the
    scan yields at most half as many partitions as there are cores. Rows that
    are ``dealt`` out already stay where they are.

    Such a scan holds at most about half the cores times the split size
    (``spark.sql.files.maxPartitionBytes``), so spreading it round-robin is
    a small shuffle that at least doubles the parsing parallelism. Larger
    scans are left as they are: their splits already keep the cores busy.
    """
    if dealt or df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def keep_where(df: DataFrame, condition: Column, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``cols``.

    The rows pass through a generator instead of a filter. A filter over
    decoded columns would be pushed below the projections that decode them
    and re-evaluate the whole decoding in the scan; a generator keeps the
    test where it is, so each record is parsed once.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.inline(kept))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             cols: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row with the smallest ``order`` tuple.

    ``min_by`` is an aggregate, so it combines map-side before the shuffle:
    a key holding a large share of the rows still reaches the reducer as one
    partial row per map task.
    """
    picked = F.min_by(_struct(cols), _struct(order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, "_first.*")


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            cols: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row with the largest ``order`` tuple."""
    picked = F.max_by(_struct(cols), _struct(order)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(*keys, "_last.*")


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery column, so it
    is computed once and used as a constant without a join."""
    return df.scalar()


def ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; the rank is taken on those
    ``k`` rows only.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

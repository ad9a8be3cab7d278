"""Helpers to run streaming queries and write micro-batches idempotently."""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, StreamingQueryManager

from lastmile.sources.tables import read_text, write_text


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under its batch id, replacing an earlier attempt
    of the same batch, so a replayed batch changes nothing."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def fan_out(sinks: dict[str, Callable[[DataFrame, int], None]], marks: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function feeding several sinks from one computation:
    the batch is persisted once, written to every sink, then released.

    Each sink's last finished batch is noted under ``marks``. When a later sink
    fails and the batch runs again, the sinks before it don't get it twice. A sink
    that was cut short itself gets the whole batch again."""
    def run(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.persist()
        try:
            for name, sink in sinks.items():
                if int(read_text(spark, f"{marks}/{name}") or -1) < batch_id:
                    sink(df, batch_id)
                    write_text(spark, f"{marks}/{name}", str(batch_id))
        finally:
            df.unpersist()
    return run


class _Totals(StreamingQueryListener):
    """Sums over all micro-batches of each run; a query itself remembers only its last 100."""

    def __init__(self) -> None:
        self.sums: dict[str, Counter] = defaultdict(Counter)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        sums = self.sums[str(progress.runId)]
        for op in progress.stateOperators:
            sums["rows_dropped_by_watermark"] += op.numRowsDroppedByWatermark
        for row in progress.observedMetrics.values():
            sums.update({name: n for name, n in row.asDict().items() if n})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


_listening: dict[str, tuple[StreamingQueryManager, _Totals]] = {}  # by the run that a listener was added for


def start(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch function and a checkpoint. The
    default trigger processes what is available now and stops."""
    totals, streams = _Totals(), df.sparkSession.streams
    streams.addListener(totals)
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(process).trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    _listening[str(query.runId)] = streams, totals
    return query


def run_to_end(*queries: StreamingQuery) -> dict[str, int]:
    """Wait for queries of ``start`` to stop. Returns the rows that they dropped behind
    their watermarks, and the sums of the counts that they observe, over all micro-batches."""
    sums = Counter(rows_dropped_by_watermark=0)
    for query in queries:
        run, (streams, totals) = str(query.runId), _listening.pop(str(query.runId))
        try:
            query.awaitTermination()
            # Reports arrive in order but later than the end itself.
            if not totals.ended[run].wait(60):
                raise TimeoutError(f"no final report of streaming query {run}")
            sums.update(totals.sums[run])
        finally:
            streams.removeListener(totals)
    return dict(sums)

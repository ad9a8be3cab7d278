"""Posting parcels to an outside carrier service.

This is the one step that calls outside code for each row, so it runs in
Python on the executors through ``mapInPandas`` (Arrow batches). Each
partition opens one client and a bounded pool of threads that share it, so
``partitions`` times ``in_flight`` bounds the calls at one moment. Calls that
fail for a passing cause are made again after growing waits.
Lasting failures come back as rows with the error text. A retried task posts its
parcels again, so the order id travels as an idempotency key. The client
factory runs on the executors: define it as a closure over standard
modules so Spark ships it by value.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

REPLY_SCHEMA = ("order_ref string, sent_at timestamp, status_code int, body string, "
                "error string, elapsed_ms int")

Post = Callable[[str, str], tuple[int | None, str | None, str | None]]


def http_client(url: str, timeout_s: float = 10.0) -> Callable[[], Post]:
    """A client factory posting each message's JSON value to ``url``."""
    def factory() -> Post:
        import urllib.error
        import urllib.request

        def post(key: str, value: str):
            req = urllib.request.Request(url, data=value.encode("utf-8"), method="POST",
                                         headers={"Content-Type": "application/json",
                                                  "Idempotency-Key": key or ""})
            try:
                with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", "replace"), None
            except Exception as e:  # transport failures become rows
                return None, None, f"{type(e).__name__}: {e}"
        return post
    return factory


def may_pass(code: int | None) -> bool:
    """Whether a failed call may succeed later: no reply came, or the carrier's own fault."""
    return code is None or code >= 500


def carrier_dispatch(messages: DataFrame, client_factory: Callable[[], Post], partitions: int | None = None,
                     keep: list[str] | None = None, in_flight: int = 8, attempts: int = 3, wait_s: float = 0.5) -> DataFrame:
    """One reply row per parcel message (key, value): the reference sent,
    when, the HTTP status, body, transport error and elapsed milliseconds of the
    last attempt, after the message columns that ``keep`` names.

    The second attempt waits ``wait_s`` seconds, and each further one twice as long. The client must be fit for
    several threads. Each action on the result posts again: write it once and read that."""
    keep = keep or []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        post = client_factory()

        def call(key: str, value: str) -> tuple:
            for attempt in range(attempts):
                if attempt:
                    time.sleep(wait_s * 2 ** (attempt - 1))
                sent, start = pd.Timestamp.now(tz="UTC"), time.monotonic()
                code, body, error = post(key, value)
                if not may_pass(code):
                    break
            elapsed = int((time.monotonic() - start) * 1000) if code is not None else None
            return key, sent, code, body, error, elapsed

        def work(todo: deque, rows: list) -> None:
            """Make calls until none is left; each of the pool's threads runs this once for a batch."""
            while todo:
                try:
                    k, key, value = todo.popleft()
                except IndexError:  # another thread took the last one
                    return
                rows[k] = call(key, value)

        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                rows = [None] * len(pdf)
                todo = deque(zip(range(len(pdf)), pdf["key"], pdf["value"]))
                for thread in [pool.submit(work, todo, rows) for _ in range(in_flight)]:
                    thread.result()
                out = pd.DataFrame(rows, columns=["order_ref", "sent_at", "status_code", "body", "error", "elapsed_ms"])
                out = out.astype({"status_code": "Int32", "elapsed_ms": "Int32"})
                yield pd.concat([pdf[keep], out], axis=1)

    source = messages.select(*keep, "key", "value")
    if partitions:
        source = source.repartition(partitions)
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name in keep]
    return source.mapInPandas(run, ", ".join([*kept, REPLY_SCHEMA]))

"""Packing token sequences into batches with the least padding.

Texts are cut into sequences of at most ``max_length`` tokens. A dynamic programme
over the histogram of all sequence lengths chooses the bucket boundaries whose
padding is smallest; the histogram has at most ``max_length`` rows. Inside each
bucket, sequences padded to its boundary fill batches up to a token budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.tables import texts, written

ROWS_PER_SHARD = 20_000  # batches of a bucket are filled in shards of about so many sequences


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries of at most ``buckets`` buckets that minimise padding.

    ``lengths`` are distinct and ascending. With ties, earlier boundaries are shorter.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    best = np.where(np.arange(n + 1) == 0, 0, np.iinfo(np.int64).max // 4)
    choice = []
    # The tokens of all padded sequences; those before padding are the same for any choice.
    for _ in range(min(buckets, n)):
        step, taken = np.empty(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
        step[0] = 0
        for end in range(1, n + 1):
            cost = best[:end] + (rows[end] - rows[:end]) * int(lengths[end - 1])
            taken[end] = cost.argmin()
            step[end] = cost[taken[end]]
        best = step
        choice.append(taken)
    found, end = [], n
    for taken in reversed(choice):
        if end == 0:
            break
        found.append(int(lengths[end - 1]))
        end = int(taken[end])
    return found[::-1]


def count_tokens(docs: DataFrame, counter: Callable[[], Callable[[str], int]]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text; ``counter()`` runs once per task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = counter()
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_tokens": [of(t) for t in b["text"]]})

    return texts(docs).mapInPandas(count, "doc_id bigint, n_tokens bigint")


def pack_by_length(lengths: DataFrame, max_length: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Give every sequence a bucket and a batch.

    ``lengths`` has ``doc_id`` (unique) and ``n_tokens``. Returns one row per sequence:
    ``doc_id``, ``start`` (its first token in the document), ``length``, ``bucket_length``
    (what it is padded to) and ``batch_id``. A batch holds one bucket's sequences
    and at most ``batch_tokens`` tokens with padding, or one sequence. Documents
    without tokens give no sequence.
    """
    sizes = written(lengths.where("n_tokens > 0").select("doc_id", "n_tokens"), "lengths")
    cut = sizes.select("doc_id", "n_tokens", F.explode(F.expr(f"sequence(0L, n_tokens - 1, {max_length}L)")).alias("start"))
    rows = cut.select("doc_id", "start", F.least(F.lit(max_length), F.col("n_tokens") - F.col("start")).cast("int").alias("length"))
    histogram = rows.groupBy("length").count().orderBy("length").toPandas()
    bounds = best_boundaries(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bounds = bounds or [max_length]
    where = np.searchsorted(bounds, histogram["length"].to_numpy()) if len(histogram) else np.empty(0, dtype=int)
    shards = [int(histogram["count"][where == k].sum()) // ROWS_PER_SHARD + 1 for k in range(len(bounds))]
    index = F.array_position(F.transform(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("length")), True).cast("int") - 1
    placed = rows.withColumn("bucket", index).select(
        "*", F.element_at(F.array(*map(F.lit, bounds)), F.col("bucket") + 1).alias("bucket_length"),
        F.pmod(F.xxhash64("doc_id", "start"), F.element_at(F.array(*map(F.lit, shards)), F.col("bucket") + 1)).alias("shard"))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("doc_id", "start")) - 1
    in_batch = F.greatest(F.lit(1), F.expr(f"{batch_tokens} div bucket_length"))
    return placed.withColumn("turn", F.floor(place / in_batch)).select(
        "doc_id", "start", "length", "bucket_length", F.concat_ws("-", "bucket_length", "shard", "turn").alias("batch_id"))

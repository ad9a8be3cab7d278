"""Toxicity scores from compression distance.

Two zstandard dictionaries are learned from labelled text. Both end in the
same common words; before those, one holds segments typical of toxic text and
the other an equally long blank. A window that the toxic dictionary compresses
to fewer bytes therefore repeats toxic segments. Gains of all windows of a
text feed a logistic calibration, fitted on labelled texts that took no part
in choosing the segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 40  # bytes from one window's start to the next
OVERLAP = 12  # bytes that a window shares with the next, so that no word is lost at a cut
MAX_TRAINING_ROWS = 20_000  # labelled texts per class that training reads at most
MAX_SEGMENTS = 512
COMMON_BYTES = 4000
MIN_CONTEXTS = 5  # a segment counts once per different pair of neighbours, so copies prove nothing
MIN_RATIO = 20.0
STRONG_GAIN = 4


@dataclass(frozen=True)
class ToxicityModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...]  # bias first


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=14, chain_log=14, search_log=6, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def gain_features(texts: pd.Series, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: largest gain, log of the summed strong gains, strong gains per window."""
    by_toxic, by_ordinary = _compressor(toxic).compress, _compressor(ordinary).compress
    out = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        data = b" " + text.lower().encode("utf-8", "replace") + b" "
        largest = total = windows = 0
        for start in range(0, len(data), WINDOW):
            window = data[start:start + WINDOW + OVERLAP]
            gain = len(by_ordinary(window)) - len(by_toxic(window))
            windows += 1
            if gain >= STRONG_GAIN:
                total += gain
            if gain > largest:
                largest = gain
        out[row] = min(largest, 12), np.log1p(total), total / windows
    return out


def _scores(features: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ np.array(weights[1:]), -30, 30)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Newton steps on the ridge-penalised log-likelihood."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-3, *[1e-2] * features.shape[1]])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def _segments(labelled: DataFrame) -> tuple[bytes, bytes]:
    """Toxic segments and common words, each weighed by its different contexts."""
    words = labelled.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{M}]+").alias("w"))
    triples = words.where(F.size("w") > 2).select("toxic", F.explode(F.arrays_zip(
        F.col("w").alias("a"), F.expr("slice(w, 2, size(w))").alias("b"), F.expr("slice(w, 3, size(w))").alias("c"))).alias("t"))
    contexts = triples.where("length(t.b) > 2").select("toxic", F.col("t.b").alias("word"),
                                                     F.xxhash64("t.a", "t.c").alias("context")).distinct()
    counts = contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    counts = counts.where(f"bad + good >= {MIN_CONTEXTS}").persist()
    total = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not total or not total[0] or not total[1]:
        counts.unpersist()
        return b"", b""
    ratio = (F.col("bad") / total[0]) / ((F.col("good") + 0.5) / total[1])
    toxic = (counts.where((F.col("bad") >= MIN_CONTEXTS) & (ratio >= MIN_RATIO) & (F.length("word") > 3))
             .orderBy(F.desc("bad"), "word").limit(MAX_SEGMENTS).collect())
    common = counts.where(ratio <= 1).orderBy(F.desc("good"), "word").limit(COMMON_BYTES // 2).collect()
    counts.unpersist()
    join = lambda rows: b" " + b" ".join(r.word.encode() for r in reversed(rows)) + b" "  # the best lie nearest
    return (join(toxic) if toxic else b""), join(common)[-COMMON_BYTES:]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1; null is no label) and their texts.

    At most ``MAX_TRAINING_ROWS`` rows of each class are read, picked by a hash
    of their id. Without both classes the model gives every text the share of
    toxic labels, 0 if there are none.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    picked = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS)
        picked = part if picked is None else picked.unionByName(part)
    sample = (docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(picked), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(2))).persist())
    try:
        toxic, common = _segments(sample.where("half = 0"))
        first, second = toxic + common, b"\0" * len(toxic) + common

        def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame(gain_features(b["text"], first, second), columns=["a", "b", "c"]).assign(toxic=b["toxic"].to_numpy())

        held = sample.select("text", "toxic", "half").where("half = 1" if toxic else "true")
        seen = held.select("text", "toxic").mapInPandas(features, "a double, b double, c double, toxic int").toPandas()
    finally:
        sample.unpersist()
    y = seen["toxic"].to_numpy(dtype=float)
    if not toxic or y.min(initial=1) == y.max(initial=0):
        share = float(y.mean()) if len(y) else 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(first or b" ", second or b" ", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    return ToxicityModel(first, second, _fit_logistic(seen[["a", "b", "c"]].to_numpy(), y))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of a whole text; null and empty texts get that of a text without any toxic window."""

    @F.pandas_udf("double")
    def score(part: pd.Series) -> pd.Series:
        return pd.Series(_scores(gain_features(part, model.toxic_dictionary, model.ordinary_dictionary), model.weights))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))

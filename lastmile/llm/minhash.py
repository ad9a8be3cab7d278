"""Near-duplicate texts by circulant MinHash, banding and exact verification.

Two permutations give the whole signature: the first scatters a text's shingles,
the second is read at the scattered place and the places after it, which is one
permutation shifted circularly by 0, 1, 2 ... Bands of signature values bring
likely pairs together. Texts with equal shingle sets are handled as one.

Links are confirmed on full shingle sets in two steps that never list all pairs
of a group. First, each text is checked against one partner only, the smallest
id that it meets in most bands; that ties nearly all copies together. Then only
buckets that still hold unconnected texts are compared: each text outside a
bucket's largest group with the others, in cells of bounded size that return
a spanning forest of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.components import components
from lastmile.llm.tables import texts, written
from lastmile.llm.words import mix, shingle_set
from lastmile.operators.joins import dimension_join

PLACES = 1 << 20
BANDS, ROWS = 32, 4  # at a similarity of 0.8, a pair shares no band once in 20 million times
LENGTH = BANDS * ROWS
BLOCK = 512
# Signatures of texts at the threshold agree in at least threshold - MARGIN of their places but once in ten million times.
MARGIN = 0.19
# What a pair is judged by before its texts: the signature's low bytes give a rough agreement, whole band keys tell which buckets it shares.
SKETCH = np.dtype([("low", "u1", LENGTH), ("keys", "<i8", BANDS)])

_tables: list[np.ndarray] = []


def _permutations() -> list[np.ndarray]:
    if not _tables:
        rng = np.random.default_rng(7)
        first, second = (rng.permutation(PLACES).astype(np.uint32) for _ in range(2))
        around = np.concatenate([second, second[:LENGTH]])
        _tables.extend([first, np.lib.stride_tricks.sliding_window_view(around, LENGTH)])
    return _tables


def signature(shingles: np.ndarray) -> np.ndarray:
    """``LENGTH`` minima of a non-empty shingle set."""
    first, shifted = _permutations()
    at = first[shingles & np.uint64(PLACES - 1)]
    best = np.full(LENGTH, PLACES, dtype=np.uint32)
    for start in range(0, len(at), 4096):
        np.minimum(best, shifted[at[start:start + 4096]].min(axis=0), out=best)
    return best


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per band."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in sig.reshape(BANDS, ROWS).T.astype(np.uint64):
        key = mix(key * np.uint64(PLACES) + column)
    return key.view(np.int64)


def sketch(sig: np.ndarray) -> bytes:
    """One ``SKETCH`` of a signature."""
    return np.array((sig.astype(np.uint8), band_keys(sig)), dtype=SKETCH).tobytes()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _described(docs: DataFrame, words: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"]):
                s = shingle_set(text, words)
                if not len(s):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                sig = signature(s)
                digest = np.array([len(s), np.bitwise_xor.reduce(mix(s)), np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D)))], dtype=np.uint64)
                rows.append((doc_id, len(s), digest.tobytes(), band_keys(sig), sketch(sig)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.mapInPandas(describe, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full texts are similar."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            known: dict[int, np.ndarray] = {}
            keep = []
            for x, y, s, t in zip(b["a"], b["b"], b["s"], b["t"]):
                if y not in known:
                    known = {y: shingle_set(t, words)}
                keep.append(similar(shingle_set(s, words), known[y], percent))
            yield b.loc[keep, ["a", "b"]]

    with_text = (pairs.join(docs.toDF("a", "s"), "a").join(docs.toDF("b", "t"), "b"))
    return with_text.select("a", "b", "s", "t").mapInPandas(check, "a bigint, b bigint")


def _in_cells(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Copies each bucket's rows into cells ``i``, ``j``, so that each row outside
    the bucket's largest group meets every row of the bucket once, as ``stray``."""
    dealt = rows.join(sizes, "key").withColumn("h", F.xxhash64("doc_id"))
    every = dealt.select(*rows.columns, F.lit(False).alias("stray"), F.explode(F.expr("sequence(0, strays - 1)")).alias("i"),
                         F.expr("int(pmod(h, chunks))").alias("j"))
    strays = dealt.where("group <> main").select(*rows.columns, F.lit(True).alias("stray"), F.expr("int(pmod(h, strays))").alias("i"),
                                                 F.explode(F.expr("sequence(0, chunks - 1)")).alias("j"))
    return every.unionByName(strays)


def _whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Batches of sorted rows, cut where a cell ends, with the bounds of their cells."""
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        cell = b[["key", "i", "j"]].to_numpy()
        edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1).tolist()]
        yield b, list(zip(edges, edges[1:]))
        rest = b.iloc[edges[-1]:]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True), [(0, len(rest))]


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def _open_pairs(b: pd.DataFrame, cells: list[tuple[int, int]], least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each stray row, the rows of other groups in its cell whose signatures agree in at least
    ``least`` places and share no band before the cell's, so that one bucket alone handles each pair."""
    ids, stray, band = b["doc_id"].to_numpy(), b["stray"].to_numpy(), b["band"].to_numpy()
    group, main = b["group"].to_numpy(), b["main"].to_numpy()
    for start, end in cells:
        left, right = (start + np.flatnonzero(stray[start:end] == side) for side in (True, False))
        if not len(left) or not len(right):
            continue
        sketches = np.frombuffer(b"".join(b["sketch"].iloc[right]), dtype=SKETCH)
        low, keys = sketches["low"], sketches["keys"]
        # Two strays meet twice; the smaller id leads.
        in_main = group[right] == main[right]
        for i in left:
            at = np.flatnonzero((group[right] != group[i]) & (in_main | (ids[right] > ids[i])))
            own = np.frombuffer(b["sketch"].iat[i], dtype=SKETCH)[0]
            at = at[(low[at] == own["low"]).sum(axis=1) >= least]
            at = at[~(keys[at, :band[i]] == own["keys"][:band[i]]).any(axis=1)]
            if len(at):
                yield i, right[at]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a shingle similarity of at least ``percent`` %.

    ``docs`` has ``doc_id`` (unique) and ``text``. Returns ``doc_id``, ``n_shingles``
    (distinct runs of ``words`` words; a shorter text is one shingle),
    ``component_id`` (smallest id reachable over links) and ``kept``. Null and
    empty texts and those of white space alone link with nothing.
    """
    docs = texts(docs)
    least = max(0.0, percent / 100 - MARGIN) * LENGTH
    described = written(_described(docs, words), "signatures")
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n"))
    copied = written(classes.where("n > 1").select("digest", "rep"), "copied-sets")
    # All copies of one text have the same digest, so they are never gathered in one task.
    members = written(dimension_join(described.select("doc_id", "n_shingles", "digest"), copied, "digest")
                      .select("doc_id", "n_shingles", F.coalesce("rep", "doc_id").alias("rep")), "equal-sets")
    reps = described.join(members.where("doc_id = rep and n_shingles > 0").select("doc_id"), "doc_id")

    keyed = reps.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = written(keyed.join(shared, "key"), "buckets")
    partner = (met.where("doc_id > first").groupBy("doc_id", "first").agg(F.count(F.lit(1)).alias("times"))
               .groupBy("doc_id").agg(F.expr("max_by(first, struct(times, -first))").alias("b")))
    links = written(_confirmed(partner.toDF("a", "b"), docs, words, percent), "first-links")

    # Every link points to a smaller id, so following links leads to a common root.
    label = links.toDF("doc_id", "group")
    for _ in range(2):
        onward = label.toDF("group", "next")
        label = written(label.join(onward, "group", "left").select("doc_id", F.coalesce("next", "group").alias("group")), "groups")
    grouped = met.select("key", "band", "doc_id").join(label, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    by_group = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    unsettled = by_group.groupBy("key").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("group", F.struct("n", "group")).alias("main"))
    sizes = written(unsettled.where("most < all").select(
        "key", "main", F.ceil(F.col("all") / BLOCK).cast("int").alias("chunks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("strays")), "unsettled")
    rows = (grouped.join(sizes.select("key", "main"), "key").join(reps.select("doc_id", "sketch"), "doc_id")
            .select("key", "band", "doc_id", "group", "main", "sketch"))

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b, cells in _whole_cells(batches):
            found = np.zeros(len(b), dtype=bool)
            for i, others in _open_pairs(b, cells, least):
                found[i] = found[others] = True
            yield b[found]

    dealt = _by_cell(_in_cells(rows, sizes.drop("main")))
    likely_rows = written(dealt.mapInPandas(likely, dealt.schema), "likely")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b, cells in _whole_cells(batches):
            ids, text, out = b["doc_id"].to_numpy(), b["text"].to_numpy(), []
            for cell in cells:
                sets: dict[int, np.ndarray] = {}
                get = lambda k: sets[ids[k]] if ids[k] in sets else sets.setdefault(ids[k], shingle_set(text[k], words))
                group = b["group"].to_numpy().copy()
                for i, others in _open_pairs(b, [cell], least):
                    for k in others:
                        if group[i] != group[k] and similar(get(i), get(k), percent):
                            out.append((ids[i], ids[k]))
                            group[group == group[k]] = group[i]
            yield pd.DataFrame(out, columns=["a", "b"])

    more = _by_cell(likely_rows.join(docs, "doc_id")).mapInPandas(confirm, "a bigint, b bigint")
    whole = components(links.unionByName(more)).withColumnRenamed("id", "rep")
    return members.join(whole, "rep", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "rep").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "rep")).alias("kept"))

"""Near-duplicate vectors by an exact range join in metric cells.

On unit vectors, cosine >= c is a Euclidean distance <= r. Pivots taken from
the data cut each label's vectors into cells: a vector lives in the cell of
its nearest pivot and is copied into every other cell that the triangle
inequality can't rule out for its partners. A cell then finds all links of the
vectors that live in it without looking elsewhere. Equal vectors are joined as
one, and crowded cells are split into blocks that are compared pairwise, so
no task holds a whole group; blocks return counts and a spanning forest of
their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.components import components
from lastmile.llm.tables import written

PIVOT_SAMPLE = 4096  # vectors sent to the driver at most, as candidates for pivots
ROWS_PER_CELL = 4096
MAX_PIVOTS = 64  # of one label
BLOCK = 2048
SLACK = 1e-7  # far above rounding errors of distances, so that no cell is missed

_VALID = """label is not null and embedding is not null and exists(embedding, x -> x <> 0)
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pivots(classes: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots by label and dimension; labels that fill less than two cells need none."""
    sample = classes.select("label", "dim", "embedding", F.xxhash64("rep").alias("h")).orderBy("h").limit(PIVOT_SAMPLE).toPandas()
    keys = classes.sparkSession.createDataFrame(
        sample[["label", "dim"]].drop_duplicates(), "label int, dim int") if len(sample) else None
    if keys is None:
        return {}
    sizes = {(r.label, r.dim): r.n for r in classes.join(F.broadcast(keys), ["label", "dim"])
             .groupBy("label", "dim").agg(F.count(F.lit(1)).alias("n")).collect()}
    found = {}
    for key, part in sample.groupby(["label", "dim"]):
        n = min(MAX_PIVOTS, sizes[key] // ROWS_PER_CELL + 1)
        if n > 1:
            found[key] = _units(part["embedding"][:n])
    return found


def cells_of(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and a mask of all cells that need it."""
    squares = np.maximum(2 - 2 * units @ pivots.T, 0)
    distance = np.sqrt(squares)
    home = distance.argmin(axis=1)
    nearest = distance[np.arange(len(units)), home][:, None]
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    # Both bounds follow from the triangle inequality; the second measures the way to the border between two cells.
    needed = (distance - nearest <= 2 * radius + SLACK) & (squares - nearest**2 <= 2 * (radius + SLACK) * between + SLACK)
    needed[np.arange(len(units)), home] = True
    return home, needed


def spanning_links(rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all ``linked`` pairs of row and column ids connect."""
    ids, place = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    group, out = np.arange(len(ids)), []
    row_at, column_at = place[:len(rows)], place[len(rows):]
    for i in np.flatnonzero(linked.any(axis=1)):
        at = column_at[linked[i]]
        groups, first = np.unique(group[at], return_index=True)
        for g, k in zip(groups, first):
            own = group[row_at[i]]
            if g != own:
                out.append((int(rows[i]), int(ids[at[k]])))
                group[group == max(g, own)] = min(g, own)
    return out


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with cosine >= ``min_cosine``.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``. Returns one
    row per vector: ``vec_id``, ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept``. Null labels, null,
    empty or zero vectors and those with null or non-finite parts link with
    nothing, nor do vectors of different lengths.
    """
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.size("embedding").alias("dim"), "embedding")
    valid = rows.where(_VALID)
    classes = written(valid.groupBy("label", "dim", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    pivots = _pivots(classes)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, part in b.groupby(["label", "dim"]):
                if key not in pivots:
                    yield part.assign(cell=0, native=True)
                    continue
                home, needed = cells_of(_units(part["embedding"]), pivots[key], radius)
                row, cell = np.nonzero(needed)
                yield part.iloc[row].assign(cell=cell, native=home[row] == cell)

    dealt = written(classes.mapInPandas(deal, "label int, dim int, embedding array<float>, rep bigint, copies bigint, cell int, native boolean"), "cells")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = dealt.groupBy("label", "dim", "cell").agg(
        blocks(F.count(F.lit(1))).alias("of_members"), F.greatest(blocks(F.count_if("native")), F.lit(1)).alias("of_natives"))
    placed = dealt.join(sizes, ["label", "dim", "cell"]).withColumn("h", F.xxhash64("rep"))
    keep = ["label", "dim", "cell", "rep", "copies", "embedding"]
    left = placed.where("native").select(*keep, F.lit(True).alias("left"), F.expr("int(pmod(h, of_natives))").alias("i"),
                                         F.explode(F.expr("sequence(0, of_members - 1)")).alias("j"))
    right = placed.select(*keep, F.lit(False).alias("left"), F.explode(F.expr("sequence(0, of_natives - 1)")).alias("i"),
                          F.expr("int(pmod(h, of_members))").alias("j"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        a, b = part[part["left"]], part[~part["left"]]
        if a.empty or b.empty:
            return pd.DataFrame({"vec": [], "links": [], "other": []})
        a_id, b_id = a["rep"].to_numpy(), b["rep"].to_numpy()
        linked = (_units(a["embedding"]) @ _units(b["embedding"]).T >= min_cosine) & (a_id[:, None] != b_id)
        counts = pd.DataFrame({"vec": a_id, "links": linked @ b["copies"].to_numpy(), "other": a_id})
        forest = pd.DataFrame([(x, 0, y) for x, y in spanning_links(a_id, b_id, linked)], columns=["vec", "links", "other"])
        return pd.concat([counts[counts["links"] > 0], forest])

    found = written(left.unionByName(right).groupBy("label", "dim", "cell", "i", "j")
                    .applyInPandas(compare, "vec bigint, links bigint, other bigint"), "vector-links")
    counts = found.groupBy(F.col("vec").alias("rep")).agg(F.sum("links").alias("links"))
    whole = components(found.where("vec <> other").select(F.col("vec").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "rep")
    joined = classes.join(counts, "rep", "left").join(whole, "rep", "left").select(
        "label", "dim", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "rep").alias("component_id"))
    members = valid.join(joined, ["label", "dim", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({_VALID}, false)").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))

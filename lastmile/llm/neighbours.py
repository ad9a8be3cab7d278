"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
turns each unit vector, and the signed axis nearest to it names its cell. Large
tables add a second such hash to the cell's name. A query visits the cells
whose axes are nearest to it, in several tables, and all vectors found there
are ranked by their exact distances.

How many cells a query must visit depends on the data. A bounded sample of the
queries is compared with every vector, and the number of visits is the smallest
that finds the wanted share of the sample's true neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.tables import written

TABLES = 4
SAMPLE = 128  # queries compared with all vectors to fit the number of visits
RECALL = 0.96  # share of the sample's neighbours that the visits must find
ROWS_PER_CELL = 8192
MAX_CELLS = 65_536  # of one table, so that the table of their sizes can be broadcast
BLOCK = 16_384  # vectors or queries of one cell that meet in one task
CHUNK = 256
_PLACE = "width int, tab int, cell int"
_VALID = """vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def rotated(units: np.ndarray, seed: int) -> np.ndarray:
    """``units`` under a random pseudo-rotation; their width is a power of two."""
    width = units.shape[1]
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], (3, width))
    y = units
    for flip in signs:
        y = y * flip
        step = 1
        while step < width:
            pairs = y.reshape(len(y), -1, 2, step)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(y), width)
            step *= 2
        y /= np.sqrt(width)
    return y


def second_axes(rows: int, width: int) -> int:
    """Axes of the second hash, 0 for none, so that cells hold about ``ROWS_PER_CELL`` of ``rows`` vectors."""
    wanted = min(rows / ROWS_PER_CELL, MAX_CELLS) / (2 * width)
    return 0 if wanted <= 1 else min(width, int(np.ceil(wanted / 2)), max(1, MAX_CELLS // (4 * width)))


def _misses(units: np.ndarray, table: int, rows: int) -> list[np.ndarray]:
    """For each hash of a table and each signed axis, how far a vector is from having it as nearest."""
    width = units.shape[1]
    found = []
    for k, axes in enumerate((width, second_axes(rows, width))):
        if axes:
            y = rotated(units, 2 * table + k)[:, :axes]
            signed = np.stack([y, -y], axis=2).reshape(len(y), 2 * axes)
            found.append((signed.max(axis=1, keepdims=True) - signed) ** 2)
    return found


def home_cells(units: np.ndarray, table: int, rows: int) -> np.ndarray:
    """The cell of each vector."""
    cell = 0
    for miss in _misses(units, table, rows):
        cell = cell * miss.shape[1] + miss.argmin(axis=1)
    return cell


def visited_cells(units: np.ndarray, table: int, rows: int) -> np.ndarray:
    """All cells in the order in which each query visits them."""
    total = np.zeros((len(units), 1))
    for miss in _misses(units, table, rows):
        total = (total[:, :, None] + miss[:, None, :]).reshape(len(units), -1)
    return total.argsort(axis=1, kind="stable")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _units(x: np.ndarray) -> np.ndarray:
    """Unit vectors, filled up with zeros to a power of two."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.pad(x, ((0, 0), (0, (1 << (x.shape[1] - 1).bit_length()) - x.shape[1])))


def nearest(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, its place, and the places and exact distances of its ``k`` nearest rows of ``x`` with another id."""
    squares = (x**2).sum(axis=1)
    for start in range(0, len(queries), CHUNK):
        q = queries[start:start + CHUNK]
        own = (q**2).sum(axis=1)[:, None]
        rough = own + squares - 2 * q @ x.T
        rough[query_ids[start:start + CHUNK, None] == ids] = np.inf
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(x) else np.full(len(q), np.finfo(float).max)
        slack = 1e-12 * (own[:, 0] + squares.max())  # far above rounding errors, so that exact distances decide
        for i in range(len(q)):
            at = np.flatnonzero(rough[i] <= min(limit[i] + slack[i], np.finfo(float).max))
            distance = np.sqrt(((x[at] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], distance))[:k]
            yield start + i, at[best], distance[best]


def _visits(queries: DataFrame, vectors: DataFrame, rows: int, k: int) -> int:
    """The least number of visited cells per table that finds ``RECALL`` of the true neighbours of a sample of queries."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = []
        for dim, part in sample.groupby(sample["embedding"].map(len)):
            q = _matrix(part["embedding"])
            order = [visited_cells(_units(q), t, rows) for t in range(TABLES)]
            groups.append((dim, q, part["vec_id"].to_numpy(), [o.argsort(axis=1) for o in order]))
        for b in batches:
            lengths = b["embedding"].map(len)
            for dim, q, q_ids, turn in groups:
                part = b[lengths == dim]
                if part.empty:
                    continue
                x, ids = _matrix(part["embedding"]), part["vec_id"].to_numpy()
                cells = [home_cells(_units(x), t, rows) for t in range(TABLES)]
                for i, at, distance in nearest(q, q_ids, x, ids, k):
                    visits = np.min([turn[t][i, cells[t][at]] for t in range(TABLES)], axis=0) + 1
                    yield pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[at], "score": distance, "visits": visits})

    found = vectors.mapInPandas(compare, "query_id bigint, vec_id bigint, score double, visits int")
    needed = np.sort([r.visits for r in _ranked(found, k).select("visits").collect()])  # k rows for each query of the sample
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else 1


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compared(rows: DataFrame, k: int, *key: str) -> DataFrame:
    """The ``k`` nearest vectors of each query among the rows with the same ``key``."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for _, same in part.groupby(part["embedding"].map(len)):
            q, x = same[same["asks"]], same[~same["asks"]]
            if len(q) and len(x):
                q_ids, ids = q["vec_id"].to_numpy(), x["vec_id"].to_numpy()
                for i, at, distance in nearest(_matrix(q["embedding"]), q_ids, _matrix(x["embedding"]), ids, k):
                    found.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[at], "score": distance}))
        return pd.concat(found)

    near = rows.groupBy(*key).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    return near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))


def _blocks(n: str) -> str:
    return f"int(greatest(1, ceil({n} / {BLOCK})))"


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, but for the one with the query's id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1, ties to the smaller id), ``vec_id`` and ``score`` (the distance). About
    ``RECALL`` of the true neighbours are found. A query that finds fewer than
    ``k`` is compared with every vector, so it has fewer only where no more
    exist. Null and zero vectors, those with null or non-finite parts or without
    an id take no part; vectors of different lengths are no neighbours; of rows
    that repeat an id, the nearest counts.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    asking, given = (df.where(_VALID).select("vec_id", F.col("embedding").cast(kind)) for df in (queries, vectors))
    rows = given.count()
    visits = _visits(asking, given, rows, k)

    def placed(cells_of: Callable[[np.ndarray, int], np.ndarray], whole: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Name the cells of each vector, one row for each, with the vector itself or without."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for _, part in b.groupby(b["embedding"].map(len)):
                    units = _units(_matrix(part["embedding"]))
                    for t in range(TABLES):
                        for start in range(0, len(part), CHUNK):
                            cells = cells_of(units[start:start + CHUNK], t)
                            out = part.iloc[np.repeat(np.arange(start, start + len(cells)), cells.shape[1])]
                            yield (out if whole else out[[]]).assign(width=units.shape[1], tab=t, cell=cells.ravel())

        return run

    home = lambda units, t: home_cells(units, t, rows)[:, None]
    near = lambda units, t: visited_cells(units, t, rows)[:, :visits]
    sizes = None
    for df, cells_of, n in ((given, home, "of_rows"), (asking, near, "of_queries")):
        size = df.mapInPandas(placed(cells_of, False), _PLACE).groupBy("width", "tab", "cell").agg(F.expr(_blocks("count(1)")).alias(n))
        sizes = size if sizes is None else sizes.join(size, ["width", "tab", "cell"])  # cells that no query visits drop out
    sizes = F.broadcast(sizes)  # at most MAX_CELLS rows for each table and width
    dealt = None
    for df, cells_of, asks, own, other in ((given, home, False, "of_rows", "of_queries"), (asking, near, True, "of_queries", "of_rows")):
        part = df.mapInPandas(placed(cells_of, True), f"vec_id bigint, embedding {kind}, {_PLACE}").join(sizes, ["width", "tab", "cell"]).select(
            "width", "tab", "cell", "vec_id", "embedding", F.lit(asks).alias("asks"), F.expr(f"int(pmod(xxhash64(vec_id), {own}))").alias("own"),
            F.explode(F.expr(f"sequence(0, {other} - 1)")).alias("other"))
        part = part.withColumnsRenamed({"own": "i", "other": "j"} if asks else {"own": "j", "other": "i"})
        dealt = part if dealt is None else dealt.unionByName(part)
    found = written(_compared(dealt, k, "width", "tab", "cell", "i", "j"), "neighbours")
    ranked = _ranked(found, k)
    full = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = asking.join(full, "vec_id", "left_anti")
    if not short.isEmpty():
        parts = rows // BLOCK + 1
        rest = given.selectExpr("vec_id", "embedding", "false as asks", f"int(pmod(xxhash64(vec_id), {parts})) as j").unionByName(
            short.selectExpr("vec_id", "embedding", "true as asks", f"explode(sequence(0, {parts - 1})) as j"))
        ranked = _ranked(found.join(short, F.col("query_id") == short["vec_id"], "left_anti").unionByName(_compared(rest, k, "j")), k)
    return ranked.select("query_id", "rank", "vec_id", "score")

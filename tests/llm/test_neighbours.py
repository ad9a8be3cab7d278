"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from lastmile.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, cell int"


def _best(rows, query, k):
    x = [(float(np.sqrt(((np.array(v, np.float32).astype(float) - np.array(query[1], np.float32).astype(float)) ** 2).sum())), i)
         for i, v, _ in rows if i != query[0]]
    return sorted(x)[:k]


def test_neighbours_of_clustered_vectors_are_found(spark, monkeypatch):
    """Small cells and blocks, and one vector that is a third of all rows."""
    monkeypatch.setattr(neighbours, "ROWS_PER_CELL", 16)
    monkeypatch.setattr(neighbours, "BLOCK", 200)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 12))
    rows = [(k, (base[0] if k % 3 == 0 else base[k % 60] + rng.normal(scale=0.4, size=12)).tolist(), 1) for k in range(1500)]
    odd = [(1501, None, 1), (1502, [0.0] * 12, 1), (1503, [float("nan")] * 12, 1), (1504, [None] * 12, 1), (None, rows[0][1], 1), (1505, [1.0, 2.0], 1)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4)
    got: dict[int, list] = {}
    for r in neighbours.nearest_vectors(table.where("vec_id % 10 = 0"), table, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = {row[0]: _best(rows, row, 7) for row in rows if row[0] % 10 == 0}
    assert set(got) == set(want) and all(len(g) == 7 and g == sorted(g) for g in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 7 * len(want)
    assert got[0] == [(0.0, 3 * k) for k in range(1, 8)]  # ties go to the smaller id


def test_few_vectors_are_all_neighbours(spark):
    rows = [(k, [float(k + 1), 1.0, 0.0], 1) for k in range(5)] + [(9, [1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [(r.rank, r.vec_id) for r in neighbours.nearest_vectors(table.where("vec_id in (0, 9)"), table).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0

"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(pmod(xxhash64(b, a), 1000003))")).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest reachable id) of every id in the
    links ``a``, ``b``, except for ids that are their own component_id.

    Each round points every node's larger neighbours, then its smaller ones,
    to the smallest neighbour. Rounds grow with the logarithm of a chain's
    length; each is written to the shared folder. Neighbour minima combine
    before the shuffle, so a node with very many links costs little.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b <> m").toDF("a", "b")
        edges = written(small.unionByName(least.toDF("a", "b")).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.toDF("id", "component_id")

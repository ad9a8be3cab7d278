"""Joins of large fact tables to a dimension whose size is checked first.

A dimension is broadcast only after counting its rows against a limit. A
larger dimension is joined by a shuffle in which every fact row gets one of
``salts`` buckets and the dimension is copied once per bucket, so a key
that holds a large share of the facts is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue rows are seven integers; two million rows stay well under the
# 64 MB broadcast that every executor receives.
BROADCAST_ROW_LIMIT = 2_000_000
DEFAULT_SALTS = 32


def dimension_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   row_limit: int = BROADCAST_ROW_LIMIT, salts: int = DEFAULT_SALTS,
                   salt_cols: list[str] | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key`` (unique in ``dim``).

    ``salt_cols`` are fact columns that spread rows of one key evenly; by
    default every fact column is hashed.
    """
    if dim.count() <= row_limit:
        return facts.join(F.broadcast(dim), key, how)
    return salted_join(facts, dim, key, how, salts, salt_cols)


def salted_join(facts: DataFrame, dim: DataFrame, key: str, how: str, salts: int,
                salt_cols: list[str] | None = None) -> DataFrame:
    cols = salt_cols or facts.columns
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")

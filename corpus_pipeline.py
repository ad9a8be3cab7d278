"""Prepare a document corpus for training: drop toxic texts and near-duplicates,
hide personal data, and pack what remains into batches.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the
``documents`` table, and returns the documents it keeps with the same columns;
the last returns the batches. Null texts pass all stages but are never packed
with more than an end token.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.buckets import count_tokens, pack_by_length
from lastmile.llm.disclosure import find_personal_data, masked
from lastmile.llm.idfiles import word_ids
from lastmile.llm.minhash import near_duplicates
from lastmile.llm.tables import read_table, written
from lastmile.llm.toxicity import fit_toxicity, toxicity

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC_FROM``; the scores are learned from the table ``labels``.

    Each row is judged by its own text, so null and repeated ids make no difference.
    """
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group that shares 80 % of its runs of five words, the document with the smallest id.

    Rows are numbered for this, so those with null or repeated ids are told apart
    too. Rows without any word all stay.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    found = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words=5, percent=80)
    groups = written(found.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row"), "groups")
    # Row numbers follow the layout of the files, so they only decide between equal ids.
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")).alias("first")).select("first.row")
    copies = groups.select("row").join(first, "row", "left_anti")
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with placeholders for personal data and for terms that disclose it."""
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.isnull("text").alias("missing"))
    found = find_personal_data(whole, "row", "missing").withColumn("hidden", masked(F.col("text"), F.col("spans")))
    changed = {"text": F.when(~F.col("missing"), F.col("hidden")),
               "n_chars": F.when(F.size("spans") > 0, F.length("hidden").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of all documents, with an end token after each."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_by_length(count_tokens(docs, lambda: lambda text: len(word_ids(path).of(text)) // 4 + 1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to what the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

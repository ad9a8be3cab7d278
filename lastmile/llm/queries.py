"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.alignment import align_tokens
from lastmile.llm.buckets import count_tokens, pack_by_length
from lastmile.llm.disclosure import PATTERNS, find_personal_data
from lastmile.llm.fingerprints import fingerprint_edits
from lastmile.llm.idfiles import read_id_files, word_ids, write_id_files
from lastmile.llm.licences import scan_licences
from lastmile.llm.minhash import near_duplicates
from lastmile.llm.neighbours import nearest_vectors
from lastmile.llm.pieces import encode_pieces
from lastmile.llm.tables import read_table
from lastmile.llm.toxicity import fit_toxicity, score_toxicity
from lastmile.llm.urls import filter_urls
from lastmile.llm.vectors import near_vectors
from lastmile.session import run_folder

END_ID = 1
TOXIC_FROM = 0.3
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to an edit of half the text."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    written_out = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return filter_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return scan_licences(read_table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.93)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def length_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents, with the least padding for 16 bucket lengths."""
    path = _tokenizer("word_bpe_49k.json")
    lengths = count_tokens(read_table(spark, folder, "documents"), lambda: lambda text: len(word_ids(path).of(text)) // 4 + 1)
    return pack_by_length(lengths)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the documents, told by the
    checksum of their id, never serves for learning and can measure the scores."""
    docs, held_out = read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token-id files and report what they hold."""
    tokenizer, path = _tokenizer("word_bpe_49k.json"), run_folder(spark, "token-ids")
    write_id_files(read_table(spark, folder, "documents"), lambda: word_ids(tokenizer).of, END_ID, path)
    return read_id_files(spark, path)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Subword piece ids of every document, and the text that they decode to."""
    return encode_pieces(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a subword tokenizer line up in every document."""
    checksum = lambda groups: hashlib.sha256(groups).hexdigest()
    return align_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"),
                        checksum).withColumnRenamed("groups", "groups_sha256")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, k=10)

"""Token-id files: whole documents in ascending id order, as compressed blocks.

The files are Parquet, one row per block, so that Spark writes them to any
store and commits only finished tasks. A row holds the block's place in the
order, its documents with their lengths, and the coded ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.llm.idcoder import decode_block, encode_block
from lastmile.llm.tables import texts

BLOCK_IDS = 1_500_000  # a block closes with the document that reaches this many ids
MEMORY_WORDS = 1_000_000  # distinct words whose ids a worker remembers, in about 250 MB
FILE_SCHEMA = "part int, block int, doc_ids array<bigint>, lengths array<int>, n_ids bigint, data binary"
# Small letters of Western European languages, then punctuation that starts no contraction.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


class WordIds(dict):
    """Ids of words as bytes, little-endian 32-bit, from a tokenizer that ignores case, never joins
    text across white space, and takes a run of letters or of punctuation as one piece.

    The tokenizer file is read by the tokenizers library, which encodes every
    word that isn't remembered yet.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: as_bytes(chr(i))[0][0] for i in range(0xDF, 0x100)}  # as the model spells them

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN(text)
        if plain and plain[2]:
            found = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            if plain:  # one piece, which needs no normalising or splitting
                ids = [piece.id for piece in self.pieces(text.translate(self.letters))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MEMORY_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def of(self, text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        if b"<|" not in data:  # else capitals might turn into the name of a special token
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker process, loaded once."""
    if path not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[path] = WordIds(path)
    return _loaded[path]


def write_id_files(docs: DataFrame, encoder: Callable[[], Callable[[str], bytes]], end_id: int, path: str,
                   partitions: int | None = None) -> None:
    """Encode every whole text, append ``end_id``, and write the ids under ``path``.

    ``docs`` has ``doc_id`` (unique) and ``text``; null and empty texts are their
    end id alone. ``encoder()`` runs once per task and returns the function
    from a text to its ids as little-endian 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, block = encoder(), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int] = []
        size = 0

        def closed() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [doc_ids], "lengths": [[len(x) // 4 for x in ids]],
                                 "n_ids": [size], "data": [encode_block(np.frombuffer(b"".join(ids), dtype="<u4"))]})

        for b in batches:
            for doc_id, text in zip(b["doc_id"], b["text"]):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield closed()
                    ids, doc_ids, size, block = [], [], 0, block + 1
        if doc_ids:
            yield closed()

    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (texts(docs).repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(pack, FILE_SCHEMA).write.parquet(path))


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens``, and ``ids_crc32`` of the ids as read back.

    Damaged blocks raise an error.
    """
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    inside = blocks.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("inside"))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each task that wrote
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    starts = inside.join(F.broadcast(before), "part").select("part", "block", (F.col("inside") + F.col("before")).alias("start"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for part, block, doc_ids, lengths, data in zip(b["part"], b["block"], b["doc_ids"], b["lengths"], b["data"]):
                raw = memoryview(decode_block(data).astype("<u4").tobytes())
                ends = np.cumsum(lengths, dtype=np.int64)
                crc = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pd.DataFrame({"part": part, "block": block, "doc_id": doc_ids, "offset": ends - lengths, "n_tokens": lengths, "ids_crc32": crc})

    read = blocks.select("part", "block", "doc_ids", "lengths", "data").mapInPandas(
        unpack, "part int, block int, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")

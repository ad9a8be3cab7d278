"""Aligning the tokens of two tokenizers by the bytes that they cover.

Both tokenizers cut the same bytes, so their tokens are ascending lists of end
offsets. A galloping search drives the shorter list into the longer one and
finds the ends that both share; these cut the tokens into groups, and the
differences of their ranks tell how many tokens of each side a group holds.
The last tokens of a group are linked: they end together.

How often each pair of ids is linked in the whole corpus takes a shuffle.
Documents are therefore kept in blocks, which ask for each of their distinct
pairs once, however often a pair occurs. A block is stored as many short rows, one
for each document and each slice of its pairs, since Spark holds rows by the
thousand; only the last step puts a block together again, one at a time.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import texts, written

BLOCK_LINKS = 500_000  # a block closes with the document that reaches this many links, itself counted as one more
SLICE = 1_024  # pairs in a row
BATCH = 128
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A row holds a document, whose links name places in its block's pairs, or the pairs from place ``first`` on.
BLOCK_SCHEMA = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, groups string, links array<int>, "
                "first int, pairs array<bigint>, times array<int>")

# Byte-level vocabularies spell bytes as letters: visible ones of Latin-1 as themselves, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTER_BYTES = {chr(b): b for b in _VISIBLE} | {chr(0x100 + n): b for n, b in enumerate(sorted(set(range(0x100)) - set(_VISIBLE)))}


class Tokens:
    """Ids of texts, the bytes behind each id, and their lengths."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)

    def cover(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == data


class ByteTokens(Tokens):
    """A byte-level tokenizer file; names of special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {token.content for token in self.library.get_added_tokens_decoder().values()}
        pieces = [b""] * self.library.get_vocab_size()
        for token, i in vocabulary.items():
            if token not in special:
                pieces[i] = bytes(map(LETTER_BYTES.__getitem__, token))
        super().__init__(pieces)
        # Such vocabularies number their tokens in the order of their merges.
        ranks = {piece: i for i, piece in enumerate(pieces) if piece}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, batch: list[str]) -> list[list[int]]:
        """Ids by ranks; the first text of a batch is compared with the file's own library."""
        found = [self.fast.encode_ordinary(text) for text in batch]
        if batch and found[0] != self.library.encode(batch[0], add_special_tokens=False).ids:
            raise ValueError("the tokenizer file does not merge by the order of its ids")
        return found


class PieceTokens(Tokens):
    """A sentencepiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        super().__init__([bytes([int(lib.id_to_piece(i)[1:-1], 16)]) if lib.is_byte(i)
                          else lib.id_to_piece(i).replace("▁", " ").encode() for i in range(lib.get_piece_size())])

    def encode(self, batch: list[str]) -> list[list[int]]:
        return self.library.encode(batch, num_threads=1)


def shared_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """Where the values stand that both ascending lists hold: their indices in ``short`` and in ``long``.

    From the last place in ``long``, steps of doubling width overshoot each
    value, and a binary search goes back into the last step.
    """
    at, n = 0, len(long)
    in_short: list[int] = []
    in_long: list[int] = []
    for i, end in enumerate(short):
        probe, step = at, 1
        while probe < n and long[probe] < end:
            at = probe + 1
            probe += step
            step += step
        if probe > at:
            at = bisect_left(long, end, at, min(probe, n))
        if at == n:
            break
        if long[at] == end:
            in_short.append(i)
            in_long.append(at)
    return in_short, in_long


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteTokens(byte_file), PieceTokens(piece_file)
        # Each id in decimal with the mark that follows it: inside a group, and at its side's end.
        written_out = [f"{i}{mark}".encode() for n, marks in ((len(self.a.pieces), ",|"), (len(self.b.pieces), ",;"))
                       for i in range(n) for mark in marks]
        self.marked = np.array(written_out)  # of one width, filled up with zero bytes

    def align(self, a_ids: list[int], b_ids: list[int]) -> tuple[np.ndarray, np.ndarray, bytes]:
        """The last ids of A and of B in each group, and all groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = np.array(a_ids, dtype=np.int64), np.array(b_ids, dtype=np.int64)
        a_ends, b_ends = self.a.lengths[a].cumsum().tolist(), self.b.lengths[b].cumsum().tolist()
        if len(a) <= len(b):
            a_last, b_last = shared_ends(a_ends, b_ends)
        else:
            b_last, a_last = shared_ends(b_ends, a_ends)
        a_rank, b_rank = np.array(a_last) + 1, np.array(b_last) + 1
        a_size, b_size = np.diff(a_rank, prepend=0), np.diff(b_rank, prepend=0)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        a_marked, b_marked = 2 * a, 2 * (b + len(self.a.pieces))
        a_marked[a_last] += 1
        b_marked[b_last] += 1
        order[np.arange(len(a)) + np.repeat(b_rank - b_size, a_size)] = a_marked
        order[np.arange(len(b)) + np.repeat(a_rank, b_size)] = b_marked
        return a[a_last], b[b_last], self.marked[order].tobytes().translate(None, b"\0")[:-1]


_loaded: dict[tuple[str, str], Aligner] = {}


def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of this worker process, loaded once."""
    key = (byte_file, piece_file)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded[key] = Aligner(*key)
    return _loaded[key]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, told: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Align the tokens of every whole text: a space and the text by the byte-level
    tokenizer (A), the text by the sentencepiece model (B), which adds that space.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per row of ``docs``:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (tokens
    that end together), ``n_best`` (links that are as frequent in all ``docs`` as
    any of the same id of B), ``count_sum`` (over the links, how often their pair
    of ids is linked in all ``docs``), ``groups`` as ``told`` puts them (by default the
    ids of A and B in each group, ``a1,a2|b1;a3|b2,b3``), and ``n_overlaps`` (pairs
    of tokens that share bytes). Null and empty texts, and texts that one
    of the two doesn't give back byte by byte, have no tokens: zeros and ''.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, part, block = aligner(byte_file, piece_file), TaskContext.get().partitionId(), 0
        width = len(both.b.pieces)
        schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()),
                            ("links", pa.list_(pa.int32())), ("first", pa.int32()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
        rows: list[tuple] = []
        links: list[np.ndarray] = []
        held = 0

        def filled(n: int, **columns) -> pa.RecordBatch:
            columns["block"] = np.full(n, part << 32 | block)
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        def closed() -> Iterator[pa.RecordBatch]:
            pairs, place, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            doc_ids, n_a, n_b, groups = zip(*rows)
            ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
            yield filled(len(rows), doc_id=doc_ids, n_a=n_a, n_b=n_b, groups=groups, links=pa.ListArray.from_arrays(ends, place.astype(np.int32)))
            first = np.arange(0, len(pairs), SLICE, dtype=np.int32)
            if len(first):
                ends = np.append(first, np.int32(len(pairs)))
                yield filled(len(first), first=first, pairs=pa.ListArray.from_arrays(ends, pairs), times=pa.ListArray.from_arrays(ends, times.astype(np.int32)))

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                doc_ids, found = (c.to_pylist() for c in batch.slice(start, BATCH).columns)
                for doc_id, text, a_ids, b_ids in zip(doc_ids, found, both.a.encode([f" {t}" for t in found]), both.b.encode(found)):
                    data = f" {text}".encode()
                    if not text or not both.a.cover(a_ids, data) or not both.b.cover(b_ids, data):
                        rows.append((doc_id, 0, 0, ""))
                        links.append(np.empty(0, dtype=np.int64))
                    else:
                        a_last, b_last, groups = both.align(a_ids, b_ids)
                        rows.append((doc_id, len(a_ids), len(b_ids), told(groups)))
                        links.append(a_last * width + b_last)
                    held += len(links[-1]) + 1
                    if held >= BLOCK_LINKS:
                        yield from closed()
                        rows, links, held, block = [], [], 0, block + 1
        if rows:
            yield from closed()

    width = len(PieceTokens(piece_file).pieces)
    blocks = written(texts(docs).mapInArrow(align, BLOCK_SCHEMA), "aligned")
    asked = (blocks.where("first IS NOT NULL").select("block", "first", F.posexplode(F.arrays_zip("pairs", "times")))
             .select("block", (F.col("first") + F.col("pos")).alias("place"), "col.pairs", "col.times"))
    counts = written(asked.groupBy("pairs").agg(F.sum("times").alias("n")), "pair-counts")
    # One row per id of B, so never more than its vocabulary.
    highest = counts.groupBy(F.expr(f"pairs % {width}").alias("b")).agg(F.max("n").alias("highest"))
    judged = counts.join(F.broadcast(highest), F.expr(f"pairs % {width} = b")).select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = asked.select("block", "place", "pairs").join(judged, "pairs").select(F.col("block").alias("asking"), "place", "n", "best")

    def total(block: pa.Table, known: pa.Table) -> pa.Table:
        """The documents of one block with the sums over their links."""
        links = block["links"].combine_chunks()
        sizes, places, order = links.value_lengths().to_numpy().astype(np.int64), links.flatten().to_numpy(), known["place"].to_numpy()
        ends = sizes.cumsum()

        def summed(column: str) -> np.ndarray:
            by_place = np.empty(len(order), dtype=np.int64)
            by_place[order] = known[column].to_numpy()
            sums = np.concatenate([[0], np.cumsum(by_place[places])])
            return sums[ends] - sums[ends - sizes]

        n_a, n_b = block["n_a"].to_numpy(), block["n_b"].to_numpy()
        return pa.table({"doc_id": block["doc_id"], "n_a": n_a, "n_b": n_b, "n_groups": sizes, "n_links": sizes, "n_best": summed("best"),
                         "count_sum": summed("n"), "groups": block["groups"], "n_overlaps": n_a + n_b - sizes})

    found = blocks.where("first IS NULL").select("block", "doc_id", "n_a", "n_b", "groups", "links")
    return found.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(
        total, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string, n_overlaps bigint")

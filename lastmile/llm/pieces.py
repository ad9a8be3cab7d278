"""Subword pieces of merge-type vocabularies, by an agenda of symbol pairs.

All adjacent pairs that form a piece wait in an agenda ordered by the piece's
score, then by position. The best pair merges and its new neighbours join the
agenda, until no pair is left. Symbols that are no piece become byte pieces.

No piece spans a word start, so words are merged one by one and remembered.
In every Arrow batch, the words merged anew and one whole text are compared
with the ids that the sentencepiece library gives them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from lastmile.llm.tables import texts

SPACE = "▁"  # stands for a space inside pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MEMORY_WORDS = 300_000
BATCH = 256


class PieceEncoder:
    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        every = range(lib.get_piece_size())
        self.bytes = {int(lib.id_to_piece(i)[1:-1], 16): i for i in every if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        self.pieces = {lib.id_to_piece(i): (-lib.get_score(i), i) for i in every
                       if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
        spans = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        # Line breaks that no piece holds end a word too.
        line = "" if any("\n" in p for p in self.pieces) else "\n"
        rest = f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + (f"|{line}" if line else "")
        # Where no piece has a letter before a full stop or comma, words are remembered without that mark.
        if not any(re.search(f"[{LETTERS}][.,]", p) for p in self.pieces):
            rest = f"{SPACE}*[{LETTERS}]+(?=[.,{SPACE}{line}]|\\Z)|{rest}"
        self.split = re.compile("(?s).+" if spans else rest).findall
        self.known: dict[str, list[int]] = {}
        self.unchecked: dict[str, list[int]] = {}
        self.after_line = lib.encode("\n") if line else None

    def check(self) -> None:
        """Compare the words merged since the last call with the library; ValueError if any differs."""
        # The library puts a space before a text; behind a line break, a word stands as it is.
        words = [w for w in self.unchecked if self.after_line or w[0] == SPACE != w]
        lead, skip = ("\n", len(self.after_line)) if self.after_line else ("", 0)
        texts = [lead + w[0 if lead else 1:].replace(SPACE, " ") for w in words]
        for word, ids in zip(words, self.library.encode(texts, num_threads=1)):
            if self.unchecked[word] != ids[skip:]:
                raise ValueError(f"ids of {word!r} differ from the sentencepiece library's")
        self.unchecked.clear()

    def merge(self, word: str) -> list[int]:
        """Ids of one word."""
        symbols: list[str | None] = list(word)
        n = len(symbols)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            joined = symbols[a] + symbols[b]
            if joined in self.pieces:
                heapq.heappush(agenda, (self.pieces[joined][0], a, b, joined))

        for a in range(n - 1):
            offer(a, a + 1)
        while agenda:
            _, a, b, joined = heapq.heappop(agenda)
            if symbols[a] is None or symbols[b] is None or right[a] != b or symbols[a] + symbols[b] != joined:
                continue  # one of the two has merged with another symbol since
            symbols[a], symbols[b] = joined, None
            right[a] = right[b]
            if right[a] < n:
                left[right[a]] = a
                offer(a, right[a])
            if left[a] >= 0:
                offer(left[a], a)
        ids: list[int] = []
        for s in symbols:
            if s is None:
                continue
            if s in self.pieces:
                ids.append(self.pieces[s][1])
            elif self.bytes:
                ids.extend(self.bytes[x] for x in s.encode())
            else:
                ids.append(self.unknown)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin and end."""
        ids: list[int] = []
        known = self.known
        for word in self.split(self.library.normalize(text)):
            found = known.get(word)
            if found is None:
                found = self.unchecked[word] = self.merge(word)
                if len(known) >= MEMORY_WORDS:
                    known.clear()
                if len(word) <= 64:
                    known[word] = found
            ids += found
        return ids


_loaded: dict[str, PieceEncoder] = {}


def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this worker process, loaded once."""
    if model_file not in _loaded:
        _loaded[model_file] = PieceEncoder(model_file)
    return _loaded[model_file]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode it again.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, which
    gives the begin and end ids alone. Returns ``doc_id``, ``n_tokens``, ``ids_sha256``
    (ids as little-endian 32-bit integers) and ``decoded_sha256`` (UTF-8).
    Raises an error if the library encodes any word differently.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        lib = encoder.library
        for b in batches:
            for start in range(0, len(b), BATCH):
                part = b.iloc[start:start + BATCH]
                ids = [encoder.encode(t) for t in part["text"]]
                encoder.check()
                if ids[0] != lib.encode(part["text"].iloc[0]):
                    raise ValueError(f"document {part['doc_id'].iloc[0]}: ids differ from the sentencepiece library's")
                ids = [[lib.bos_id(), *x, lib.eos_id()] for x in ids]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [hashlib.sha256(np.array(x, dtype="<u4").tobytes()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in lib.decode(ids, num_threads=1)]})

    return texts(docs).mapInPandas(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")

"""A compressed block format for token ids: adaptive context mixing and range coding.

A block's ids lie in equal lanes that are coded side by side, one id of every
lane per step, so that each step is a few array operations. All lanes share one
model that learns after each step: an order-2 and an order-1 table predict the
next id from the ids before it, and an order-0 frequency table covers the rest.
How much of the coding range each order gets depends on how often predictions
of the same confidence came true. Every lane has a range coder of its own.

Every block starts from an empty model and carries a checksum of its ids.
Layout, little-endian: ``magic, ids, lanes, vocabulary, crc32``, the number of
32-bit words of each lane, then the lanes' words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID1"
_HEAD = struct.Struct("<4sIIII")
MAX_LANES = 4096
STEPS_PER_LANE = 256  # fewer lanes for short blocks
_SLOTS = 1 << 20  # of the order-0 table; the range has 16 times as many
_HASHED = 1 << 20
_U = np.uint64
_WORD, _LOW = _U(32), _U(0xFFFFFFFF)
_RANGE_BITS = _U(24)


class _Model:
    """Entries of the prediction tables are ``4 * id + sureness`` (0, 1 or 3)."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.zeros(vocabulary, dtype=np.int64)
        self.after1, self.after2 = np.zeros(vocabulary, dtype=np.int32), np.zeros(_HASHED, dtype=np.int32)
        self.before = np.zeros(lanes, dtype=np.int32)
        self.earlier = np.zeros(lanes, dtype=np.int32)
        self.outcomes = np.tile(np.array([1.0, 1.0, 4.0]), (16, 1))
        self.fresh: list[np.ndarray] = []
        self.seen, self.rebuild_at, self.steps = 0, 0, 0
        self._refresh()

    def _refresh(self) -> None:
        if self.seen >= self.rebuild_at:
            if self.fresh:
                self.counts += np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
                self.fresh = []
            free = _SLOTS - len(self.counts)
            share = 1 + self.counts * free // max(1, self.seen)
            share[share.argmax()] += _SLOTS - share.sum()
            self.share = share.astype(_U)
            self.below = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(_U)
            self.id_at = None
            self.rebuild_at = self.seen + min(max(self.seen, 4096), 1 << 18)
        if self.steps % 8 == 0:
            hit2, hit1, missed = self.outcomes.T
            rest = np.clip(np.rint(16 * missed / (hit2 + hit1 + missed)), 1, 15)
            known = (16 - rest) * _SLOTS
            first = np.clip(known * hit2 / (hit2 + hit1), 1 << 12, known - (1 << 12))
            self.rest, self.known, self.first = rest.astype(_U), known.astype(_U), first.astype(_U)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Predicted ids of order 2 and 1, and the parts of the range: order 2, both, and the width of an order-0 slot."""
        self.at2 = (self.earlier * np.int32(20011) ^ self.before * np.int32(9973)) & np.int32(_HASHED - 1)
        self.entry2, self.entry1 = self.after2.take(self.at2), self.after1.take(self.before)
        self.state = (self.entry2 & 3) << 2 | self.entry1 & 3
        return (self.entry2 >> 2, self.entry1 >> 2,
                self.first.take(self.state), self.known.take(self.state), self.rest.take(self.state))

    def ids_at(self, slots: np.ndarray) -> np.ndarray:
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.share), dtype=np.int32), self.share.astype(np.int64))
        return self.id_at.take(slots)

    @staticmethod
    def _taught(entry: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A right entry gets surer; a wrong one less sure, and is replaced once it isn't sure at all."""
        sure = entry & 3
        return np.where(right, entry | (sure << 1 | 1) & 3, np.where(sure == 0, ids << 2, entry - (sure + 1 >> 1)))

    def learn(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray) -> None:
        if self.steps % 4 == 0:  # a quarter of the steps tells the odds well enough
            outcome = self.state * 3 + 2 - 2 * right2 - (right1 & ~right2)
            self.outcomes += np.bincount(outcome, minlength=48).reshape(16, 3)
        self.after1[self.before] = self._taught(self.entry1, right1, ids)
        self.after2[self.at2] = self._taught(self.entry2, right2, ids)
        self.fresh.append(ids)
        self.earlier, self.before = self.before, ids
        self.seen += len(ids)
        self.steps += 1
        self._refresh()


def _renew(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Shift 32 settled bits out of every lane whose range got short: the lanes and their words."""
    short = np.flatnonzero(width <= _LOW)
    if not len(short):
        return None
    lo, w = low[short], width[short]
    crossing = (lo >> _WORD) != ((lo + (w - _U(1))) >> _WORD)
    w = np.where(crossing, _LOW - (lo & _LOW) + _U(1), w)  # cut the range where its first word would change
    low[short], width[short] = lo << _WORD, w << _WORD
    return short, (lo >> _WORD).astype(np.uint32)


def _interval(model: _Model, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray,
              first: np.ndarray, known: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each id's part of the range starts, and its width."""
    start = known + model.below.take(ids) * rest
    share = model.share.take(ids) * rest
    np.copyto(start, first, where=right1)
    np.copyto(share, known - first, where=right1)
    np.copyto(start, _U(0), where=right2)
    np.copyto(share, first, where=right2)
    return start, share


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block of ids from 0 to 65,535."""
    ids = np.asarray(ids, dtype=np.int32)
    vocabulary = int(ids.max(initial=0)) + 1
    if vocabulary > 1 << 16 or ids.min(initial=0) < 0:
        raise ValueError("ids must lie between 0 and 65535")
    lanes = min(MAX_LANES, max(1, len(ids) // STEPS_PER_LANE))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, dtype=np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, 2**64 - 1, dtype=_U)
    where, words = [], []
    for now in grid:
        guess2, guess1, first, known, rest = model.predict()
        right2, right1 = guess2 == now, guess1 == now
        start, share = _interval(model, now, right2, right1, first, known, rest)
        unit = width >> _RANGE_BITS
        low += unit * start
        width = unit * share
        if out := _renew(low, width):
            where.append(out[0])
            words.append(out[1])
        model.learn(now, right2, right1)
    every = np.arange(lanes)
    where += [every, every]
    words += [(low >> _WORD).astype(np.uint32), (low & _LOW).astype(np.uint32)]
    lane = np.concatenate(where)
    stream = np.concatenate(words)[np.argsort(lane, kind="stable")]
    crc = zlib.crc32(ids.astype("<u4").tobytes())
    return (_HEAD.pack(MAGIC, len(ids), lanes, vocabulary, crc)
            + np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + stream.astype("<u4").tobytes())


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; ValueError if it is damaged."""
    if len(data) < _HEAD.size or data[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, n, lanes, vocabulary, crc = _HEAD.unpack_from(data)
    if not 0 < lanes <= MAX_LANES or not 0 < vocabulary <= 1 << 16 or len(data) < _HEAD.size + 4 * lanes:
        raise ValueError("damaged block: bad header")
    sizes = np.frombuffer(data, dtype="<u4", count=lanes, offset=_HEAD.size).astype(np.int64)
    if len(data) != _HEAD.size + 4 * lanes + 4 * sizes.sum() or sizes.min() < 2:
        raise ValueError("damaged block: wrong length")
    stream = np.concatenate([np.frombuffer(data, dtype="<u4", offset=_HEAD.size + 4 * lanes), [0, 0]]).astype(_U)
    at = np.cumsum(sizes) - sizes
    code = (stream[at] << _WORD) | stream[at + 1]
    at += 2
    last = len(stream) - 1
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, 2**64 - 1, dtype=_U)
    grid = np.empty((-(-n // lanes), lanes), dtype=np.int32)
    for step in range(len(grid)):
        guess2, guess1, first, known, rest = model.predict()
        unit = width >> _RANGE_BITS
        value = np.minimum((code - low) // unit, _U((1 << 24) - 1))
        now = np.where(value < first, guess2, guess1)
        new = np.flatnonzero(value >= known)
        slot = (value[new] - known[new]).astype(np.uint32) // rest[new].astype(np.uint32)
        now[new] = model.ids_at(slot)
        right2, right1 = value < first, guess1 == now
        right2 |= guess2 == now
        start, share = _interval(model, now, right2, right1, first, known, rest)
        low += unit * start
        width = unit * share
        if out := _renew(low, width):
            lane = out[0]
            code[lane] = (code[lane] << _WORD) | stream[np.minimum(at[lane], last)]
            at[lane] += 1
        model.learn(now, right2, right1)
        grid[step] = now
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise ValueError("damaged block: checksum differs")
    return ids

"""Repairing the turns of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Turns can be kept, given the other role or
deleted, and empty turns inserted. The cheapest sequence of edits is found by
iterative-deepening A*: a depth-first search tries the edits in the order of
their letters under a bound on the cost, which rises to the least cost that the
last search could not rule out. A table holds what each failed place is known
to cost still. So the first accepted sequence is the cheapest, and of several
the first by letters.

Ten faultless turns in a row that alternate are kept in every cheapest repair,
at least around their middle: rewriting or deleting four of them costs more
than any way into and out of their rhythm. There the search is cut, so a task
holds no more of a long conversation than a stretch without such a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs
SURE = 5  # faultless alternating turns on both sides of a cut
HELD = 64  # turns that wait for a cut at least
BATCH = 1024
#: After nothing, a system, a user's or an assistant's turn: what may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
EDIT_SCHEMA = "conv_id bigint, turn bigint, role string, fault string, edit string, new_role string, text string"


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None


def least_costs(turns: list[Turn], ends: tuple[str, ...]) -> list[int]:
    """A lower bound on the cost from each turn to the end.

    Turns that must go cost their deletion, truncated ones their mark. Besides,
    each odd role needs an edit, and so does each pair of neighbours that can't
    stand together, as long as no turn counts in two pairs.
    """
    marks, edits, after = 0, [0, 0], None  # edits: from the next turn that may stay, and from the one behind it
    found = [0]
    for t in reversed(turns):
        if t.fault in ("blank", "duplicate"):
            marks += DELETE
        else:
            marks += TRUNCATED if t.fault else 0
            first = t.role[:1]
            if first not in FOLLOWS or not first:
                edits = [edits[0] + 2, edits[0] + 2]
                after = None
            else:
                clash = first not in ends if after is None and edits == [0, 0] else after is not None and after not in FOLLOWS[first]
                edits = [max(edits[0], edits[1] + 2) if clash else edits[0], edits[0]]
                after = first
        found.append(marks + edits[0])
    return found[::-1]


def cheapest_edits(turns: list[Turn], state: str = "", ends: tuple[str, ...] = SOUND_ENDS) -> tuple[int, str]:
    """Cost and letters of the cheapest edits after which roles go on from ``state`` to one of ``ends``.

    The letters are D (delete), I (insert), K (keep) and R (change the role).
    """
    n, bound = len(turns), least_costs(turns, ends)
    known: dict[tuple[int, str], int] = {}  # failed places, and what they cost at least
    solved: dict[tuple[int, str], tuple[str, tuple[int, str] | None]] = {}  # cheapest edits up to the next solved place

    def edits(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        stays = i < n and turns[i].fault not in ("blank", "duplicate")
        mark = TRUNCATED if stays and turns[i].fault else 0
        other = FOLLOWS[state][-1]
        if i < n:
            yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, other
        if stays:
            first = turns[i].role[:1]
            if first and first in FOLLOWS[state]:
                yield "K", mark, i + 1, first
            yield "R", REROLE + mark, i + 1, other

    def search(start: int, state: str) -> bool:
        """Look for accepted edits from a place within the cost that is known to be needed there; a failure raises what is known."""
        limit = known.get((start, state), bound[start] + behind)
        # A frame: place, cost so far, edits left to try, least cost from here that is not ruled out, and the last edit tried.
        path = [[start, state, 0, edits(start, state), None, ("", 0)]]
        while path:
            frame = path[-1]
            i, at, spent, left = frame[:4]
            if (i, at) in solved or i == n and at in ends:
                known[start, state] = limit
                solved[start, state] = "".join(f[5][0] for f in path[:-1]), (i, at) if (i, at) in solved else None
                return True
            for letter, cost, j, to in left:
                least = known.get((j, to), bound[j] + behind)
                if spent + cost + least <= limit:
                    frame[5] = (letter, cost)
                    path.append([j, to, spent + cost, edits(j, to), None, ("", 0)])
                    break
                frame[4] = cost + least if frame[4] is None else min(frame[4], cost + least)
            else:
                known[i, at] = max(frame[4], known.get((i, at), 0))
                path.pop()
                if path:
                    before = path[-1]
                    through = before[5][1] + known[i, at]
                    before[4] = through if before[4] is None else min(before[4], through)
        return False

    # Long stretches are solved from behind, so that no search goes far. What the solved part costs beyond its
    # bound holds for all places before it, but for the edit of one pair of neighbours that the cut divides.
    behind = 0
    for start in [*range(n - HELD, 0, -HELD), 0]:
        for at in FOLLOWS if start else [state]:
            while not search(start, at):
                pass
        if start:
            behind = max(0, min(known[start, at] for at in FOLLOWS) - bound[start] - 2)
    letters, place = [], (0, state)
    while place:
        some, place = solved[place]
        letters.append(some)
    return known[0, state], "".join(letters)


def repaired(turns: Iterator[Turn]) -> Iterator[tuple]:
    """All edits of one conversation in order, as rows of ``EDIT_SCHEMA``."""
    held: list[Turn] = []
    state, run = "", 0

    def settle(some: list[Turn], ends: tuple[str, ...]) -> Iterator[tuple]:
        nonlocal state
        _, letters = cheapest_edits(some, state, ends)
        rows = iter(some)
        for letter in letters:
            if letter == "I":
                state = FOLLOWS[state][-1]
                yield conv_id, None, None, None, letter, ROLES[state], ""
                continue
            t = next(rows)
            if letter != "D":
                state = t.role[:1] if letter == "K" else FOLLOWS[state][-1]
            yield *t[:3], t.fault, letter, {"D": None, "K": t.role}.get(letter, ROLES.get(state)), t.text

    for t in turns:
        conv_id = t.conv_id
        alternates = run and t.role[:1] in FOLLOWS[held[-1].role[:1]]
        run = 0 if t.fault or t.role[:1] not in ROLES else run + 1 if alternates else 1
        held.append(t)
        if run >= 2 * SURE and len(held) >= HELD:
            done, held = held[:-SURE], held[-SURE:]
            yield from settle(done, (done[-1].role[:1],))
    yield from settle(held, SOUND_ENDS)


def _to_arrow(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for b in batches:
        for start in range(0, b.num_rows, BATCH):
            yield from zip(*(c.to_pylist() for c in b.slice(start, BATCH).columns))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's edits in order, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as one space, turns without a number come first, and equal
    numbers go by role and text. A turn's ``fault`` is ``blank`` (white space alone),
    else ``duplicate`` (role and text stood earlier), else ``truncated`` (doesn't end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. ``edit`` is D
    (deleted), I (inserted, with an empty text), K (kept) or R (under another
    role), and ``new_role`` is null for deleted turns alone: where it is set,
    ``new_role`` and ``text`` are the sound conversation. A row with an empty role can't be kept as it is.

    A conversation's rows lie together and in order in one partition of the
    result, since its text is put together from first to last.
    """
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = (turns.select("conv_id", "turn", *filled).repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *[(c, pa.string()) for c in ("role", "fault", "edit", "new_role", "text")]])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = groupby((Turn(*r) for r in _rows(batches)), key=lambda t: t.conv_id)
        yield from _to_arrow((edit for _, group in same for edit in repaired(group)), schema)

    return rows.mapInArrow(repair, EDIT_SCHEMA)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it relies on.

    ``gaps`` counts the numbers missing between the least and the greatest turn,
    ``illegal`` the neighbours whose roles can't follow each other, ``cost`` and ``audit`` are
    the edits' cost and letters, and ``repaired_sha256`` is the checksum of the
    sound turns as lines ``role:text``.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def summed(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        n = dict.fromkeys(names, 0)
        letters, digest, first = [], hashlib.sha256(), True
        low = high = before = None
        for _, turn, role, fault, edit, new_role, text in rows:
            letters.append(edit)
            n["cost"] += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if fault:
                n[fault] += 1
            if edit != "I":
                n["illegal"] += before is not None and f"{before}{role[:1]}" not in ("su", "ua", "au")
                before = role[:1]
            if turn is not None and turn != high:
                n["gaps"] += turn - high - 1 if low is not None else 0
                low, high = turn if low is None else low, turn
            if new_role is not None:
                digest.update(f"{'' if first else chr(10)}{new_role}:{text}".encode())
                first = False
        return conv_id, *n.values(), "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_arrow((summed(key, rows) for key, rows in groupby(_rows(batches), key=lambda r: r[0])), schema)

    return edits.mapInArrow(run, f"conv_id bigint, {', '.join(f'{n} bigint' for n in names)}, audit string, repaired_sha256 string")

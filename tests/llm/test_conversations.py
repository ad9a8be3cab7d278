"""Conversation repair against an exhaustive search by cost and letters. All turns are made up."""

from __future__ import annotations

import heapq
import random
from itertools import product

from lastmile.llm import conversations
from lastmile.llm.conversations import FOLLOWS, SOUND_ENDS, Turn, cheapest_edits, repair_conversations, repair_report, repaired

KINDS = [("user", None), ("assistant", None), ("system", None), (" ", None), ("user", "truncated"), ("assistant", "blank"), ("assistant", "truncated")]


def _by_cost(turns):
    """Edits in order of their cost, then of their letters, until some are accepted."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in SOUND_ENDS:
            return cost, letters
        other = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", i, other))
        if i < len(turns):
            first, fault = turns[i].role[:1], turns[i].fault
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, state))
            if fault in (None, "truncated"):
                mark = int(fault is not None)
                heapq.heappush(heap, (cost + 2 + mark, letters + "R", i + 1, other))
                if first in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + mark, letters + "K", i + 1, first))


def _turns(kinds):
    return [Turn(1, i, role, "x.", fault) for i, (role, fault) in enumerate(kinds)]


def test_edits_are_the_cheapest_and_first_by_letters():
    for n in range(5):
        for kinds in product(KINDS, repeat=n):
            assert cheapest_edits(_turns(kinds)) == _by_cost(_turns(kinds))


def test_long_conversations_are_cut_without_a_change(monkeypatch):
    monkeypatch.setattr(conversations, "HELD", 10)
    rng = random.Random(5)
    for _ in range(300):
        kinds = [rng.choice(KINDS) if rng.random() < 0.12 else KINDS[i % 2] for i in range(70)]
        assert "".join(edit[4] for edit in repaired(iter(_turns(kinds)))) == _by_cost(_turns(kinds))[1]


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "user", "Hi!"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (2, None, None, None), (2, 3, "", "Well."),
            (None, 7, "system", "Be kind."), (None, None, "user", "So?"), (3, 0, "user", " \n"), (4, 0, "user", "a. " * 50_000), (4, 1, "assistant", "b?")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, fault string").repartition(3)
    edits = repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(edits).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 1, 2, "KR"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    kept = edits.where("conv_id = 1 and edit <> 'D'").select("new_role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Hi!"), ("assistant", "Yes.")]
    assert repair_report(repair_conversations(table.limit(0))).count() == 0

"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from spokewise.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, apply_edits, cheapest_edits, repair_conversations


def _by_search(turns):
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, roles))
            if fault in (SOUND, TRUNCATED):
                more = 3 if fault == TRUNCATED else 0
                heapq.heappush(heap, (cost + more, edits + "K", i + 1, roles + initial))
                for new in "ua":
                    heapq.heappush(heap, (cost + more + 3, edits + "R", i + 1, roles + new))
        for new in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", i, roles + new))


def test_cheapest_edits_equal_search():
    pick = random.Random(4)
    for _ in range(800):
        turns = tuple((pick.choice("suuaax"), pick.choice([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])) for _ in range(pick.randint(0, 6)))
        assert cheapest_edits(turns) == _by_search(turns), turns


def test_long_conversation():
    pick = random.Random(6)
    turns = [(pick.choice(["user", "assistant", "tool"]), f"{i}.") for i in range(50_000)]
    cost, edits = cheapest_edits(tuple((role[0], SOUND) for role, _ in turns))
    roles = "".join(role[0] for role, _ in apply_edits(turns, edits))
    assert re.fullmatch("(ua)+", roles)
    assert cost == 3 * (edits.count("R") + edits.count("I")) + 4 * edits.count("D")


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, None, "system", "Be kind."), (2, 4, "user", "Hi."), (2, 4, "user", "Hi."), (2, 9, "assistant", "and so"),
        (3, 0, None, None), (None, 0, "assistant", "Yes!"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, repaired string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].cost, got[1].edits, got[1].repaired) == (0, "KK", [("user", "Hi."), ("assistant", "Hello.")])
    assert (got[2].gaps, got[2].duplicate, got[2].truncated, got[2].illegal, got[2].cost, got[2].edits) == (4, 1, 1, 1, 7, "KKDK")
    assert (got[3].blank, got[3].cost, got[3].edits, got[3].repaired) == (1, 4, "D", [])
    assert (got[None].cost, got[None].edits, got[None].repaired) == (3, "IK", [("user", ""), ("assistant", "Yes!")])
    assert repair_conversations(turns.limit(0)).count() == 0

"""Conversation repair against a search over all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from taximeter.llm import repair
from taximeter.llm.tables import send_package

NAMES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(codes: str) -> tuple[int, str]:
    """The least cost and edits, found by going through edited beginnings from the cheapest on."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, last = heapq.heappop(heap)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(codes) and last in ("", "a"):
            return cost, edits
        roles = [r for r in NEXT[last] if r in NAMES]
        for role in roles:
            heapq.heappush(heap, (cost + 5, edits + "I", place, role))
        if place < len(codes):
            own, fault = divmod(repair.CODES.index(codes[place]), 4)
            own = "sua-"[own]
            heapq.heappush(heap, (cost + 2, edits + "D", place + 1, last))
            more = 5 if fault == 1 else 0
            if fault < 2:
                if own in NEXT[last]:
                    heapq.heappush(heap, (cost + more, edits + "K", place + 1, own))
                for role in roles:
                    heapq.heappush(heap, (cost + more + 1, edits + "R", place + 1, role))


def test_repairs_are_the_cheapest_and_leave_conversations_in_order():
    chance = random.Random(3)
    for _ in range(1500):
        codes = "".join(chance.choices(repair.CODES, weights=[6, 1, 1, 1] * 4, k=chance.randint(0, 12)))
        cost, edits = repair.cheapest_edits(codes)
        assert (cost, edits) == search(codes), codes
        turns = repair.repaired_roles(codes, edits)
        roles = "".join(role[0] if role else "sua-"[repair.CODES.index(codes[place]) // 4] for place, role in turns)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and roles != "s"


def test_conversations_are_repaired_whole(spark):
    send_package(spark)
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (1, 5, "assistant", " \t")]
    turns += [(2, None, "tool", "Who?"), (2, None, None, None), (None, 3, "system", "Be kind."), (3, 7, "assistant", "")]
    turns += [(4, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(1400)]  # several blocks
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, block string")
    report, repaired = repair.repair_conversations(df)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert got[1] == (2, 1, 1, 1, 1, 6, "KKDDD")
    assert got[2][:4] == (0, 1, 0, 0) and got[None] == (0, 0, 0, 0, 0, 2, "D") and got[3] == (0, 1, 0, 0, 0, 2, "D")
    assert got[4] == (0, 0, 0, 0, 0, 0, "K" * 1400)
    rows = sorted((r for r in repaired.collect() if r["conv_id"] in (1, 4)), key=lambda r: (r["conv_id"], r["place"]))
    assert [(r["role"], r["text"]) for r in rows[:2]] == [("user", "Hi."), ("assistant", "Yes.")]
    assert [r["text"] for r in rows[2:]] == [f"Turn {i}." for i in range(1400)]
    assert [x.count() for x in repair.repair_conversations(df.limit(0))] == [0, 0]

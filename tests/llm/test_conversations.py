"""Conversation repair against an exhaustive search, and on odd rows."""

import heapq
import random

import pytest

from voxlake.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"


def cheapest(codes):
    """Cost and edits of the cheapest repair, by trying ways in the order of their cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, last = heapq.heappop(queue)
        if turn == len(codes) and last in ("", "a"):
            return cost, edits
        if (turn, last) in done:
            continue
        done.add((turn, last))
        for role in follows[last].replace("s", ""):
            heapq.heappush(queue, (cost + 5, edits + "I", turn, role))
        if turn < len(codes):
            role, fault = C.ROLES[C.CODES.index(codes[turn]) // 4], C.FAULTS[C.CODES.index(codes[turn]) % 4]
            heapq.heappush(queue, (cost + 2, edits + "D", turn + 1, last))
            if fault in "-t":
                extra = 5 * (fault == "t")
                if role in follows[last]:
                    heapq.heappush(queue, (cost + extra, edits + "K", turn + 1, role))
                for new in follows[last].replace("s", ""):
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", turn + 1, new))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 9, 40, 700])
def test_edits_are_the_cheapest_and_first(length):
    draw = random.Random(length)
    for _ in range(3 if length > 100 else 60):
        codes = "".join(draw.choice(C.CODES + "EEEIII") for _ in range(length))
        assert C.repair_codes(codes) == cheapest(codes)


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up chat turns for the test, in no order; conversation 5 is longer than a block of turns.
    rows = [(1, 2, "user", "And now?", "x", "y"), (1, 1, "assistant", "Hello.", None, None), (1, 0, "user", "Hi!", None, None),
            (2, 0, "user", "Hi!", None, None), (2, 1, "user", " \t", None, None), (2, 5, "tool", "Done. ", None, None),
            (3, None, None, "x.", None, None), (3, 1, "assistant", None, None, None),
            (4, 0, "user", "Same.", None, None), (4, 0, "user", "Same.", None, None), (4, 1, "assistant", "It breaks", None, None),
            (None, 0, "system", "Be kind.", None, None), (None, 1, "user", "Yes?", None, None), (None, 2, "assistant", "No.", None, None),
            *[(5, n, "assistant" if n % 2 else "user", f"Turn {n}.", None, None) for n in range(5000)]]
    repair = C.repair(spark.createDataFrame(rows, SCHEMA).repartition(7))
    turns = {}
    for r in repair.turns.orderBy("place", "step").collect():
        turns.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.turn))
    return turns, {r.conv_id: r.asDict() for r in repair.report.collect()}


def test_repaired_turns(repaired):
    turns, _ = repaired
    assert turns[1] == [("K", "user", "Hi!", 0), ("K", "assistant", "Hello.", 1)]
    assert turns[2] == [("K", "user", "Hi!", 0), ("R", "assistant", "Done. ", 5)]
    assert 3 not in turns
    assert 4 not in turns
    assert [t[1] for t in turns[None]] == ["system", "user", "assistant"]
    assert [t[3] for t in turns[5]] == list(range(5000))


def test_report_of_conversations(repaired):
    _, report = repaired
    keys = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [report[1][k] for k in keys] == [0, 0, 0, 0, 0, 2, "KKD"]
    assert [report[2][k] for k in keys] == [3, 1, 0, 0, 2, 3, "KDR"]
    assert [report[3][k] for k in keys] == [0, 1, 0, 0, 1, 4, "DD"]
    assert [report[4][k] for k in keys] == [0, 0, 1, 1, 1, 6, "DDD"]
    assert report[5]["audit"] == "K" * 5000 and report[5]["cost"] == 0


def test_no_conversations(spark):
    repair = C.repair(spark.createDataFrame([], SCHEMA))
    assert repair.turns.count() == repair.report.count() == 0

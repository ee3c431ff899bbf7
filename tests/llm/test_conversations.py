"""Repairs of conversations against an exhaustive search.  All chat turns here are made up for the tests."""

import heapq
import random

from hallpanel.llm.conversations import repair_conversations

CHATS = "conv_id long, extra string, turns array<struct<turn: long, role: string, text: string>>"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_search(turns):
    """Faults, cost, edits and repaired turns by best-first search over whole edit strings."""
    seen, faults = set(), ""
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return faults, cost, edits, [{"role": r, "text": t} for r, t in out]
        if (at, last) in done:
            continue
        done.add((at, last))
        role = FOLLOWS[last]
        heapq.heappush(heap, (cost + 5, edits + "I", at, role, (*out, (NAMES[role], ""))))
        if at < len(turns):
            _, own, text = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))
            if faults[at] in ".t":
                stay = cost + 5 * (faults[at] == "t")
                heapq.heappush(heap, (stay + 1, edits + "R", at + 1, role, (*out, (NAMES[role], text))))
                if own[:1] == role or own[:1] == "s" and last == "":
                    heapq.heappush(heap, (stay, edits + "K", at + 1, own[:1], (*out, (own, text))))


def test_repairs_are_the_cheapest_and_first(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Well", "", " \n", None, "Why?", "So. "]
    chats = {i: [(rng.choice([None, *range(9)]), rng.choice(roles[:2 + i % 5]), rng.choice(texts)) for _ in range(rng.randrange(9))]
             for i in range(600)}
    chats[1000] = [(i, roles[i % 2], f"Turn {i}." if i % 7 else "cut off") for i in range(3000)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(i, "x", t) for i, t in chats.items()], CHATS)).collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        ordered = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                         key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        row, numbers = got[i], {t for t, *_ in turns if t is not None}
        faults, cost, edits, repaired = by_search(ordered)
        assert (row.blank, row.duplicate, row.truncated) == (faults.count("b"), faults.count("d"), faults.count("t"))
        assert (row.cost, row.audit, [r.asDict() for r in row.repaired]) == (cost, edits, repaired)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [(a[1][:1], b[1][:1]) for a, b in zip(ordered, ordered[1:])]
        assert row.illegal == sum(p not in (("s", "u"), ("u", "a"), ("a", "u")) for p in pairs)


def test_conversations_without_turns(spark):
    rows = repair_conversations(spark.createDataFrame([(1, "x", []), (None, "x", None), (1, "x", [])], CHATS)).collect()
    assert [(r.gaps, r.cost, r.audit, r.repaired) for r in rows] == [(0, 0, "", [])] * 3
    assert repair_conversations(spark.createDataFrame([], CHATS)).count() == 0

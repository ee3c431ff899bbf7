"""Repair of conversation structure.

A conversation should be an optional system turn and then user and assistant turns in alternation.  The
repairs of one conversation form a lattice: a node is a number of turns done and the role that stands last, an
arc an edit with its whole-number cost.  An auction finds the cheapest way through it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import small_batches

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}  # what may follow; only a system turn can also come first
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}


def arcs(node: tuple[int, str], initials: str, faults: str) -> list[tuple[int, str, tuple[int, str] | None]]:
    """Cost, edit and next node of all edits at ``node``; the next node is None at the end of a sound conversation."""
    at, last = node
    role = NEXT_ROLE[last]
    out = [(COST[INSERT], INSERT, (at, role))]
    if at == len(initials):
        return out + ([(0, "", None)] if last in COMPLETE else [])
    out.append((COST[DELETE], DELETE, (at + 1, last)))
    if faults[at] not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if faults[at] == TRUNCATED else 0
        out.append((COST[REROLE] + extra, REROLE, (at + 1, role)))
        if initials[at] == role or initials[at] == "s" and last == "":
            out.append((COST[KEEP] + extra, KEEP, (at + 1, initials[at])))
    return out


def auction_prices(initials: str, faults: str) -> dict:
    """Node -> price, which ends as the cost of the cheapest way from there to the end.

    A path grows from an origin.  If the price of its last node is below that of the best arc from there
    (the arc's cost plus the next node's price), the price rises to it and the path gives up the node; else the
    path takes the arc.  When it reaches the end, or a node known to lead there, all its prices are final.
    Origins are taken from the last turn to the first, so that each path is short.
    """
    price, final = defaultdict(int), {None}
    for at in range(len(initials), -1, -1):
        for last in NEXT_ROLE:
            path = [(at, last)]
            while path[-1] not in final:
                node = path[-1]
                best, following = min(((cost + price[to], to) for cost, _, to in arcs(node, initials, faults)),
                                      key=lambda offer: offer[0])
                if price[node] < best:
                    price[node] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(following)
            final.update(path)
    return price


def trace(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of several, the one that comes first in ASCII order.

    Arcs whose cost equals the fall in price are tight: the cheapest repairs are the ways along tight arcs."""
    price = auction_prices(initials, faults)
    node, edits = (0, ""), []
    while node is not None:
        edit, node = min((edit, to) for cost, edit, to in arcs(node, initials, faults) if price[node] == cost + price[to])
        edits.append(edit)
    return price[0, ""], "".join(edits)


@lru_cache(100_000)
def known_trace(initials: str, faults: str) -> tuple[int, str]:
    """``trace`` for the short patterns that most conversations share."""
    return trace(initials, faults)


def turn_faults(roles: list[str], texts: list[str]) -> str:
    """The first fault of every turn: no text but white space, role and text as in an earlier turn, or an end
    without a full stop, exclamation or question mark."""
    seen, out = set(), []
    for said in zip(roles, texts, strict=True):
        end = said[1].rstrip(WHITE)[-1:]
        out.append(BLANK if not end else DUPLICATE if said in seen else SOUND if end in ".!?" else TRUNCATED)
        seen.add(said)
    return "".join(out)


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    turns, out, last = zip(roles, texts, strict=True), [], ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            last = role[:1] if edit == KEEP else NEXT_ROLE[last]
            out.append({"role": role if edit == KEEP else ROLES[last], "text": text})
    return out


def repair_conversations(chats: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``chats (conv_id, turns)``, where ``turns`` is an array of
    ``(turn, role, text)`` in any order.

    Turns are kept (cost 0), given the role user or assistant (1), deleted (2) or inserted without a text (5), and
    a truncated turn that stays costs 5 more.  Blank turns and repeats always go.  Adds ``gaps`` (numbers missing
    between the first and the last turn), ``blank``, ``duplicate``, ``truncated`` (turns by first fault),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit`` (the edits' initials) and
    ``repaired``, the new ``(role, text)`` turns; all other columns are dropped.

    Turns are taken by number, null first, then by role and text.  A null role or text counts as one space.
    Conversations without turns, or with null ``turns``, need no repair.  Rows with equal or null ``conv_id`` are
    conversations of their own.  A conversation is one row, so it must fit into a task's memory.
    """
    small_batches(chats.sparkSession)
    space = F.lit(" ")
    ordered = F.array_sort(F.transform(F.coalesce("turns", F.array().cast(chats.schema["turns"].dataType)), lambda t: F.struct(
        F.coalesce(t["turn"].cast("long"), F.lit(-1 << 63)).alias("turn"), F.coalesce(t["role"], space).alias("role"),
        F.coalesce(t["text"], space).alias("text"))))
    numbers = F.filter(F.array_distinct("ordered.turn"), lambda n: n > -1 << 63)
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired array<struct<role: string, text: string>>")
    def repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts, strict=True):
            faults, initials = turn_faults(role, text), "".join(r[:1] or " " for r in role)
            illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
            cost, audit = (known_trace if len(initials) < 50 else trace)(initials, faults)
            rows.append((*map(faults.count, FAULTS.values()), illegal, cost, audit, apply_edits(audit, role, text)))
        return pd.DataFrame(rows, columns=[*FAULTS, "illegal", "cost", "audit", "repaired"])

    found = chats.select("conv_id", ordered.alias("ordered")).select(
        "conv_id", gaps.alias("gaps"), repair("ordered.role", "ordered.text").alias("r"))
    return found.select("conv_id", "gaps", "r.*")

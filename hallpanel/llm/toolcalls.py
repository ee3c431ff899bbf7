"""Chat records with linked tool calls.

Calls and results meet in a join on conversation and call id.  Each conversation then becomes one
canonical JSON record: its calls in topological order of their dependencies, each with its result
and with the faults that its arguments have under the tool's schema.  Where several calls or several
results share an id, all stay: they are matched in order of their turns and marked as ambiguous.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
         "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; equal values give equal strings."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def faults(value, schema: dict, at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema of type, enum, properties, required, additionalProperties and items."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    found = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += faults(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [x for i, v in enumerate(value) for x in faults(v, schema["items"], f"{at}[{i}]")]
    return found


def argument_faults(tool: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[object, list[str]]:
    """Parsed arguments (the text itself if it is no JSON) and their faults."""
    try:
        value = json.loads(arguments or "{}")
    except ValueError:
        return arguments, ["$: not JSON"]
    return value, faults(value, schemas[tool]) if tool in schemas else ["unknown tool"]


def call_order(calls: list[dict]) -> tuple[list[int], bool]:
    """Positions of ``calls`` (by turn, then id) with each call after those it needs, and whether that
    worked; calls in a cycle keep their order.  Needed ids that no call has are ignored; of several calls
    with a needed id, the last one before the call counts, or else the first."""
    by_id: dict = {}
    for i, call in enumerate(calls):
        by_id.setdefault(call["call_id"], []).append(i)
    sorter = TopologicalSorter({i: [by_id[d][max(0, bisect_left(by_id[d], i) - 1)] for d in call["needs"] if d in by_id]
                                for i, call in enumerate(calls)})
    try:
        sorter.prepare()
    except CycleError:
        return list(range(len(calls))), False
    order = []
    while sorter.is_active():
        ready = sorted(sorter.get_ready())
        order += ready
        sorter.done(*ready)
    return order, True


def by_turn(row: dict) -> tuple:
    """Sort key: turn, null last, then everything else."""
    return row["turn"] is None, row["turn"] or 0, row["call_id"] or "", canonical(row)


def match_results(calls: list[dict], results: list[dict]) -> list[dict]:
    """``calls`` of one id by turn, each with its ``results``.  A result answers the first call up to its turn that
    has none yet, or else the last such call; results before all calls answer the first."""
    calls = [{**c, "results": [], "ambiguous": max(len(calls), len(results)) > 1} for c in sorted(calls, key=by_turn)]
    begun = waiting = 0
    for result in sorted(results, key=by_turn):
        while begun < len(calls) and (result["turn"] is None or calls[begun]["turn"] is not None
                                      and calls[begun]["turn"] <= result["turn"]):
            begun += 1
        at = waiting if waiting < max(begun, 1) else max(begun, 1) - 1
        calls[at]["results"].append(result["content"])
        waiting = max(waiting, at + 1)
    return calls


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict],
                    messages: DataFrame | None = None) -> DataFrame:
    """One record per conversation from ``calls (conv_id, turn, call_id, tool, arguments, needs)``,
    ``results (conv_id, turn, call_id, content)`` and ``messages (conv_id, turn, role, text)``, the turns that
    are neither.

    Returns ``conv_id, n_calls, n_answered, n_faulty, n_unasked`` (results without a call), ``n_ambiguous``
    (calls whose id has several calls or results), ``ordered`` (false if dependencies form a cycle) and
    ``record``.  Only fully equal rows count once.  A call's further results stand under ``further``.  Rows
    with a null conversation or call id link with nothing and each form a record or an unasked result under
    a null ``conv_id``.  Other columns are ignored.
    """
    def keyed(rows: DataFrame, *columns: str) -> DataFrame:
        # Rows without an id get a key of their own, so that they neither meet nor pile up in one group.
        own = F.md5(F.to_json(F.struct(F.lit(columns[-1]), "conv_id", "call_id", *columns)))
        return rows.select("conv_id", F.when(F.col("conv_id").isNull(), own).alias("own"), "call_id",
                           F.coalesce(F.col("call_id").cast("string"), own).alias("link"), *columns)

    def all_of(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.distinct().groupBy("conv_id", "own", "link").agg(F.collect_list(F.struct(*columns, "call_id")).alias(name))

    needs = F.coalesce("needs", F.array().cast("array<string>")).alias("needs")
    asked = all_of(keyed(calls.withColumn("needs", needs), "turn", "tool", "arguments", "needs"),
                   "calls", "turn", "tool", "arguments", "needs")
    answered = all_of(keyed(results, "turn", "content"), "results", "turn", "content").withColumnRenamed("own", "own2")
    linked = (asked.join(answered, ["conv_id", "link"], "full")
              .select("conv_id", F.coalesce("own", "own2").alias("own"), "calls", "results"))
    if messages is None:
        linked = linked.withColumn("message", F.lit(None).cast("struct<turn: int, role: string, text: string>"))
    else:
        said = F.struct("turn", "role", "text")
        own = F.when(F.col("conv_id").isNull(), F.md5(F.to_json(said)))
        linked = linked.unionByName(messages.select("conv_id", own.alias("own"), said.alias("message")).distinct(),
                                    allowMissingColumns=True)
    grouped = linked.groupBy("conv_id", "own").agg(F.collect_list(F.struct("calls", "results", "message")).alias("items"))

    @F.pandas_udf("n_calls int, n_answered int, n_faulty int, n_unasked int, n_ambiguous int, ordered boolean, record string")
    def record(conv: pd.Series, groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([make_record(c, items, schemas) for c, items in zip(conv, groups, strict=True)])

    made = grouped.select("conv_id", record(F.col("conv_id").cast("string"), "items").alias("r"))
    return made.select("conv_id", "r.*")


def make_record(conv_id, items, schemas: dict[str, dict]) -> dict:
    def rows(found) -> list[dict]:
        return [] if found is None else [{k: list(v) if k == "needs" else v for k, v in row.items()} for row in found]

    linked = [(rows(i["calls"]), rows(i["results"])) for i in items]
    said = sorted((i["message"] for i in items if i["message"] is not None),
                  key=lambda m: (m["turn"] is None, m["turn"] or 0, canonical(m)))
    asked = sorted((c for calls, results in linked if calls for c in match_results(calls, results)), key=by_turn)
    order, ordered = call_order(asked)
    out = []
    for call in (asked[i] for i in order):
        arguments, wrong = argument_faults(call["tool"], call["arguments"], schemas)
        entry = {"id": call["call_id"], "tool": call["tool"], "arguments": arguments, "faults": wrong,
                 "result": call["results"][0] if call["results"] else None}
        if call["ambiguous"]:
            entry |= {"ambiguous": True, "further": call["results"][1:]}
        out.append(entry)
    unasked = sorted(({"id": r["call_id"], "result": r["content"]} for calls, results in linked if not calls for r in results),
                     key=canonical)
    return {"n_calls": len(out), "n_answered": sum(any(r is not None for r in c["results"]) for c in asked),
            "n_faulty": sum(bool(c["faults"]) for c in out), "n_unasked": len(unasked),
            "n_ambiguous": sum(c["ambiguous"] for c in asked), "ordered": ordered,
            "record": canonical({"conversation": conv_id, "calls": out, "unasked": unasked}
                                | ({"messages": said} if said else {}))}

"""A plain-Python model of the inbox load, used as the brute-force reference in tests."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb

NAME = re.compile(r"^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$")
HEADERS = {"model_name": ("model_name", "機種名"), "unit_no": ("unit_no", "台番号"), "game": ("game", "G数"),
           "medals": ("medals", "差枚"), "bb": ("BB",), "rb": ("RB",)}
EDGE = re.compile(r"^[\s　]+|[\s　]+$")


def table(root: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def parse_name(name: str):
    m = NAME.match(name)
    if not m:
        return None
    try:
        d = dt.date.fromisoformat(m.group(3))
    except ValueError:
        return None
    return m.group(1), m.group(2), d


def counter(text):
    if text is None:
        return None
    cleaned = re.sub(r"[,+\s]", "", text)
    if cleaned in ("-", ""):
        return None
    try:
        return int(cleaned)
    except ValueError:
        return None


def parse_body(body: str) -> list[dict]:
    text = body[1:] if body.startswith("﻿") else body
    lines = re.split(r"\r?\n", text)
    header = [EDGE.sub("", h) for h in next(csv.reader([lines[0]]))] if lines and lines[0] else []
    pos = {}
    for name, names in HEADERS.items():
        for n in names:
            if n in header:
                pos[name] = header.index(n)
                break
    out = []
    for i, line in enumerate(lines):
        if i == 0 or line == "":
            continue
        fields = next(csv.reader([line]))

        def get(name):
            j = pos.get(name)
            return fields[j] if j is not None and j < len(fields) else None

        row = {"line_no": i + 1, "model_name": EDGE.sub("", get("model_name")) if get("model_name") is not None else None,
               "unit_no": counter(get("unit_no"))}
        for c in ("game", "medals", "bb", "rb"):
            row[c] = 0 if c not in pos else counter(get(c))
        out.append(row)
    return out


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def model_load(root: str):
    """(parsed lines, per-arrival status, inserted rows, new models) of loading the inbox."""
    files = {(f["file_name"], naive(f["arrived_at"]), f["body"]) for f in table(root, "snapshot_files")}
    prefs = {p["name"]: p["prefecture_id"] for p in table(root, "prefectures")}
    halls = {(h["name"], h["prefecture_id"]): h["hall_id"] for h in table(root, "halls")}
    aliases = {a["alias"]: a["model_name"] for a in table(root, "model_aliases")}
    models = {m["name"]: m["model_id"] for m in table(root, "machine_models")}
    existing = {(r["hall_id"], r["unit_no"], r["date"]) for r in table(root, "unit_results")}
    lines, arrivals = [], {}
    for name, arrived, body in files:
        parsed = parse_body(body)
        meta = parse_name(name)
        if meta is None:
            reason, hall = "bad_name", None
        elif meta[0] not in prefs:
            reason, hall = "unknown_prefecture", None
        elif (meta[1], prefs[meta[0]]) not in halls:
            reason, hall = "unknown_hall", None
        else:
            hall = halls[(meta[1], prefs[meta[0]])]
            reason = "bad_unit_no" if any(p["unit_no"] is None for p in parsed) else None
        arrivals[(name, arrived)] = {"reason": reason, "data_lines": len(parsed), "hall_id": hall,
                                     "date": meta[2] if meta else None, "status_ok": meta is not None and hall is not None}
        for p in parsed:
            lines.append({**p, "file_name": name, "arrived_at": arrived,
                          "model_name": aliases.get(p["model_name"], p["model_name"])})
    candidates = sorted({ln["model_name"] for ln in lines
                         if arrivals[(ln["file_name"], ln["arrived_at"])]["status_ok"] and ln["model_name"] is not None}
                        - set(models))
    new_models = {n: max(models.values()) + i + 1 for i, n in enumerate(candidates)}
    ids = {**models, **new_models}
    seen, inserted = set(existing), []
    for ln in sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        a = arrivals[(ln["file_name"], ln["arrived_at"])]
        if a["reason"] is not None:
            continue
        key = (a["hall_id"], ln["unit_no"], a["date"])
        if key in existing:
            ln["outcome"] = "skipped_existing"
        elif key in seen:
            ln["outcome"] = "skipped_repeat"
        else:
            ln["outcome"] = "inserted"
            inserted.append({"hall_id": key[0], "unit_no": key[1], "date": key[2], "model_name": ln["model_name"],
                             "model_id": ids.get(ln["model_name"]), "game": ln["game"], "bb": ln["bb"],
                             "rb": ln["rb"], "medals": ln["medals"], "file_name": ln["file_name"],
                             "line_no": ln["line_no"]})
        seen.add(key)
    return lines, arrivals, inserted, new_models

"""A plain-Python model of the metadata CSV rules, enrichment and cohort summary.

It works line by line and row by row with ``decimal.Decimal``, independently of the Spark
code, and is used to check the jobs on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

COLUMNS = ["run_id", "run_start_ts", "run_end_ts", "status", "model_version", "scenario_count",
           "model_point_count", "node_count", "total_compute_seconds"]
DIGITS = {"scenario_count": 6, "model_point_count": 10, "node_count": 6, "total_compute_seconds": 12}
REQUIRED = ("run_id", "run_start_ts", "status")
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(Z|([+-])(\d{2}):(\d{2}))?")


def split_fields(line: str) -> list[tuple[str, bool]]:
    """Fields of a line as (text, quoted), splitting on commas outside double quotes."""
    raw, cur, in_quote = [], [], False
    for ch in line:
        if ch == '"':
            in_quote = not in_quote
        if ch == "," and not in_quote:
            raw.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    raw.append("".join(cur))
    out = []
    for f in raw:
        t = f.strip(" ")
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            out.append((t[1:-1].replace('""', '"'), True))
        else:
            out.append((t, False))
    return out


def values(line: str, nulls) -> list[str | None]:
    return [None if (not q and t in nulls) else t for t, q in split_fields(line)]


def parse_ts(text: str):
    m = TS.fullmatch(text)
    if not m:
        return None
    try:
        local = dt.datetime(*(int(m.group(i)) for i in range(1, 7)))
    except ValueError:
        return None
    if m.group(8):
        sign = -1 if m.group(8) == "-" else 1
        local -= sign * dt.timedelta(hours=int(m.group(9)), minutes=int(m.group(10)))
    return local


def int_ok(text: str, digits: int) -> bool:
    if not re.fullmatch(r"[+-]?\d+", text):
        return False
    return len(text.lstrip("+-").lstrip("0") or "0") <= digits


def check_record(rec: dict) -> tuple[dict, list]:
    problems, typed = [], {}
    for c in COLUMNS:
        v = rec.get(c)
        if c in REQUIRED and v is None:
            problems.append((c, "null"))
        if c in ("run_start_ts", "run_end_ts"):
            typed[c] = parse_ts(v) if v is not None else None
            if v is not None and typed[c] is None:
                problems.append((c, "bad_timestamp"))
        elif c in DIGITS:
            ok = v is not None and int_ok(v, DIGITS[c])
            typed[c] = int(v) if ok else None
            if v is not None and not ok:
                problems.append((c, "bad_integer"))
        else:
            typed[c] = v
    return typed, problems


def _files(lines):
    by_file = defaultdict(list)
    for r in lines:
        by_file[(r["source_file"], r["file_modified_at"])].append(r)
    for key in by_file:
        by_file[key].sort(key=lambda r: r["line_number"])
    return by_file


def _clean(text: str, first: bool) -> str:
    if text.endswith("\r"):
        text = text[:-1]
    if first and text.startswith("﻿"):
        text = text[1:]
    return text


def parse(lines, mode: str = "header"):
    """(accepted rows, problems) under 'header', 'position' or 'lenient' binding."""
    nulls = {"", "NULL", "null", "NA"} | ({"N/A"} if mode == "lenient" else set())
    accepted, problems = [], []
    for (path, mtime), rows in _files(lines).items():
        header = None
        for r in rows:
            text = _clean(r["line"], r["line_number"] == 1)
            if r["line_number"] == 1:
                if mode == "header":
                    header = [(t or "").upper() for t, _ in split_fields(text)]
                continue
            if text == "":
                continue
            vals = values(text, nulls)
            if mode == "header":
                if header is None or len(vals) != len(header):
                    problems.append((path, r["line_number"], None, "field_count"))
                    continue
                rec = {c: (vals[header.index(c.upper())] if c.upper() in header else None) for c in COLUMNS}
            else:
                if mode == "position" and len(vals) != len(COLUMNS):
                    problems.append((path, r["line_number"], None, "field_count"))
                    continue
                vals = (vals + [None] * len(COLUMNS))[: len(COLUMNS)]
                rec = dict(zip(COLUMNS, vals))
            typed, probs = check_record(rec)
            if probs:
                problems.extend((path, r["line_number"], c, e) for c, e in probs)
            else:
                accepted.append({**typed, "source_file": path, "file_modified_at": mtime, "line_number": r["line_number"]})
    return accepted, problems


def q(x, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def enrich(results, metadata):
    by_run = defaultdict(list)
    for m in metadata:
        by_run[m["run_id"]].append(m)
    out = []
    for r in results:
        metas = by_run.get(r["run_id"]) or [None]
        for m in metas:
            bel, ra, csm, pv = (r[k] for k in ("best_estimate_liability", "risk_adjustment",
                                               "contractual_service_margin", "present_value_future_cashflows"))
            net = sum((v or Decimal(0)) for v in (bel, ra, csm))
            ratio = q(csm / pv, 4) if (csm is not None and pv is not None and pv != 0) else None
            out.append({
                **r,
                "model_version": m["model_version"] if m else None,
                "run_status": m["status"] if m else None,
                "run_duration_sec": m["total_compute_seconds"] if m else None,
                "net_liability": q(Decimal(net), 2),
                "csm_ratio": ratio,
                "meta_source_file": m["source_file"] if m else None,
                "meta_line_number": m["line_number"] if m else None,
            })
    return out


def summary(enriched, keys=("cohort_id", "valuation_date", "reporting_standard")):
    groups = defaultdict(list)
    for e in enriched:
        groups[tuple(e[k] for k in keys)].append(e)

    def total(rows, col):
        vals = [r[col] for r in rows if r[col] is not None]
        return sum(vals, Decimal(0)) if vals else None

    out = []
    for key, rows in groups.items():
        ratios = [r["csm_ratio"] for r in rows if r["csm_ratio"] is not None]
        out.append({
            **dict(zip(keys, key)),
            "model_point_count": len(rows),
            "total_bel": total(rows, "best_estimate_liability"),
            "total_ra": total(rows, "risk_adjustment"),
            "total_csm": total(rows, "contractual_service_margin"),
            "total_net_liability": total(rows, "net_liability"),
            "avg_csm_ratio": q(sum(ratios, Decimal(0)) / len(ratios), 4) if ratios else None,
            "total_revenue": total(rows, "insurance_revenue"),
            "total_expense": total(rows, "insurance_service_expense"),
        })
    return out

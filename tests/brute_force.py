"""Plain-Python versions of the job's rules, used only to check the Spark results."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

FIELDS = (
    ("ride_id", "string"),
    ("point_idx", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "timestamp"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "int"),
)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\Z", re.ASCII)


class _Int(int):
    pass


class _Float(float):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_strict(text):
    """Strict JSON: no NaN, no trailing text, no duplicate keys; keeps literal kinds."""
    return json.loads(
        text,
        parse_int=_Int,
        parse_float=_Float,
        parse_constant=_reject_constant,
        object_pairs_hook=_no_duplicates,
    )


def iso_instant_micros(text):
    """ISO-8601 with offset -> epoch microseconds truncated to milliseconds, else None."""
    if not isinstance(text, str) or not ISO.match(text):
        return None
    date_part, rest = text[:10], text[11:]
    if rest.endswith("Z"):
        clock, offset = rest[:-1], "+00:00"
    else:
        clock, offset = rest[:-6], rest[-6:]
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    try:
        base = datetime.fromisoformat(f"{date_part}T{clock}{offset}")
    except ValueError:
        return None
    millis = int((frac + "000")[:3])
    epoch_seconds = int(base.timestamp())
    return epoch_seconds * 1_000_000 + millis * 1000


def event_time_micros(ts):
    if ts is None:
        return None
    if ISO.match(ts):
        return iso_instant_micros(ts)
    if re.fullmatch(r"[0-9]+", ts, re.ASCII):
        value = int(ts)
        return value * 1000 if value <= 253402300799999 else None
    return None


def error_code(value, ts):
    try:
        doc = parse_strict(value)
    except (ValueError, RecursionError):
        return "malformed_json"
    if not isinstance(doc, dict):
        return "not_an_object"
    for name, kind in FIELDS:
        if name not in doc:
            return f"missing_field:{name}"
        v = doc[name]
        if v is None:
            return f"null_field:{name}"
        if kind in ("string", "timestamp"):
            ok = isinstance(v, str)
        elif kind == "int":
            ok = isinstance(v, _Int) and -(2**31) <= v <= 2**31 - 1
        else:
            ok = isinstance(v, (_Int, _Float)) and not isinstance(v, bool)
        if not ok:
            return f"wrong_type:{name}"
        if kind == "timestamp" and iso_instant_micros(v) is None:
            return f"bad_timestamp:{name}"
    if event_time_micros(ts) is None:
        return "bad_event_time"
    return None


def typed_doubles(value):
    doc = parse_strict(value)
    return {n: float(doc[n]) for n, k in FIELDS if k == "double"}


def gap_sessions(times, gap):
    """Session index of each time (sorted order) under the half-open gap rule."""
    order = sorted(range(len(times)), key=lambda i: times[i])
    sid = [0] * len(times)
    current, previous = -1, None
    for i in order:
        if previous is None or times[i] - previous >= gap:
            current += 1
        sid[i] = current
        previous = times[i]
    return sid


def isclose(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))


def utc_micros(dt):
    if dt is None:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def replay_revisions(rows, gap, lateness, batch, late_wait=0):
    """Row-level replay of arrival batches, written directly from the rules.

    ``rows``: dicts with key, t, pt, order, status, arrival (integers for times).
    Returns revision dicts: key, start, end, count, begin_pt, begin_status,
    end_pt, end_status, trigger, batch (None for the final flush), final.
    Late rows wait for ``late_wait`` of arrival time.
    """
    batches = {}
    for r in rows:
        batches.setdefault(r["arrival"] - r["arrival"] % batch, []).append(r)
    live = {}  # key -> list of sessions {rows, trigger, rev}
    log = []
    seen_max = None

    def values(s):
        first = min((r["pt"], r["order"], r["status"]) for r in s["rows"])
        last = min((-r["pt"], r["order"], r["status"]) for r in s["rows"])
        start = min(r["t"] for r in s["rows"])
        end = max(r["t"] for r in s["rows"]) + gap
        return start, end, len(s["rows"]), first, last

    def emit(key, s, trigger, b):
        start, end, count, first, last = values(s)
        log.append(dict(key=key, start=start, end=end, count=count, begin_pt=first[0], begin_status=first[2],
                        end_pt=-last[0], end_status=last[2], trigger=trigger, batch=b, final=False))
        s["trigger"], s["rev"] = trigger, len(log) - 1

    def emit_waiting(w, b):
        for key, sessions in live.items():
            for s in sessions:
                if s.get("due") is not None and (b is None or s["due"] <= b or values(s)[1] + lateness <= w):
                    emit(key, s, "LATE", b)
                    s["due"] = None

    def step_one(w, b):
        for key, sessions in live.items():
            for s in sessions:
                if s["trigger"] == "EARLY" and (w is None or values(s)[1] <= w):
                    emit(key, s, "ON_TIME", b)
            keep = []
            for s in sessions:
                if w is None or values(s)[1] + lateness <= w:
                    log[s["rev"]]["final"] = True
                else:
                    keep.append(s)
            live[key] = keep

    for b in sorted(batches):
        w = seen_max
        if w is not None:
            emit_waiting(w, b)
            step_one(w, b)
        by_key = {}
        for r in batches[b]:
            if w is not None and r["t"] + gap + lateness <= w:
                continue
            by_key.setdefault(r["key"], []).append(r)
        for key, new_rows in by_key.items():
            groups = [{"rows": list(s["rows"]), "old": [s], "new": False} for s in live.get(key, [])]
            groups += [{"rows": [r], "old": [], "new": True} for r in new_rows]
            merged = True
            while merged:
                merged = False
                for i in range(len(groups)):
                    for j in range(i + 1, len(groups)):
                        a, c = groups[i], groups[j]
                        a0, a1 = min(x["t"] for x in a["rows"]), max(x["t"] for x in a["rows"]) + gap
                        c0, c1 = min(x["t"] for x in c["rows"]), max(x["t"] for x in c["rows"]) + gap
                        if a0 < c1 and c0 < a1:
                            groups[i] = {"rows": a["rows"] + c["rows"], "old": a["old"] + c["old"],
                                         "new": a["new"] or c["new"]}
                            del groups[j]
                            merged = True
                            break
                    if merged:
                        break
            sessions = []
            for g in groups:
                if not g["new"]:
                    sessions.append(g["old"][0])
                    continue
                s = {"rows": g["rows"], "trigger": "", "rev": -1}
                end = max(x["t"] for x in g["rows"]) + gap
                if w is not None and end <= w and late_wait:
                    s["due"] = min([b + late_wait, *(o["due"] for o in g["old"] if o.get("due") is not None)])
                else:
                    emit(key, s, "EARLY" if w is None or w < end else "LATE", b)
                sessions.append(s)
            live[key] = sessions
        batch_max = max(r["t"] for r in batches[b])
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    emit_waiting(None, None)
    step_one(None, None)
    return log

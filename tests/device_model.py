"""A plain sequential model of device decoding and enrichment, for brute-force checks.

It reads records one by one in offset order, exactly as the rules are stated, with
Python's json module; it is slow and only meant for small tables.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation



class Real(Decimal):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_constant(name):
    raise ValueError(name)


_DEC = json.JSONDecoder(parse_float=Real, parse_int=Real, parse_constant=_no_constant)
_PLAIN = re.compile(r"^\s*([-+]?[0-9]+)(\.[0-9]*)?\s*$")
I64 = (-(1 << 63), (1 << 63) - 1)
I32 = (-(1 << 31), (1 << 31) - 1)


class Bad(Exception):
    pass


def _num(v, rng=I64):
    if v is None:
        return 0
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, Decimal):
        if not v.is_finite():
            raise Bad("inf")
        n = int(v)
    elif isinstance(v, str):
        m = _PLAIN.match(v)
        if m:
            n = int(m.group(1))
        else:
            try:
                d = Decimal(v.strip())
            except InvalidOperation:
                raise Bad("text")
            if not d.is_finite():
                raise Bad("inf")
            n = int(d)
    else:
        raise Bad("type")
    if not rng[0] <= n <= rng[1]:
        raise Bad("range")
    return n


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        raise Bad("bool")
    if isinstance(v, Decimal):
        return v.text
    raise Bad("type")


def parse(value):
    """The decoded payload as a dict, or None when the value does not decode."""
    if value is None or value.strip() == "":
        return None
    try:
        obj, _ = _DEC.raw_decode(value.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    try:
        out = {}
        i = obj.get("id")
        out["id"] = None if i is None else _text(i)
        a = obj.get("action")
        if isinstance(a, (dict, list)):
            raise Bad("action")
        out["action"] = None if a is None else ("true" if a is True else "false" if a is False else _text(a))
        out["count"] = _num(obj.get("count"))
        out["payload_timestamp"] = _num(obj.get("timestamp"))
        h = obj.get("history")
        if h is None:
            out.update(history_device_count=None, history_block_count=None, history_last_seen=None,
                       history_window_start=None)
        elif isinstance(h, dict):
            out.update(history_device_count=_num(h.get("deviceCountInWindow"), I32),
                       history_block_count=_num(h.get("deviceBlockCountInWindow"), I32),
                       history_last_seen=_num(h.get("lastSeenTimestamp")),
                       history_window_start=_num(h.get("windowStartTime")))
        else:
            raise Bad("history")
        m = obj.get("meta")
        if m is None:
            out["meta"] = None
        elif isinstance(m, dict):
            out["meta"] = {k: _text(x) for k, x in m.items()}
        else:
            raise Bad("meta")
        return out
    except Bad:
        return None


def enrich(records, size=60_000, late_mode="zero"):
    """Enrich ``records`` (dicts with key, topic, partition, offset, ts and the payload)."""
    by_part = {}
    for r in records:
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    out = []
    for rows in by_part.values():
        rows.sort(key=lambda r: r["offset"])
        newest, dev, blk, last = None, {}, {}, {}
        for r in rows:
            w = r["ts"] - r["ts"] % size
            late = newest is not None and w < newest
            if late and late_mode == "zero":
                dc = bc = 0
            else:
                dc = dev.get((r["id"], w), 0)
                dev[(r["id"], w)] = dc + 1
                bc = blk.get((r["key"], w), 0)
                blk[(r["key"], w)] = bc + 1
            seen = last.get(r["id"], r.get("history_last_seen") or 0)
            last[r["id"]] = r["ts"]
            newest = w if newest is None else max(newest, w)
            out.append({**r, "window_start": w, "late": late, "device_count": dc, "block_count": bc,
                        "last_seen": seen})
    return out

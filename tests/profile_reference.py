"""Brute-force reference for the profile jobs, written with the json module
over rows pulled into Python. Only for small test tables."""

from __future__ import annotations

import datetime as dt
import json
import re

WS = " \t\n\r"
INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})")


def _no_constants(name):
    raise ValueError(name)


def objects(body):
    if body is None or body.strip(WS) == "":
        return None
    dec = json.JSONDecoder(parse_constant=_no_constants)
    out, i, n = [], 0, len(body)
    while True:
        while i < n and body[i] in WS:
            i += 1
        if i == n:
            return out
        try:
            value, j = dec.raw_decode(body, i)
        except ValueError:
            return None
        if not isinstance(value, dict):
            return None
        out.append(value)
        i = j


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _instant(v):
    if not isinstance(v, str) or not INSTANT.fullmatch(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _age(v):
    if _is_int(v):
        n = v
    elif isinstance(v, float) and v == v and abs(v) != float("inf") and v.is_integer():
        n = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
    else:
        return None
    return n if 0 <= n <= 150 else None


def _str(v):
    return v if isinstance(v, str) else None


def records(rows):
    """Kept records (line_id, record_no, received_at, user_id, ..., tags)."""
    out = []
    for line_id, received_at, body in rows:
        objs = objects(body)
        for k, o in enumerate(objs or [], start=1):
            uid = o.get("user_id")
            if not (_is_int(uid) and -2**63 <= uid < 2**63):
                continue
            upd = _instant(o.get("updated_at"))
            if upd is None:
                continue
            tags = o.get("tags")
            tags = [t if isinstance(t, str) else None for t in tags] if isinstance(tags, list) else None
            out.append((line_id, k, received_at, uid, _str(o.get("name")), _age(o.get("age")),
                        _str(o.get("sex")), _str(o.get("province")), upd, tags))
    return out


def current(recs):
    best = {}
    for r in recs:
        key = (r[8], r[0], r[1])
        if r[3] not in best or key > (best[r[3]][8], best[r[3]][0], best[r[3]][1]):
            best[r[3]] = r
    return {u: (u, r[4], r[5], r[6], r[7], r[8], r[9], r[0], r[1]) for u, r in best.items()}

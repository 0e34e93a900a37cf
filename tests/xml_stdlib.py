"""Brute-force extraction of market-document points with the Python standard library, for tests."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(el, *path):
    cur = el
    for name in path:
        found = _children(cur, name) if cur is not None else []
        cur = found[0] if found else None
    return cur.text.strip() if cur is not None and cur.text is not None else None


def _num(text, kind):
    try:
        return kind(text)
    except (TypeError, ValueError):
        return None


def parse(payload):
    """Root element, or 'malformed' / None (empty)."""
    if payload is None or payload == "":
        return None
    try:
        return ET.fromstring(payload)
    except ET.ParseError:
        return "malformed"


def series_of(root):
    return [e for e in root.iter() if _local(e.tag) == "TimeSeries"]


def summarize(doc_id, payload):
    root = parse(payload)
    has_payload = payload is not None and len(payload) > 100
    if root is None or root == "malformed":
        return (doc_id, has_payload, root == "malformed", None, None, None, None)
    ts = series_of(root)
    if not ts or not _children(ts[0], "Period"):
        return (doc_id, has_payload, False, len(ts), None, None, None)
    per = _children(ts[0], "Period")[0]
    return (
        doc_id,
        has_payload,
        False,
        len(ts),
        _text(per, "timeInterval", "start"),
        _text(per, "timeInterval", "end"),
        len(_children(per, "Point")),
    )


def preview(doc_id, payload, limit=10):
    root = parse(payload)
    if root is None or root == "malformed":
        return []
    ts = series_of(root)
    if not ts or not _children(ts[0], "Period"):
        return []
    pts = _children(_children(ts[0], "Period")[0], "Point")[:limit]
    return [
        (doc_id, i + 1, _num(_text(p, "position"), int), _num(_text(p, "quantity"), float)) for i, p in enumerate(pts)
    ]


def all_points(doc_id, area, document_type, payload):
    root = parse(payload)
    if root is None or root == "malformed":
        return []
    out = []
    steps = {"PT60M": 60, "PT15M": 15}
    for si, s in enumerate(series_of(root), 1):
        psr = _text(s, "MktPSRType", "psrType")
        for pi, per in enumerate(_children(s, "Period"), 1):
            start = _text(per, "timeInterval", "start")
            step = steps.get(_text(per, "resolution"))
            try:
                t0 = dt.datetime.strptime(start, "%Y-%m-%dT%H:%MZ")
            except (TypeError, ValueError):
                t0 = None
            for qi, p in enumerate(_children(per, "Point"), 1):
                pos = _num(_text(p, "position"), int)
                ts = t0 + dt.timedelta(minutes=step * (pos - 1)) if (t0 and step and pos is not None) else None
                out.append((doc_id, area, document_type, si, pi, qi, psr, pos, _num(_text(p, "quantity"), float), ts))
    return out

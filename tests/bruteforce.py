"""Plain-Python restatements of the decoding and scoring rules, row by row.

Used only by the tests, on small tables, to check the Spark operators against
an independent reading of the same rules.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

_PRICE = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$")
_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
CATALOGUE = {"30s": 30, "1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600}


def _reject(token):
    raise ValueError(token)


def strict_object(text):
    """The JSON object in ``text`` under standard JSON rules, else None."""
    try:
        obj = json.loads(text, parse_constant=_reject)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def lenient_object(data):
    """A payload decoded as UTF-8 with replacement, parsed allowing NaN/Infinity, else None."""
    if data is None:
        return None
    try:
        obj = json.loads(bytes(data).decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def price(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _PRICE.match(t):
        return None
    return float(t)


def instant_us(text):
    """Epoch microseconds of an ISO-8601 text, or None."""
    if not isinstance(text, str) or not _INSTANT.match(text):
        return None
    t = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "Z"
    try:
        dt = datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def stats_entries(values):
    """(timestamp_us, symbol, window, avg, std) per entry of flat or nested statistics messages."""
    out = []
    for v in values:
        obj = lenient_object(v)
        if obj is None:
            continue
        ts, sym = instant_us(obj.get("timestamp")), obj.get("symbol")
        if "windows" in obj:
            for e in obj["windows"] or []:
                e = e if isinstance(e, dict) else {}
                out.append((ts, sym, e.get("window"), _num(e.get("avg_price")), _num(e.get("std_price"))))
        else:
            out.append((ts, sym, obj.get("window"), _num(obj.get("avg_price")), _num(obj.get("std_price"))))
    return out


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def zscore(p, avg, std):
    if std is not None and (std > 0 or math.isnan(std)):
        if p is None or avg is None:
            return None
        return (p - avg) / std
    return 0.0

"""A plain Python model of the booking event consumers, one message at a time, for cross-checking."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = [
    "booking_id", "timestamp", "user_id", "hotel_name", "room_type",
    "check_in_date", "check_out_date", "total_price_usd", "payment_method", "country_of_user",
]
ROOMS = ["Standard", "Deluxe", "Suite"]
METHODS = ["credit_card", "paypal", "debit_card"]
NUMERIC = re.compile(r"^\s*[+-]?((\d+(\.\d*)?)|(\.\d+))([eE][+-]?\d+)?\s*$|^\s*[+-]?(inf|infinity|nan)\s*$", re.I)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")


class Malformed(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("repeated key")
    return dict(pairs)


def _constant(name):
    raise Malformed(name)


def parse(text: str):
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, Malformed):
        return None
    return obj if isinstance(obj, dict) else None


def price_of(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v)
    return None


def validate(text: str) -> tuple[list[str], dict | None]:
    obj = parse(text)
    if obj is None:
        return ["malformed JSON"], None
    errors = []
    for f in FIELDS:
        if f not in obj:
            errors.append(f"{f}: Field required")
            continue
        v = obj[f]
        if f == "total_price_usd":
            p = price_of(v)
            if v is None:
                errors.append(f"{f}: Input should be a valid number")
            elif isinstance(v, str) and p is None:
                errors.append(f"{f}: Input should be a valid number, unable to parse string as a number")
            elif p is None:
                errors.append(f"{f}: Input should be a valid number")
            elif math.isnan(p) or p < 0:
                errors.append(f"{f}: Input should be greater than or equal to 0")
        elif f == "room_type":
            if v not in ROOMS or not isinstance(v, str):
                errors.append("room_type: Input should be 'Standard', 'Deluxe' or 'Suite'")
        elif f == "payment_method":
            if v not in METHODS or not isinstance(v, str):
                errors.append("payment_method: Input should be 'credit_card', 'paypal' or 'debit_card'")
        elif not isinstance(v, str):
            errors.append(f"{f}: Input should be a valid string")
    return errors, (obj if not errors else None)


def event_time(text: str):
    if not ISO.match(text):
        return None
    s = text.replace("Z", "+00:00")
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def ttl_dedup(events: list[dict], ttl: dt.timedelta) -> list[dict]:
    """events carry booking_id, event_time, partition_id, msg_offset."""
    out, last = [], {}
    for e in sorted(events, key=lambda e: (e["booking_id"], e["event_time"], e["partition_id"], e["msg_offset"])):
        k = e["booking_id"]
        if k not in last or e["event_time"] >= last[k] + ttl:
            last[k] = e["event_time"]
            out.append(e)
    return out


def velocity(events: list[dict], gap: dt.timedelta) -> dict[tuple, int]:
    counts, prev = {}, {}
    for e in sorted(events, key=lambda e: (e["user_id"], e["event_time"], e["booking_id"], e["partition_id"], e["msg_offset"])):
        u = e["user_id"]
        if u in prev and e["event_time"] - prev[u][0] <= gap:
            n = prev[u][1] + 1
        else:
            n = 1
        prev[u] = (e["event_time"], n)
        counts[(e["partition_id"], e["msg_offset"])] = n
    return counts

"""Plain-Python statements of the validation and last-write-wins rules.

These walk the input rows one by one with the standard ``json`` module and
serve as an independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import calendar
import json
import math
import re
import struct
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

INSTANT = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z")
NUMERIC = re.compile(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)")


class Num(str):
    """A JSON number kept as the text it was written with."""


def _no_constants(token):
    raise ValueError(token)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_object(text):
    """The dict of a standard JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(
            text,
            parse_int=Num,
            parse_float=Num,
            parse_constant=_no_constants,
            object_pairs_hook=_no_duplicates,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def as_number(v):
    """Double of a JSON number or numeric string, else None."""
    if isinstance(v, Num):
        return float(v)
    if isinstance(v, str) and NUMERIC.fullmatch(v.strip(" \t\n\r")):
        return float(v.strip(" \t\n\r"))
    return None


def as_text(v):
    """Text of a JSON string, number (as written) or boolean, else None."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (Num, str)):
        return str(v)
    return None


def instant_millis(text):
    """Epoch milliseconds, floored, of a strict ISO instant; else None."""
    if not isinstance(text, str):
        return None
    m = INSTANT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        moment = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        return None
    millis = int((frac or "").ljust(3, "0")[:3])
    return calendar.timegm(moment.timetuple()) * 1000 + millis


def finite(x):
    return x is not None and math.isfinite(x)


def read_rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def active_sets(subscriptions):
    types = {r["value"] for r in subscriptions if r["active"] and r["kind"] == "data_type"}
    symbols = {r["value"] for r in subscriptions if r["active"] and r["kind"] == "symbol_id"}
    return types, symbols


def distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(key(r), r)
    return list(seen.values())


def classify_frame(frame, types, symbols):
    """(outcome, trade) for one frame: outcome is a reason, 'published' or 'out_of_scope'."""
    obj = parse_object(frame)
    if obj is None:
        return "malformed_json", None
    t, sym = obj.get("type"), obj.get("symbol_id")
    if not (type(t) is str and type(sym) is str and t in types and sym in symbols):
        return "out_of_scope", None
    if "price" not in obj:
        return "not_trade_shaped", None
    price, size = as_number(obj.get("price")), as_number(obj.get("size"))
    te = obj.get("time_exchange")
    if price is None or size is None or type(te) is not str:
        return "bad_field", None
    if not (finite(price) and finite(size)):
        return "non_finite", None
    return "published", (sym, price, te, size)


def feed_outcomes(frames, subscriptions):
    """seq -> (outcome, trade, frame) over distinct seqs."""
    types, symbols = active_sets(subscriptions)
    out = {}
    for r in distinct_by(frames, lambda r: r["seq"]):
        outcome, trade = classify_frame(r["frame"], types, symbols)
        out[r["seq"]] = (outcome, trade, r["frame"])
    return out


def normalize_feed(frames):
    rows = []
    for r in distinct_by(frames, lambda r: r["seq"]):
        obj = parse_object(r["frame"])
        if obj is None or "symbol_id" not in obj or "price" not in obj:
            continue
        sym, te = obj.get("symbol_id"), obj.get("time_exchange")
        price, size = as_number(obj.get("price")), as_number(obj.get("size"))
        if type(sym) is str and type(te) is str and price is not None and size is not None:
            rows.append((r["seq"], sym, price, te, size))
    return rows


def classify_record(value_bytes):
    """(reason or None, (asset, price, time_text, size, millis))."""
    text = None if value_bytes is None else value_bytes.decode("utf-8", errors="replace")
    obj = parse_object(text)
    if obj is None:
        return "malformed_json", None, text
    fields = [obj.get(k) for k in ("assetId", "price", "timestamp", "size")]
    if any(k not in obj or obj[k] is None for k in ("assetId", "price", "timestamp", "size")):
        return "bad_field", None, text
    asset, ts = as_text(fields[0]), as_text(fields[2])
    price, size = as_number(fields[1]), as_number(fields[3])
    if asset is None or ts is None or price is None or size is None:
        return "bad_field", None, text
    millis = instant_millis(ts)
    trade = (asset, price, ts, size, millis)
    if millis is None:
        return "bad_timestamp", trade, text
    return None, trade, text


def topic_outcomes(records):
    """(topic, partition, offset) -> (reason, trade, raw, append_ms)."""
    out = {}
    for r in distinct_by(records, lambda r: (r["topic"], r["partition"], r["offset"])):
        reason, trade, raw = classify_record(r["value"])
        ts = r["timestamp"]
        append_ms = calendar.timegm(ts.utctimetuple()) * 1000 + ts.microsecond // 1000
        out[(r["topic"], r["partition"], r["offset"])] = (reason, trade, raw, append_ms, ts)
    return out


def ingest_current(records):
    """Row key -> (price, millis, size) of the winning accepted record."""
    best = {}
    for pos, (reason, trade, _raw, _ms, ts) in topic_outcomes(records).items():
        if reason is not None:
            continue
        asset, price, text, size, millis = trade
        key = asset + "_" + text
        order = (ts, pos[1], pos[2])
        if key not in best or order > best[key][0]:
            best[key] = (order, (price, millis, size))
    return {k: v[1] for k, v in best.items()}


def feed_store_current(frames, subscriptions):
    """Row key -> (price, millis, size) after both stages, greatest seq winning."""
    best = {}
    for seq, (outcome, trade, _frame) in feed_outcomes(frames, subscriptions).items():
        if outcome != "published":
            continue
        sym, price, te, size = trade
        millis = instant_millis(te)
        if millis is None:
            continue
        key = sym + "_" + te
        if key not in best or seq > best[key][0]:
            best[key] = (seq, (price, millis, size))
    return {k: v[1] for k, v in best.items()}


def log_current(trade_log):
    """Row key -> winning put (dict) of a seven-column put log."""
    best = {}
    for r in trade_log:
        k = r["row_key"]
        if k not in best or r["seq"] > best[k]["seq"]:
            best[k] = r
    return best


def mean(xs):
    xs = list(xs)
    return sum(xs) / len(xs) if xs else None


def group(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


LOOSE_INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(?:[Zz]|\+00:00)?", re.ASCII)


def loose_millis(text):
    """Epoch milliseconds of an instant spelled in another way than the strict form, else None."""
    if re.fullmatch("[0-9]{13}", text):
        return int(text)
    m = LOOSE_INSTANT.fullmatch(text)
    return instant_millis(f"{m[1]}T{m[2]}Z") if m else None


def dumped_cells(cells):
    """Row key -> newest bytes per mapped qualifier."""
    newest = {}
    for c in cells:
        row = newest.setdefault(c["row_key"], {})
        if c["family"] == "price-info" and c["qualifier"] in ("price", "timestamp", "size"):
            if c["qualifier"] not in row or c["version"] > row[c["qualifier"]][0]:
                row[c["qualifier"]] = (c["version"], c["value"])
    return {key: {q: value for q, (_, value) in row.items()} for key, row in newest.items()}


def decoded(value, form):
    """A big-endian number of 8 bytes, else None."""
    return struct.unpack(form, value)[0] if value is not None and len(value) == 8 else None

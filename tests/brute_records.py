"""Plain-Python statements of the record rendering rules, used to check the Spark operators."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np

KNOWN = {"Text", "LongWritable", "IntWritable", "FloatWritable", "DoubleWritable", "BooleanWritable",
         "BytesWritable", "NullWritable", "MapWritable"}


def _shortest(x: float, single: bool) -> Decimal:
    """The closest decimal with the fewest digits that reads back as x (two digits at least
    considered when one would do), found by trying every precision."""
    back = (lambda s: float(np.float32(s))) if single else float
    for p in range(1, 18):
        cand = f"{x:.{p - 1}e}"
        if back(cand) == x:
            if p == 1:
                two = f"{x:.1e}"
                if back(two) == x and abs(Decimal(two) - Decimal(x)) < abs(Decimal(cand) - Decimal(x)):
                    return Decimal(two)
            return Decimal(cand)
    return Decimal(repr(x))


def java_text(x: float, single: bool = False) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = _shortest(x, single).normalize()
    sign, digits, exp = d.as_tuple()
    s = "".join(map(str, digits))
    e = len(s) + exp - 1
    if 1e-3 <= abs(x) < 1e7:
        q = format(abs(d), "f")
        if "." not in q:
            q += ".0"
        out = q
    else:
        out = f"{s[0]}.{s[1:] or '0'}E{e}"
    return ("-" if sign else "") + out


def leaf(e: dict) -> str | None:
    c = e["value_class"]
    if c == "LongWritable":
        return str(e["long_value"])
    if c == "IntWritable":
        return str(e["int_value"])
    if c == "FloatWritable":
        return java_text(e["float_value"], True)
    if c == "DoubleWritable":
        return java_text(e["double_value"])
    if c == "BooleanWritable":
        return "true" if e["bool_value"] else "false"
    if c == "Text":
        return e["text_value"]
    if c == "BytesWritable":
        return " ".join(f"{b:02x}" for b in e["bytes_value"])
    if c == "NullWritable":
        return "(null)"
    return None


def text(e: dict, style: str) -> str | None:
    if e["value_class"] == "MapWritable":
        return map_text(e.get("entries") or [], style)
    return leaf(e)


def map_text(entries: list[dict], style: str) -> str:
    pairs = sorted((e["name"], text(e, style) or "") for e in entries)
    if style == "java":
        return "{" + ", ".join(f"{n}={v}" for n, v in pairs) + "}"
    return ",".join(f"{n}:{v}" for n, v in pairs)


def all_entries(entries: list[dict]):
    for e in entries or []:
        yield e
        yield from all_entries(e.get("entries") or [])


def has_unknown(fields: list[dict]) -> bool:
    return any(e["value_class"] not in KNOWN for e in all_entries(fields))


def json_candidates(fields: list[dict]) -> dict[str, list]:
    """Per member name, the values a JSON object may hold for it."""
    out: dict[str, list] = {}
    for e in fields:
        v = e["long_value"] if e["value_class"] == "LongWritable" else text(e, "java")
        out.setdefault(e["name"], []).append(v)
    return out


def dump_line(key: str, fields: list[dict]) -> str:
    pairs = sorted((e["name"], text(e, "dump") or "") for e in fields)
    return key + "\t" + "\t".join(f"{n}={v}" for n, v in pairs)


def field_values(fields: list[dict], name: str) -> set[str]:
    vals = {text(e, "dump") or "" for e in fields if e["name"] == name}
    return vals or {""}


def depth(fields: list[dict]) -> int:
    if not fields:
        return 0

    def d(entries):
        nested = [1 if not (e.get("entries") or []) else d(e["entries"])
                  for e in entries if e["value_class"] == "MapWritable"]
        return 1 + (max(nested) if nested else 0)
    return d(fields)


def leaf_paths(fields: list[dict], prefix: str = "", level: int = 1):
    for e in fields:
        path = prefix + e["name"]
        if e["value_class"] == "MapWritable":
            kids = e.get("entries") or []
            if not kids:
                yield path, level, "MapWritable", ""
            else:
                yield from leaf_paths(kids, path + ".", level + 1)
        else:
            yield path, level, e["value_class"], leaf(e)

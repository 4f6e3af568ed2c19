"""Plain-Python statements of the decoding and time rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ("uuid", "capability", "timestamp", "value")
_WS = " \t\r\n"


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        if k not in out:
            out[k] = v
    return out


_DECODER = json.JSONDecoder(object_pairs_hook=_first_wins)


def _single_to_double(text: str) -> str:
    """Rewrite a single-quoted object as JSON; enough for test messages without embedded quotes."""
    return text.replace("'", '"')


def parse_object(text):
    """The first JSON object at the start of ``text`` (blanks allowed around), or None."""
    if text is None:
        return None
    body = text.lstrip(_WS)
    if not body.startswith("{"):
        return None
    for candidate in (body, _single_to_double(body)):
        try:
            obj, _ = _DECODER.raw_decode(candidate)
            return obj
        except ValueError:
            continue
    return None


def field_text(value):
    """A JSON field as reading text: strings as is, numbers and booleans as text, nested as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode(text):
    obj = parse_object(text)
    if obj is None:
        return (None, None, None, None)
    return tuple(field_text(obj.get(f)) for f in FIELDS)


def utf8(data):
    if data is None:
        return None
    return bytes(data).decode("utf-8", errors="replace")


def same_field(spark_text, expected) -> bool:
    """Spark's field text against the expected field: numbers compare numerically, JSON parsed."""
    if expected is None or spark_text is None:
        return expected is None and spark_text is None
    if isinstance(expected, (int, float)):
        try:
            return float(spark_text) == float(expected)
        except ValueError:
            return False
    if expected.startswith(("{", "[")):
        try:
            return json.loads(spark_text) == json.loads(expected)
        except ValueError:
            return spark_text == expected
    return spark_text == expected


_DATETIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def reading_time(text):
    """ISO-8601 date-time text as a naive UTC datetime, or None."""
    if text is None or not _DATETIME.match(text):
        return None
    body = text.replace(" ", "T", 1)
    if body.endswith("Z"):
        body = body[:-1] + "+00:00"
    elif not re.search(r"[+-]\d{2}:\d{2}$", body):
        body += "+00:00"
    match = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", body)
    head, frac, zone = match.groups()
    frac = (frac or ".0")[1:7].ljust(6, "0")
    try:
        stamp = dt.datetime.fromisoformat(f"{head}.{frac}{zone}")
    except ValueError:
        return None
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)


_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def numeric(text):
    if text is None:
        return None
    body = text.strip(" ")
    return float(body) if _DECIMAL.match(body) else None

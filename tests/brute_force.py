"""Brute-force Python versions of the payload semantics, for checking the Spark jobs on small tables."""

from __future__ import annotations

import json
import re
import unicodedata

import pyarrow.parquet as pq

FIVE = ["first_name", "last_name", "email", "phone_number", "address"]
_SINGLE = re.compile(r"'((?:[^'\\]|\\.)*)'")


def table(warehouse: str, name: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{name}.parquet").to_pylist()


def text_of(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _pairs(text: str):
    """Top-level (key, value) pairs of one JSON object, in order, or None."""
    holder = {}

    def hook(pairs):
        holder["last"] = pairs
        return dict(pairs)

    def attempt(t):
        try:
            obj = json.loads(t, object_pairs_hook=hook)
        except ValueError:
            return None
        return holder["last"] if isinstance(obj, dict) else False

    got = attempt(text)
    if got is None and "'" in text:
        got = attempt(_SINGLE.sub(lambda m: '"' + m.group(1).replace("\\'", "'").replace('"', '\\"') + '"', text))
    return got or None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_field(value: bytes | None, field: str) -> str | None:
    """The field's first value as text (json_field semantics)."""
    text = text_of(value)
    pairs = _pairs(text) if text is not None else None
    if not pairs:
        return None
    for k, v in pairs:
        if k == field:
            return _as_text(v)
    return None


def last_field(value: bytes | None, field: str) -> str | None:
    """The field's last value as text (whole-record decoding semantics)."""
    text = text_of(value)
    pairs = _pairs(text) if text is not None else None
    if not pairs:
        return None
    found = None
    for k, v in pairs:
        if k == field:
            found = _as_text(v)
    return found


def first_kind(value: bytes | None, field: str) -> str | None:
    text = text_of(value)
    pairs = _pairs(text) if text is not None else None
    for k, v in pairs or []:
        if k == field:
            if v is None:
                return "null"
            return "string" if isinstance(v, str) else "other"
    return None


def is_object(value: bytes | None) -> bool:
    text = text_of(value)
    return text is not None and _pairs(text) is not None


def normalized(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()) or None

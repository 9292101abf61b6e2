"""Column expressions: payload text, JSON fields, JSON codecs and lenient numbers."""

from tallystream.functions.numbers import as_number, number_sql
from tallystream.functions.payload import (
    decode_json,
    encode_json,
    is_empty_string_head,
    is_json_document,
    is_json_object,
    json_field,
    json_field_head,
    json_field_kind,
    json_value_kind,
    payload_text,
    strict_text,
)

__all__ = [
    "as_number",
    "decode_json",
    "encode_json",
    "is_empty_string_head",
    "is_json_document",
    "is_json_object",
    "json_field",
    "json_field_head",
    "json_field_kind",
    "json_value_kind",
    "number_sql",
    "payload_text",
    "strict_text",
]

"""Payload bytes to text, JSON field extraction and the JSON record codec.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python in the data path.

Semantics that matter for counting:

- ``json_field`` takes the *first* value of a repeated field and accepts single-quoted
  objects; ``decode_json`` takes the *last* value, as a whole-record JSON parser does.
- A payload that is NULL or not valid UTF-8 yields NULL fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystream.schemas import PERSON, PERSON_FIELDS

JSON_SPACE = " \t\n\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(payload) -> Column:
    """UTF-8 text of payload bytes that never fails: invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def strict_text(payload) -> Column:
    """UTF-8 text of payload bytes, or NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(payload).cast("string"))


def _path(field: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", field):
        return f"$.{field}"
    return "$['" + field.replace("'", "\\'") + "']"


def json_field(text, field: str) -> Column:
    """A top-level JSON field as text: strings unescaped, numbers and objects as compact JSON.

    Case-sensitive; the first value wins when the field repeats; NULL when the field is
    missing or null or the text is not one JSON object. ``text`` is a string column; use
    ``strict_text`` on payload bytes so that invalid UTF-8 gives NULL.
    """
    return F.get_json_object(F.when(is_json_object(text), _col(text)), _path(field))


def is_json_document(text) -> Column:
    """True when the text is one JSON value (single quotes allowed) and nothing after it.

    The text becomes the first of two array elements. The second is a number made from the text itself: it
    is found in second place only if the first is exactly one valid value that doesn't close the array.
    """
    text = _col(text)
    mark = F.xxhash64(text).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.coalesce(second == mark, F.lit(False))


def is_json_object(text) -> Column:
    """True when the text is one JSON object (single quotes allowed) and nothing after it."""
    opens = F.substring(F.ltrim(_col(text), F.lit(JSON_SPACE)), 1, 1) == "{"
    return F.coalesce(opens, F.lit(False)) & is_json_document(text)


def json_field_head(text, field: str, keys=None) -> Column:
    """The first two characters of a top-level field's first value as JSON (``""`` when the field does not occur).

    Meaningful only for text that is a JSON object. ``json_value_kind`` and
    ``is_empty_string_head`` classify it; computing the head once serves both. ``keys`` names a column
    with the object's keys, where there is one, so that they aren't read again.
    """
    keys = F.json_object_keys(_col(text)) if keys is None else _col(keys)
    # Read from inside an array, a string keeps its quotes; a JSON null is a key without a value.
    value = F.get_json_object(F.concat(F.lit("["), _col(text), F.lit("]")), _path(field).replace("$", "$[*]", 1))
    return F.when(value.isNotNull(), F.substring(value, 1, 2)).when(F.array_contains(keys, field), "nu").otherwise("")


def json_value_kind(head) -> Column:
    """The JSON type named by a value's head: string, null, object, array, boolean or number."""
    first = F.substring(_col(head), 1, 1)
    return (
        F.when(first == "", F.lit(None).cast("string"))
        .when(first.isin('"', "'"), F.lit("string"))
        .when(first == "n", F.lit("null"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_empty_string_head(head) -> Column:
    """True when a value's head is an empty string literal (``""`` or ``''``); NULL when absent."""
    h = _col(head)
    return F.when(h == "", F.lit(None).cast("boolean")).otherwise(h.isin('""', "''"))


def json_field_kind(text, field: str) -> Column:
    """The JSON type of a field's first value: string, null, object, array, boolean or number.

    NULL when the field does not occur. Meaningful only for text that is a JSON object.
    """
    return json_value_kind(json_field_head(text, field))


def decode_json(
    df: DataFrame,
    schema: StructType = PERSON,
    *,
    payload: str = "value",
    strict: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse whole payloads into the columns of ``schema``.

    Lenient mode (the default) gives NULL in every field for a payload that is NULL, not
    UTF-8 or not one JSON object. Strict mode fails the job on the first such payload.
    Fields are matched by exact name and a repeated field gives its last value; numbers and
    objects in string fields come back as their JSON text. ``keep`` lists input columns to
    carry next to the decoded fields.
    """
    text = strict_text(payload)
    parsed = F.from_json(F.when(is_json_object(text), text), schema, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    if strict:
        where = F.concat_ws(
            " ",
            F.lit("undecodable payload"),
            *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ("partition", "offset") if c in df.columns],
        )
        parsed = F.when(is_json_object(text), parsed).otherwise(F.raise_error(where).cast(schema))
    keep = list(keep or [])
    return df.select(*[F.col(c) for c in keep], parsed.alias("_record")).select(
        *[F.col(c) for c in keep], *[F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    )


def encode_json(df: DataFrame, fields: list[str] = PERSON_FIELDS, *, out: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Serialise records to JSON text, one object per row with NULL fields kept as null."""
    record = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(*[F.col(c) for c in (keep or [])], record.alias(out))

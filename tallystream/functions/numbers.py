"""Lenient text-to-number conversion that never fails, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number texts after trimming white space: a signed decimal with an optional
# exponent, or the special values NaN and (signed) Inf / Infinity in any case.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_PATTERN = r"(?i)^([+-]?(inf|infinity)|nan)$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def trimmed(c) -> Column:
    """The text without leading and trailing white space, no-break and other Unicode spaces included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def as_number(c) -> Column:
    """Text as a double; NULL when it is NULL or not a number (``n/a``, ``..``, ``1,234``)."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN), t.try_cast("double"))


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(column: str) -> str:
    """``as_number`` written as Spark SQL text, for use inside SQL statements."""
    t = f"regexp_replace({column}, {_sql_literal(EDGE_SPACE_PATTERN)}, '')"
    return (
        f"CASE WHEN {t} RLIKE {_sql_literal(DECIMAL_PATTERN)} OR {t} RLIKE {_sql_literal(SPECIAL_PATTERN)} "
        f"THEN try_cast({t} AS DOUBLE) END"
    )

"""Column expressions for parsing delimited text strictly.

Every loader shares these so that a line is accepted or rejected by exactly
the same rule everywhere, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line break.
# Leading and trailing characters at or below U+0020: spaces, tabs, line breaks
# and other control characters, as a JVM String.trim() removes them.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An integer field: optional minus sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
# NaN, Infinity, exponents, empty strings and words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Any white space or control character inside a field.
_SPACE = r"[\x00-\x20]"


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def split_fields(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty trailing fields."""
    return F.split(col, _regex_literal(delimiter), -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index`` field of a split, or null when there are fewer."""
    return F.get(parts, index)


def strict_integer(col: Column) -> Column:
    """The field as bigint when it is a strict integer that fits, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def strict_decimal(col: Column) -> Column:
    """The field as a finite double when it is a plain decimal number, else null."""
    value = col.try_cast("double")
    return F.when(col.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def has_space(col: Column) -> Column:
    """True when the string holds white space or a control character."""
    return col.rlike(_SPACE)


def any_field_has_space(parts: Column) -> Column:
    """True when any element of a split holds white space."""
    return F.exists(parts, lambda part: part.rlike(_SPACE))


def between_markers(col: Column, marker: str) -> Column:
    """Text after the first ``marker`` and before a second one, if any."""
    return F.split_part(col, F.lit(marker), F.lit(2))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in text)

"""Parse raw string columns into typed values.

Leading and trailing spaces are ignored and invalid values become null, regardless of ANSI mode. Casts are guarded
by a regex, because Spark's own casts also accept strings such as ``NaN``, ``12d`` or ``2154-3``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, substring_index, trim, upper, when

from aftercare.functions.sql import quoted

_SHORT_DECIMAL = r"^ *+[+-]?\d{1,30}+(?:\.\d*+)? *+\z"
_NUMBER = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_WHOLE = r"^ *+[+-]?\d++(?:\.\d*+)? *+\z"
_FRACTION = r"^ *+[+-]?\.\d++ *+\z"
_TIME = r"^ *+(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *+\z"

# The timestamp regex dominates the cost of scanning measurements. For the usual 19-character format these
# position checks are enough, since the cast allows at most two digits in each field between them.
_SECONDS = ", ".join(f"':{second:02d}'" for second in range(60))
_FULL_TIME = f"{{0}} >= '1' AND instr({{0}}, '-') = 5 AND instr({{0}}, ':') = 14 AND substr({{0}}, 17) IN ({_SECONDS})"


def as_number(name: str, number_type: str = "double") -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    text = col(name)
    value = text.try_cast(number_type)
    # A short decimal can't overflow, so nearly every row is cast only once.
    return when(
        text.rlike(_SHORT_DECIMAL) | (text.rlike(_NUMBER) & (F.abs(value) < math.inf)),
        value,
    )


def as_whole(name: str, integer_type: str = "int") -> Column:
    """Parse an integer that fits ``integer_type``. Decimals are truncated toward zero, so ``12.7`` becomes 12."""
    text = col(name)
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(_WHOLE), integer_part.try_cast(integer_type)).when(
        text.rlike(_FRACTION), 0
    )


def as_id(name: str) -> Column:
    """Parse a 64-bit ID. IDs are machine-generated and on every row, so only values like ``12.0`` are regex-checked."""
    text = col(name)
    return when(text.contains("."), as_whole(name, "bigint")).otherwise(
        text.try_cast("bigint")
    )


def as_time(name: str) -> Column:
    """Parse a timestamp from a valid ``yyyy-MM-dd`` date, optionally followed by a space or T and ``HH:mm:ss``."""
    text = col(name)
    return when(
        expr(_FULL_TIME.format(quoted(name))) | text.rlike(_TIME),
        text.try_cast("timestamp"),
    )


def as_label(name: str) -> Column:
    """Trim and uppercase a category or code, returning null if it is empty."""
    trimmed = trim(name)
    return when(trimmed != "", upper(trimmed))


def normalize_keyword(name: str) -> Column:
    """Trim and lowercase a string for comparison with a keyword."""
    return lower(trim(name))

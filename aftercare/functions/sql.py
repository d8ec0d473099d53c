"""Helpers for building SQL expression strings.

Expressions that are repeated over dozens of columns are written as SQL: one JVM call builds
what would take thousands of calls through the Column API.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    number = float(value)
    return f"{number!r}D" if math.isfinite(number) else f"double('{number}')"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum ``terms`` as a balanced expression tree, which stays shallow even for hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else double_literal(0)
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"

"""Tokenisation of clinical notes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# The second alternative captures and preserves the text after an unclosed delimiter. Without it, the rest of
# the note would be rescanned for every subsequent opening delimiter.
_PLACEHOLDER = r"(?s)\[\*\*(?:.*?\*\*\]|(.*))"

# Letters and numbers. Listing a-z first avoids a Unicode category lookup for most characters.
_TOKEN = r"[a-z\p{L}\p{N}]+"


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` would depend on the executor locale (e.g. Turkish)."""
    return lower(collate(text, "UNICODE")).cast("string")


def tokenize_note(text_col: str, stop_words: Sequence[str]) -> Column:
    """Extract lowercase alphanumeric tokens, excluding ``[**...**]`` placeholders and stop words."""
    cleaned_text = regexp_replace(text_col, _PLACEHOLDER, " $1")
    tokens = regexp_extract_all(lower_case(cleaned_text), lit(_TOKEN), 0)
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))

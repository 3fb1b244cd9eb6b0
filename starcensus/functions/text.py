"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def normalize_search_text(text: Column | str) -> Column:
    """Normalize text for matching: trim Unicode whitespace, lowercase, and replace null with ''."""
    trim_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    return F.lower(F.regexp_replace(or_empty(text), trim_pattern, ""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words. CamelCase is split; ``+`` and ``#`` are word characters."""
    spaced = F.regexp_replace(text, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}+#]+"), "")

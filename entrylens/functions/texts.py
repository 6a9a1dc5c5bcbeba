"""Predicates that match a string column against a list of values. They compare exactly and never return null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of the literal substrings."""
    has_match = F.lit(False)
    for substring in substrings:
        has_match |= text.contains(substring)
    return text.isNotNull() & has_match


def is_one_of(text: Column, values: Sequence[str]) -> Column:
    """Return whether the text equals any of the values."""
    return text.isNotNull() & text.isin(*values)

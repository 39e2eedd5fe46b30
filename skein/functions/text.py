"""Text patterns and small parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_DIGIT = "[0-9]"

# The spelled digit words and their values.
DIGIT_WORDS = {
    "one": 1,
    "two": 2,
    "three": 3,
    "four": 4,
    "five": 5,
    "six": 6,
    "seven": 7,
    "eight": 8,
    "nine": 9,
}

DIGIT_OR_WORD = "[0-9]|" + "|".join(DIGIT_WORDS)


def null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def first_match(text: Column, pattern: str) -> Column:
    """Leftmost-starting match of ``pattern`` in ``text``; null when there is none."""
    return null_if_empty(F.regexp_extract(text, f"({pattern})", 1))


def last_match(text: Column, pattern: str) -> Column:
    """Rightmost-starting match: a greedy prefix backs off to the last position that matches."""
    return null_if_empty(F.regexp_extract(text, f"(?s)^.*({pattern})", 1))


def digit_code(term: Column) -> Column:
    """Value of a digit or digit word (any case); null for anything else."""
    low = F.lower(term)
    words = F.create_map(*[x for kv in DIGIT_WORDS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.when(low.rlike("^[0-9]$"), low.cast("int")).otherwise(F.element_at(words, low))


def whole_number(digits: Column) -> Column:
    """Value of a run of digits as bigint, leading zeros allowed; null when it is no number or too large."""
    return digits.try_cast("bigint")

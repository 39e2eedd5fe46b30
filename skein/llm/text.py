"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without(text: Column, characters: str) -> Column:
    """``text`` with every occurrence of the given characters deleted.

    A chain of plain replacements: each one scans for a single byte, which is several times
    faster than a regular expression or ``translate`` on long texts.
    """
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text

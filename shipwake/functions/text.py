"""Text clean-up for names and destinations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(name: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs stay, null stays null."""
    return F.regexp_replace(name, r"^ +| +$", "")


def normalize_destination(dest: Column) -> Column:
    """Drop trailing '@' padding, trim white space, collapse space runs, upper-case; '' becomes null."""
    cleaned = F.regexp_replace(dest, r"@+$", "")
    cleaned = F.regexp_replace(cleaned, r"(?U)^\s+|\s+$", "")
    cleaned = F.upper(F.regexp_replace(cleaned, r" {2,}", " "))
    return F.when(cleaned != "", cleaned)


def name_length(name: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(name)

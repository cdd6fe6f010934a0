"""Column expressions for tab-separated vertex and edge lines.

Ids stay text and compare in code-point order, so ``'10'`` sorts before
``'9'``.  Quotes are literal and one trailing carriage return is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_cr(line: Column) -> Column:
    """``line`` without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def has_tab(line: Column) -> Column:
    return F.instr(line, "\t") > 0


def first_field(line: Column) -> Column:
    """Text before the first tab (the whole line when it has none)."""
    return F.substring_index(line, "\t", 1)


def second_field(line: Column) -> Column:
    """Text between the first tab and any second tab; null without a tab."""
    return F.when(has_tab(line), F.split_part(line, F.lit("\t"), F.lit(2)))


def field_count(line: Column) -> Column:
    """Number of tab-separated fields of ``line``."""
    return F.size(F.split(line, "\t", -1))

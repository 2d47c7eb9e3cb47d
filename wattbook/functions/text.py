"""Typing of raw form text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A form number: decimal digits with an optional leading sign, nothing else.
NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def form_number(text: Column, type_name: str = "int") -> Column:
    """The number in form text, 0 for anything that is not a number.

    The form keeps its zero default when the text does not parse, so a typo such
    as ``1o4`` reads as 0, as does a value too large for the type.
    """
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(type_name))
    return F.coalesce(parsed, F.lit(0).cast(type_name))


def form_numbers(text: Column) -> Column:
    """Space-separated numbers as a list, in order; other pieces are dropped."""
    pieces = F.split(F.coalesce(text, F.lit("")), " ")
    kept = F.filter(pieces, lambda p: p.rlike(NUMBER_PATTERN))
    return F.filter(F.transform(kept, lambda p: p.try_cast("bigint")), lambda v: v.isNotNull())


def blank(text: Column) -> Column:
    """True when text is empty after trimming the space character."""
    return F.trim(text) == F.lit("")

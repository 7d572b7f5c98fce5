"""Recognising and converting numbers in raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  NA, NaN, Infinity and other text are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.btrim(col, F.lit(" \t"))


def field_value(col: Column) -> Column:
    """The double a raw field holds, or null when it is not a finite decimal."""
    text = strip_blanks(col)
    value = text.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)


def nan_to_null(col: Column, data_type: str = "double") -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    return F.nanvl(col, F.lit(None).cast(data_type))

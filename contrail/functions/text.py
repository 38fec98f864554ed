"""Text cleaning shared by the snapshot history readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the earlier version wrote for a missing value (exact, case-sensitive).
MISSING_TOKENS = ("", "nan", "NaN", "None", "N/A", "NA", "NULL", "null")

# Continents folded into one before the regional comparison.
AMERICAS = ("North America", "South America")


def null_if_token(c: Column) -> Column:
    """NULL for a missing-value token, the text unchanged otherwise."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def merge_americas(c: Column) -> Column:
    """'North America' and 'South America' become 'America'."""
    return F.when(c.isin(*AMERICAS), F.lit("America")).otherwise(c)


def manufacturer_of(model: Column) -> Column:
    """The model text before its first space (all of it when there is none)."""
    return F.substring_index(model, " ", 1)


def integer_text(c: Column) -> Column:
    """An integer written as plain digits, else NULL ('1.0' is not one)."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def number_or_zero(c: Column) -> Column:
    """The number in a text field; 0 when empty, a token or anything but a decimal number."""
    is_number = c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.coalesce(F.when(is_number, c.try_cast("double")), F.lit(0.0))

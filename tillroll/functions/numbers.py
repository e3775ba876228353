"""Numeric parsing of string cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import trim

# Spark's cast also accepts NaN, Infinity, hexadecimal and suffixes like 1d, none of which are valid in sales data.
NUMBER_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
# A plain decimal shorter than this can't overflow a double.
_MAX_PLAIN_LENGTH = 300


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def _extract_numeric_text(cell: Column) -> Column:
    trimmed = trim(cell)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def to_number(cell: Column) -> Column:
    """Parse a cell in decimal or scientific notation as a finite double. Return null for anything else."""
    # Only a plain decimal still parses once an exponent is appended. This lets nearly all cells skip the regex,
    # which costs several times as much as the cast.
    is_short = cell.between("+", ":") & (F.octet_length(cell) < _MAX_PLAIN_LENGTH)
    fast_path = F.when(is_short, F.concat(cell, F.lit("e0")).try_cast("double"))
    return (
        F.coalesce(
            fast_path, finite_or_null(_extract_numeric_text(cell).cast("double"))
        )
        + 0.0
    )


def is_number(cell: Column) -> Column:
    """Check whether ``to_number`` returns a non-null value. Faster than calling it when many cells are non-numeric."""
    return (
        cell.rlike(r"^-?+\d{1,30}+(?:\.\d++)?+\z")
        | finite_or_null(_extract_numeric_text(cell).cast("double")).isNotNull()
    )


def to_whole_number(cell: Column) -> Column:
    """Parse a cell as a bigint if it is an in-range integer (``317.0`` becomes 317), otherwise return null."""
    text = _extract_numeric_text(cell)
    magnitude = F.abs(text.cast("double"))
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        F.when(
            cell.rlike(r"^\d{1,18}+(?:\.0*+)?+\z"),
            F.substring_index(cell, ".", 1).cast("bigint"),
        )
        .when(text.rlike(r"^[-+.0]++(?:[eE]|\z)"), 0)
        .when(
            magnitude.between(1, 1e19) & (decimal_value == F.floor(decimal_value)),
            decimal_value.try_cast("bigint"),
        )
    )

"""Date parsing and formatting. Results are independent of the session time zone and the system clock."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import trim

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d?-\d\d?"
_ISO_TIME = rf"{_ISO_DAY}(?:[ T]\d\d?:\d\d(?::\d\d)?)?"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Other date formats used by stores, as (regex, datetime pattern). The first matching regex wins, so a slash-separated
# date is parsed month first unless its leading number can't be a month.
DATE_FORMATS = (
    (rf"(?:0?\d|1[012])/\d\d?/{_YEAR}", "M/d/yyyy"),
    (rf"\d\d/\d\d?/{_YEAR}", "d/M/yyyy"),
    (rf"{_YEAR}/\d\d?/\d\d?", "yyyy/M/d"),
    (rf"{_YEAR}\d{{4}}", "yyyyMMdd"),
    (rf"(?i:{_MONTHS}) \d\d?, {_YEAR}", "MMMM d, yyyy"),
    (rf"\d\d? (?i:{_SHORT_MONTHS}) {_YEAR}", "d MMM yyyy"),
)
# Tokens supported in custom patterns, mapped to (datetime field, regex).
_FORMAT_TOKENS = {
    "yyyy": ("year", _YEAR),
    "yy": ("year", r"\d\d"),
    "MMMM": ("month", f"(?i:{_MONTHS})"),
    "MMM": ("month", f"(?i:{_SHORT_MONTHS})"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
}


def is_valid_partition_date(column: str) -> Column:
    """Check that a partition value is a valid ``yyyy-M-d`` date with no surrounding text.

    Spark's cast also accepts partial dates, long years and trailing text. For the usual zero-padded value, checking
    two characters rules those out at a third of the cost of the regex.
    """
    is_padded = f"""octet_length({column}) = 10 AND {column} >= '1' AND substring({column}, 8, 1) = '-'
                    AND ascii(substring({column}, 10, 1)) IN (48, 49, 50, 51, 52, 53, 54, 55, 56, 57)"""
    is_valid_date = f"(try_cast({column} AS date) <= DATE '9999-12-31') <=> true"
    return F.expr(
        rf"{is_valid_date} AND ({is_padded} OR {column} RLIKE r'^{_ISO_DAY}\z')"
    )


def parse_time(cell: Column | str, further_patterns: Sequence[str] = ()) -> Column:
    """Parse an uploaded date cell as ``timestamp_ntz``, or return null. ``further_patterns`` are tried last, in order.

    Selecting the pattern by regex costs one parse per cell, whereas trying each in turn costs an exception per miss.
    """
    text = trim(cell)
    parsed = F.when(text.rlike(rf"^{_ISO_TIME}\z"), text.try_cast("timestamp_ntz"))
    for regex, pattern in DATE_FORMATS:
        parsed = parsed.when(
            text.rlike(rf"^{regex}\z"),
            F.try_to_date(text, pattern).cast("timestamp_ntz"),
        )
    return F.coalesce(
        parsed, *(_parse_with_format(text, pattern) for pattern in further_patterns)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a pattern of ``_FORMAT_TOKENS``. ``yy`` starts at 2000; literal letters must be quoted.

    Spark's built-in patterns are unsuitable: they raise on near matches and skip DST gaps in the session time zone.

    Raises:
        ValueError: if the pattern has an unsupported token, or lacks the year, month or day.
    """
    regex, tokens = "", []
    for quoted, token, _, literal in re.findall(
        r"'([^']*)'|(([A-Za-z])\3*)|(.)", pattern
    ):
        if token and token not in _FORMAT_TOKENS:
            raise ValueError(
                f"The date pattern {pattern!r} has {token!r}, which isn't one of {', '.join(_FORMAT_TOKENS)}."
            )
        regex += (
            f"({_FORMAT_TOKENS[token][1]})" if token else re.escape(quoted + literal)
        )
        tokens += [token] if token else []

    fields = dict.fromkeys(("hour", "minute", "second"), F.lit(0))
    for group, token in enumerate(tokens, 1):
        field_value = F.regexp_extract(text, rf"^{regex}\z", group)
        if token.startswith("MMM"):
            field_value = F.array_position(
                F.lit(_SHORT_MONTHS.lower().split("|")),
                F.lower(F.substring(field_value, 1, 3)),
            )
        fields[_FORMAT_TOKENS[token][0]] = field_value.try_cast("int") + (
            2000 if token == "yy" else 0
        )
    if len(fields) < 6:
        raise ValueError(
            f"The date pattern {pattern!r} needs a year, a month and a day."
        )
    return F.try_make_timestamp_ntz(
        *(fields[name] for name in ("year", "month", "day", "hour", "minute", "second"))
    )


def parse_utc_stamp(text: Column) -> Column:
    """Read a time written like ``2024-03-05T07:08:09.5Z``, with up to six fraction digits; anything else is null."""
    regex = rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?Z\z"
    return F.when(
        text.rlike(regex), F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")
    )


def utc_stamp(time: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` like ``2024-03-05T07:08:09.000000Z``."""
    text = F.translate(time.cast("string"), " ", "T")
    return F.concat(
        F.substring(text, 1, 19),
        F.lit("."),
        F.rpad(F.substring(text, 21, 6), 6, "0"),
        F.lit("Z"),
    )


def format_file_timestamp(time: Column) -> Column:
    """Format a ``timestamp_ntz`` like ``2024-03-05_07-08-09``, for use in a file name."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " :", "_-")


def format_month(day: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring(F.to_date(day).cast("string"), 1, 7)


def extract_month_from_name(text: Column | str) -> Column:
    """Extract a name's first ``yyyy-MM``, or ``other``. New names cluster in a few months, so it partitions well."""
    return F.coalesce(
        F.regexp_substr(text, F.lit(r"\d{4}-(?:0[1-9]|1[012])")), F.lit("other")
    )


def day_literal(day: date | None) -> Column:
    """Build a date literal. It is passed to the JVM as a string to preserve very early years."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column is in ``days``, using a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive UTC datetime."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")

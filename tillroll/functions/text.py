"""String trimming, case conversion and header normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "unknown"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def title_case(text: Column) -> Column:
    """Lowercase the text, then capitalize each letter that doesn't follow a letter: ``O'Drennagh-On-Tarn``."""
    is_title_case = text.rlike(r"^(?:[A-Z][a-z]*+(?:[ -@]++|\z))*+\z")
    # initcap only treats spaces as word boundaries, so temporarily insert one before each run of letters.
    spaced = F.regexp_replace(F.lower(text), r"\p{L}+", " $0")
    return F.when(is_title_case, text).otherwise(
        F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    )


def _trim_or_unknown(cell: Column | str) -> Column:
    # Trimming scans the whole string, so skip it for cells that start and end with visible ASCII.
    cell = (F.col(cell) if isinstance(cell, str) else cell).cast("string")
    is_trimmed = cell.between("!", "~") & F.substring(
        cell.cast("binary"), -1, 1
    ).between(F.lit(b"!"), F.lit(b"~"))
    return F.coalesce(
        F.nullif(F.when(is_trimmed, cell).otherwise(trim(cell)), F.lit("nan")),
        F.lit(UNKNOWN),
    )


def clean_text(cell: Column | str) -> Column:
    """Trim and lowercase a cell. Null, and the ``nan`` that exporters write for it, become ``unknown``."""
    return F.lower(_trim_or_unknown(cell))


def clean_city(cell: Column | str) -> Column:
    """Clean a cell like ``clean_text``, but convert it to title case."""
    return title_case(_trim_or_unknown(cell))


def column_name(header: Column) -> Column:
    """Normalize a header cell: trim, lowercase, replace spaces with ``_``, and rename ``dt`` to ``date``."""
    return F.regexp_replace(
        F.translate(F.lower(trim(header)), " ", "_"), r"^dt\z", "date"
    )

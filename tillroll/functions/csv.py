"""Column expressions for parsing and formatting CSV records and fields.

A field that starts with a quote extends to its closing quote, may contain commas and line breaks, and escapes quotes
by doubling them. Other quotes, and carriage returns outside CRLF, are treated as literals. All regex quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheets and exporters use to represent missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'


def strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(text, "^\ufeff", "")


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings and blank lines. An unclosed quote consumes the remaining text."""
    records = F.regexp_extract_all(
        text, F.lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"), 1
    )
    return F.filter(records, lambda record: record.rlike(r"[^ \t]"))


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. The text must start at a record boundary."""
    return text.rlike(rf'^(?:{_FIELD_PATTERN}(?:,|\r?\n))*+"{_QUOTED_PATTERN}\z')


def first_record_length(text: Column) -> Column:
    """Return the character count up to and including the first unquoted line ending, or 0 if there is none."""
    return F.length(
        F.regexp_extract(text, rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n", 0)
    )


def or_missing(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def _unquote(field: Column) -> Column:
    pattern = rf'^"({_QUOTED_PATTERN})"?+'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, pattern, ""))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def format_csv_record(fields: Column) -> Column:
    """Format fields as a CSV line, quoting only those that contain a comma, quote or line break."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)

    return F.concat(
        F.array_join(F.transform(fields, quote_if_needed), ","), F.lit("\n")
    )

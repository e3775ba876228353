"""Naive reference implementations of the cleaning rules, using exact fractions and character-level parsing."""

from __future__ import annotations

import math
import re
from datetime import datetime
from fractions import Fraction

from tillroll.functions.csv import MISSING_TOKENS
from tillroll.functions.text import WHITE_SPACE

_MONTHS = "january february march april may june july august september october november december".split()
_DATE_PATTERNS = (
    r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)([ T](?P<H>\d\d?):(?P<M>\d\d)(:(?P<S>\d\d))?)?",
    r"(?P<y>\d{4})/(?P<m>\d\d?)/(?P<d>\d\d?)",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
    r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<y>\d{4})",
    r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)",
    rf"(?P<m>(?i:{'|'.join(_MONTHS)})) (?P<d>\d\d?), (?P<y>\d{{4}})",
    rf"(?P<d>\d\d?) (?P<m>(?i:{'|'.join(name[:3] for name in _MONTHS)})) (?P<y>\d{{4}})",
)


def parse_timestamp(cell: str | None) -> datetime | None:
    for pattern in _DATE_PATTERNS:
        if match := re.fullmatch(pattern, (cell or "").strip(WHITE_SPACE), re.ASCII):
            parts = match.groupdict()
            if not parts["m"].isdigit():
                parts["m"] = [name[:3] for name in _MONTHS].index(
                    parts["m"][:3].lower()
                ) + 1
            try:
                return datetime(*(int(parts.get(part) or 0) for part in "ymdHMS"))
            except ValueError:
                continue
    return None


def number(cell: str | None) -> Fraction | None:
    trimmed = (cell or "").strip(WHITE_SPACE)
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed, re.ASCII
    ) and math.isfinite(float(trimmed)):
        return Fraction(trimmed)
    return None


def text(cell: str | None, is_city: bool = False) -> str:
    trimmed = "nan" if cell is None else cell.strip(WHITE_SPACE)
    normalized = "unknown" if trimmed == "nan" else trimmed.lower()
    if not is_city:
        return normalized
    return "".join(
        char if prev.isalpha() else char.title()
        for prev, char in zip(" " + normalized, normalized)
    )


def quantile(values: list[Fraction], probability: Fraction) -> Fraction:
    sorted_values = sorted(values)
    position = probability * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (position % 1) * (upper - lower)


def iqr_bounds(values: list[Fraction]) -> tuple[Fraction, Fraction, Fraction, Fraction]:
    q1 = quantile(values, Fraction(1, 4))
    q3 = quantile(values, Fraction(3, 4))
    return q1, q3, q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2


def replace_outliers(values: list[Fraction]) -> list[Fraction]:
    _, _, lower, upper = iqr_bounds(values)
    median = quantile(
        [value for value in values if lower <= value <= upper], Fraction(1, 2)
    )
    return [value if lower <= value <= upper else median for value in values]


def clean_numeric_values(cells: list[str | None]) -> list[float | None]:
    values = list(map(number, cells))
    non_null = [value for value in values if value is not None]
    if not non_null:
        return values
    cleaned = replace_outliers(non_null)
    replacements = dict(zip(non_null, cleaned)) | {None: sum(cleaned) / len(cleaned)}
    return [float(round(replacements[value], 2)) for value in values]


def clean(
    records: list[dict], date_col: str, numeric_cols: list[str], text_cols: list[str]
) -> list[dict]:
    """Clean and deduplicate one upload's records, which must be in order and have a ``row_no``."""
    cleaned_numeric = {
        name: clean_numeric_values([record[name] for record in records])
        for name in numeric_cols
    }
    unique_rows, sold_at = {}, None
    for index, record in enumerate(records):
        sold_at = parse_timestamp(record[date_col]) or sold_at
        row = {"sold_at": sold_at} | {
            name: cleaned_numeric[name][index] for name in numeric_cols
        }
        row |= {name: text(record[name], name == "city") for name in text_cols}
        if sold_at:
            unique_rows.setdefault(
                tuple(row.values()), row | {"row_no": record["row_no"]}
            )
    return list(unique_rows.values())


def split_csv(body: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    remaining = body.removeprefix("\ufeff")
    records = []
    fields = [""]
    raw = ""
    state = "start"
    while remaining:
        token = (
            remaining[:2]
            if remaining[:2] == ('""' if state == "quoted" else "\r\n")
            else remaining[0]
        )
        remaining = remaining[len(token) :]
        if state == "quoted":
            state, fields[-1] = (
                ("plain", fields[-1])
                if token == '"'
                else (state, fields[-1] + token[0])
            )
        elif token.endswith("\n"):
            records += [fields] if raw.strip(" \t") else []
            fields, raw, token, state = [""], "", "", "start"
        elif token == ",":
            fields, state = [*fields, ""], "start"
        elif token == '"' and state == "start":
            state = "quoted"
        else:
            state, fields[-1] = "plain", fields[-1] + token
        raw += token
    return (
        None if state == "quoted" else records + ([fields] if raw.strip(" \t") else [])
    )


def read_csv(body: str | None) -> tuple[str, list[str], list[dict]]:
    """Parse CSV text and return its status, column names and records."""
    rows = split_csv(body or "")
    if rows == []:
        return "empty", [], []
    if rows is None or max(map(len, rows)) > len(rows[0]):
        return "unreadable", [], []
    columns = [name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in rows[0]]
    columns = ["date" if name == "dt" else name for name in columns]
    if len(set(columns)) < len(columns):
        return "duplicate_column", [], []
    if "date" not in columns:
        return "no_date", [], []
    records = [
        {name: cell for name, cell in zip(columns, cells) if cell not in MISSING_TOKENS}
        for cells in rows[1:]
    ]
    return (
        "ok",
        columns,
        [
            dict.fromkeys(columns) | cells | {"row_no": row_no}
            for row_no, cells in enumerate(records, 1)
        ],
    )

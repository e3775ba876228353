"""Object storage keys: bucket prefixes and report file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import format_file_timestamp
from tillroll.functions.text import remove_substrings, title_case

BRAND = "Retail"

# The top-level prefixes of every bucket, in pipeline order.
RAW_FOLDER = "raw/"
CLEANED_FOLDER = "retail-cleaned-data/"
EXPORT_FOLDER = "actual-sales/"
INSIGHT_FOLDER = "llm-insights/"
DOCUMENT_FOLDER = "pdf-reports/"


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part) for part in parts))


def url_decode(key: Column) -> Column:
    """URL-decode a key from a storage event notification. A ``%`` that doesn't start a valid escape is preserved."""
    escaped = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode calls for one replacement character per byte of an encoded surrogate; Java emits one for all three.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def extract_upload_name(upload_key: Column) -> Column:
    """Extract the normalized file name from an upload's key, as used in its cleaned file names."""
    return F.lower(remove_substrings(F.substring_index(upload_key, "/", -1), "raw_"))


def cleaned_key(upload_key: Column, uploaded_at: Column, day: Column) -> Column:
    """Build the lineage key that identifies one upload's rows for one day."""
    date_str = day.cast("string")
    upload_name = extract_upload_name(upload_key)
    return _concat_parts(
        f"{CLEANED_FOLDER}dt=",
        date_str,
        "/cleaned_",
        format_file_timestamp(uploaded_at),
        "_",
        date_str,
        "_",
        upload_name,
    )


def extract_source_upload_name(key: Column) -> Column:
    """Extract the upload name (see ``extract_upload_name``) from a lineage key. Return null for other keys."""
    lineage_pattern = rf"(?s)^{CLEANED_FOLDER}dt=[^/]+/cleaned_(?:[0-9-]+_){{3}}(.+)"
    return F.nullif(F.regexp_extract(key, lineage_pattern, 1), F.lit(""))


def extract_partition_value(key: Column) -> Column:
    """Extract the ``dt`` partition value of a cleaned data file. Return null for folder markers and all other keys."""
    return F.nullif(
        F.regexp_extract(key, f"(?s)^{CLEANED_FOLDER}dt=([^/]+)/.", 1), F.lit("")
    )


def parse_insight_key(key: Column) -> dict[str, Column]:
    """Parse ``report_type`` and ``report_date`` from an insight key. Both are null if it has under three segments."""
    segments = F.split(key, "/", 4)
    return {
        "report_type": F.when(F.size(segments) >= 3, F.get(segments, 1)),
        "report_date": remove_substrings(F.get(segments, 2), "report_", ".json"),
    }


def export_key(report_type: Column, report_date: Column) -> Column:
    return _concat_parts(EXPORT_FOLDER, report_type, "/actual_", report_date, ".csv")


def insight_key(report_type: Column, report_date: Column) -> Column:
    return _concat_parts(INSIGHT_FOLDER, report_type, "/report_", report_date, ".json")


def document_key(
    report_type: Column, report_date: Column, brand: str = BRAND
) -> Column:
    return _concat_parts(
        DOCUMENT_FOLDER,
        report_type,
        f"/{brand}_",
        title_case(report_type),
        "_",
        report_date,
        ".pdf",
    )


def document_title(
    report_type: Column, report_date: Column, brand: str = BRAND
) -> Column:
    return _concat_parts(
        f"{brand} ", title_case(report_type), " Report · ", report_date
    )

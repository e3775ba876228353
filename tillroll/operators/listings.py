"""Derive date partitions, report documents, digests and missing files from bucket listings.

A listing has one row per object: ``bucket_name``, ``object_key``, ``size_bytes`` and ``last_modified``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import keys
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.functions.text import remove_substrings
from tillroll.operators.frames import as_lookup, concat_ordered
from tillroll.operators.groups import GroupPartitioning, apply_per_group
from tillroll.operators.periods import MONTHLY, REPORT_KEYS, WEEKLY
from tillroll.operators.ranking import with_row_number

PARTITION = ("bucket_name", "dt")
# A digest lists the weekly folder before the monthly one, each sorted by object key.
DIGEST_ORDER = ("is_monthly", "object_key")
LOOKBACK_DAYS = {WEEKLY: 7, MONTHLY: 30}
# Mailings are scheduled every seven days from this timestamp, a Friday at 10:00 UTC.
MAILING_ANCHOR = datetime(1970, 1, 2, 10)

# Digest message templates.
SUBJECT = "{brand} Report Digest"
GREETING = "Hi,\n\nHere are the latest {brand} reports:\n\n"
ENTRY_TEMPLATE = "📄 %s Report – %s:\n%s\n\n"
SIGNATURE = "Best,\n{brand} Bot"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def filter_data_files(objects: DataFrame) -> DataFrame:
    """Filter the listing to cleaned data files, adding their ``dt`` partition value as a string."""
    key = F.col("object_key")
    cleaned_files = objects.filter(key.startswith(f"{keys.CLEANED_FOLDER}dt="))
    return cleaned_files.withColumn("dt", keys.extract_partition_value(key)).filter(
        "dt IS NOT NULL"
    )


def detect_partition_changes(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every partition in the listing or the catalog, with its file statistics and refresh ``action``.

    The action is ``added``, ``refreshed`` (it has a file newer than its registration), ``unchanged`` or ``empty``.
    """
    partition_stats = (
        filter_data_files(objects)
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("last_modified").alias("newest"),
        )
    )
    return partition_stats.join(
        catalog.select(*PARTITION, "registered_at"), list(PARTITION), "full"
    ).selectExpr(
        *PARTITION,
        """CASE WHEN registered_at IS NULL THEN 'added' WHEN files IS NULL THEN 'empty'
                WHEN newest > registered_at THEN 'refreshed' ELSE 'unchanged' END AS action""",
        "coalesce(files, 0) AS file_count",
        "coalesce(bytes, 0) AS total_bytes",
        "newest AS newest_file_at",
    )


def report_files(objects: DataFrame) -> DataFrame:
    """Filter the listing to report PDFs, adding their folder (``is_monthly``) and the type and date shown in a digest."""
    key = F.col("object_key")
    is_weekly, is_monthly = (
        key.startswith(f"{keys.DOCUMENT_FOLDER}{report_type}/")
        for report_type in (WEEKLY, MONTHLY)
    )
    return objects.filter((is_weekly | is_monthly) & key.endswith(".pdf")).withColumns(
        {
            "is_monthly": is_monthly,
            "report_type": F.when(key.contains(WEEKLY), "Weekly").otherwise("Monthly"),
            "report_date": remove_substrings(F.substring_index(key, "_", -1), ".pdf"),
        }
    )


def with_digest_position(files: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to ``report_files`` within each bucket, in digest order."""

    def add_position(df: DataFrame, partitioning: GroupPartitioning) -> DataFrame:
        if partitioning.split:
            return with_row_number(df, [partitioning.key], DIGEST_ORDER, "position")
        return df.withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy(partitioning.key).orderBy(*DIGEST_ORDER)
            ),
        )

    return apply_per_group(files, "bucket_name", add_position).withColumn(
        "position", F.col("position").cast("int")
    )


def filter_recent_files(files: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the ``report_files`` modified in their folder's ``lookback_days`` up to ``as_of``, adding ``age_seconds``."""
    lookback_days = F.when(F.col("is_monthly"), LOOKBACK_DAYS[MONTHLY]).otherwise(
        LOOKBACK_DAYS[WEEKLY]
    )
    age_micros = F.timestamp_diff(
        "MICROSECOND", "last_modified", timestamp_ntz_literal(as_of)
    )
    return files.filter(
        age_micros.between(0, lookback_days.cast("bigint") * _MICROS_PER_DAY)
    ).withColumns(
        {
            "lookback_days": lookback_days,
            "age_seconds": F.call_function(
                "div", age_micros, F.lit(_MICROS_PER_SECOND)
            ),
        }
    )


def get_next_mailing_time(timestamp: Column) -> Column:
    """Return the first weekly mailing time at or after a timezone-naive UTC timestamp."""
    delay_micros = F.pmod(
        F.timestamp_diff(
            "MICROSECOND", timestamp, timestamp_ntz_literal(MAILING_ANCHOR)
        ),
        7 * _MICROS_PER_DAY,
    )
    return F.timestamp_add("MICROSECOND", delay_micros, timestamp)


def build_digests(
    files: DataFrame, brand: str = keys.BRAND, max_entries: int | None = None
) -> DataFrame:
    """Build a message for each bucket with ``report_files``: ``part``, ``report_count``, ``subject`` and ``body``.

    The body is a single value that grows with the bucket's report count. ``max_entries`` limits its size by
    splitting the digest into numbered parts.
    """
    if max_entries is None:
        paginated = files.withColumn("part", F.lit(1))
    elif max_entries < 1:
        raise ValueError("A digest needs room for at least one entry.")
    else:
        paginated = with_digest_position(files).withColumn(
            "part", F.expr(f"int((position - 1) div {max_entries:d} + 1)")
        )
    entries = concat_ordered(
        F.format_string(ENTRY_TEMPLATE, *REPORT_KEYS, "object_key"), DIGEST_ORDER, ""
    )
    subject, greeting, signature = (
        F.lit(template.format(brand=brand))
        for template in (SUBJECT, GREETING, SIGNATURE)
    )
    return paginated.groupBy("bucket_name", "part").agg(
        F.count("*").alias("report_count"),
        subject.alias("subject"),
        F.concat(greeting, entries, signature).alias("body"),
    )


def reconcile_reports(objects: DataFrame, brand: str = keys.BRAND) -> DataFrame:
    """Return each report that has any of its three files, with their timestamps and a ``status`` naming the stage to rerun."""
    key = F.col("object_key")
    key_pattern = rf"^[^/]+/({WEEKLY}|{MONTHLY})/[^/]*_([0-9-]+)\.[a-z]+\z"
    parsed = objects.withColumns(
        {
            name: F.regexp_extract(key, key_pattern, group)
            for group, name in enumerate(REPORT_KEYS, 1)
        }
    )
    report_columns = tuple(map(F.col, REPORT_KEYS))
    stage = (
        F.when(key == keys.export_key(*report_columns), "csv")
        .when(key == keys.insight_key(*report_columns), "insight")
        .when(key == keys.document_key(*report_columns, brand), "document")
    )
    is_export, is_insight, is_document = map(
        key.startswith, (keys.EXPORT_FOLDER, keys.INSIGHT_FOLDER, keys.DOCUMENT_FOLDER)
    )
    timestamp_exprs = [
        f"max(if(stage = '{name}', last_modified, NULL)) AS {name}_at"
        for name in ("csv", "insight", "document")
    ]
    return (
        parsed.filter(
            (is_export | is_insight | is_document) & (F.col("report_date") != "")
        )
        .withColumn("stage", stage)
        .groupBy("bucket_name", *REPORT_KEYS)
        .agg(*map(F.expr, timestamp_exprs))
        .filter("coalesce(csv_at, insight_at, document_at) IS NOT NULL")
        .selectExpr(
            "*",
            """CASE WHEN insight_at IS NULL THEN 'no_insight' WHEN document_at IS NULL THEN 'no_document'
                    WHEN document_at < insight_at THEN 'stale_document' WHEN csv_at IS NULL THEN 'no_csv'
                    ELSE 'complete' END AS status""",
        )
    )


def reconcile_uploads(
    objects: DataFrame, notifications: DataFrame, lineage: DataFrame | None = None
) -> DataFrame:
    """Return each raw upload with its ``cleaned_files`` count and a ``status`` showing whether it was ingested.

    The status is ``cleaned``, ``stale`` (re-uploaded since it was cleaned), ``failed`` (in ``notifications``, but
    without a cleaned file) or ``unnoticed``. The ingest job stores lineage names in a column instead of in file
    names, so pass its lineage records as ``lineage``.
    """
    key = F.col("object_key")
    is_upload = key.startswith(keys.RAW_FOLDER) & ~key.endswith("/")
    uploads = objects.filter(is_upload).withColumn(
        "name", keys.extract_upload_name(key)
    )
    cleaned_stats = (
        filter_data_files(
            objects
            if lineage is None
            else objects.unionByName(lineage, allowMissingColumns=True)
        )
        .groupBy("bucket_name", keys.extract_source_upload_name(key).alias("name"))
        .agg(F.count("*").alias("files"), F.max("last_modified").alias("cleaned_at"))
    )
    upload_notifications = notifications.filter(is_upload).selectExpr(
        "bucket_name", "object_key", "true AS noticed"
    )
    return (
        uploads.join(as_lookup(cleaned_stats), ["bucket_name", "name"], "left")
        .join(upload_notifications.distinct(), ["bucket_name", "object_key"], "left")
        .selectExpr(
            "bucket_name",
            "object_key",
            "last_modified AS uploaded_at",
            "coalesce(files, 0) AS cleaned_files",
            "cleaned_at",
            """CASE WHEN cleaned_at >= last_modified THEN 'cleaned' WHEN cleaned_at IS NOT NULL THEN 'stale'
                    WHEN noticed THEN 'failed' ELSE 'unnoticed' END AS status""",
        )
    )

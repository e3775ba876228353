"""Parse and route storage event notifications for new objects. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import keys
from tillroll.functions.json import cast_variant, as_type, variant_to_string
from tillroll.operators.insights import OBJECT_ID_COLUMNS
from tillroll.operators.periods import REPORT_KEYS

RECORDS_SCHEMA = (
    "array<struct<s3 struct<bucket struct<name variant>, object struct<key variant>>>>"
)
# Maps each key prefix to the job that processes its new objects.
ROUTES = {
    keys.RAW_FOLDER: "clean",
    keys.CLEANED_FOLDER: "register",
    keys.INSIGHT_FOLDER: "document",
}
INVALID_ROUTE = "invalid"


def parse_notification_records(notifications: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per record, with a 1-based ``record_no``, ``bucket_name`` and the decoded key.

    A message with no parseable records produces a single row with ``record_no`` 0.
    """
    records = as_type(
        variant_to_string(F.col("payload"), ["Records"])["Records"], RECORDS_SCHEMA
    )
    return notifications.select(
        "*", F.posexplode_outer(records).alias("_index", "_record")
    ).select(
        *notifications.columns,
        F.expr("coalesce(_index + 1, 0) AS record_no"),
        cast_variant(F.col("_record.s3.bucket.name")).alias("bucket_name"),
        keys.url_decode(cast_variant(F.col("_record.s3.object.key"))).alias(
            "object_key"
        ),
    )


def route_notifications(notifications: DataFrame) -> DataFrame:
    """Assign a ``route`` to each notification record. Only ``invalid`` records retain the ``payload``."""
    route = F.when(
        F.col("bucket_name").isNull() | F.col("object_key").isNull(), INVALID_ROUTE
    )
    for prefix, job in ROUTES.items():
        route = route.when(F.col("object_key").startswith(prefix), job)
    routed = parse_notification_records(notifications).withColumn(
        "route", route.otherwise("ignore")
    )
    payload = F.when(F.col("route") == INVALID_ROUTE, F.col("payload"))
    return routed.select(
        "event_id",
        "record_no",
        "sent_at",
        *OBJECT_ID_COLUMNS,
        payload.alias("payload"),
        "route",
    )


def extract_notified_reports(
    notifications: DataFrame, brand: str = keys.BRAND
) -> DataFrame:
    """Return the distinct insight objects, with the report parsed from each key and its title and output keys."""
    insights = parse_notification_records(notifications).filter(
        F.col("object_key").startswith(keys.INSIGHT_FOLDER)
    )
    report_cols = tuple(map(F.col, REPORT_KEYS))
    return (
        insights.select(*OBJECT_ID_COLUMNS)
        .dropna()
        .distinct()
        .withColumns(keys.parse_insight_key(F.col("object_key")))
        .withColumns(
            {
                "title": keys.document_title(*report_cols, brand),
                "csv_key": keys.export_key(*report_cols),
                "document_key": keys.document_key(*report_cols, brand),
            }
        )
    )

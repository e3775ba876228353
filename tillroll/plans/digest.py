"""Digest job that writes email messages to an outbox without sending them."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_literal
from tillroll.functions.keys import BRAND
from tillroll.operators.listings import build_digests, filter_recent_files, report_files
from tillroll.runtime import materialize, utc_now
from tillroll.sources.store import PartitionedTable

OUTBOX_SCHEMA = "bucket_name string, part int, report_count bigint, subject string, body string, mailing_day date"


class DigestRun(NamedTuple):
    messages: DataFrame
    document_count: int


def run_digest(
    objects: DataFrame,
    outbox_path: str,
    as_of: datetime | None = None,
    recent_only: bool = False,
    max_entries: int | None = None,
    brand: str = BRAND,
) -> DigestRun:
    """Write one digest per bucket in ``objects`` to the outbox partition for the ``as_of`` date.

    A rerun on the same day overwrites messages only for the buckets in its listing. If a bucket no longer has any
    documents to list, its messages are replaced by a tombstone with a null subject and body. ``recent_only`` limits
    weekly documents to the last 7 days and monthly ones to the last 30. ``max_entries`` splits long digests into
    multiple messages.
    """
    as_of = as_of or utc_now()
    mailing_day = day_literal(as_of.date())
    files = (
        filter_recent_files(report_files(objects), as_of)
        if recent_only
        else report_files(objects)
    )
    messages = materialize(
        build_digests(files, brand, max_entries).withColumn("mailing_day", mailing_day)
    )

    def merge_messages(existing: DataFrame) -> DataFrame:
        buckets = objects.select("bucket_name").distinct()
        stale_buckets = buckets.join(existing, "bucket_name", "left_semi").join(
            messages, "bucket_name", "left_anti"
        )
        tombstones = stale_buckets.withColumns(
            {"part": F.lit(1), "report_count": F.lit(0), "mailing_day": mailing_day}
        )
        unchanged = existing.join(buckets, "bucket_name", "left_anti")
        return messages.unionByName(unchanged).unionByName(
            tombstones, allowMissingColumns=True
        )

    outbox_table = PartitionedTable(
        objects.sparkSession, outbox_path, OUTBOX_SCHEMA, {"day": F.col("mailing_day")}
    )
    outbox_table.recover()
    outbox_table.rewrite([f"day={as_of.date()}"], merge_messages)
    return DigestRun(messages, messages.agg(F.sum("report_count")).first()[0] or 0)

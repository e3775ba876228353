"""Streaming jobs that build documents from insights and mailing digests from documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import is_in_dates, format_month
from tillroll.operators.frames import concat_ordered
from tillroll.operators.listings import (
    DIGEST_ORDER,
    get_next_mailing_time,
    report_files,
)
from tillroll.plans.documents import DocumentStore
from tillroll.sources.store import PartitionedTable
from tillroll.streaming.common import write_ledger_batch, start_foreach_batch

MAILING_KEY_COLUMNS = ("bucket_name", "mailing_at")
MAILINGS_SCHEMA = """bucket_name string, mailing_at timestamp_ntz, weekly_count bigint, monthly_count bigint,
                     object_keys string"""


def start_documents(
    insights: DataFrame,
    documents: DocumentStore,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert each incoming insight version to a document, unless a newer version has already arrived.

    ``insights`` is either a stream of versions with a ``body`` column or the output of ``watch_insight_files``.
    """
    publish_fn = documents.publish if "body" in insights.columns else documents.follow
    return start_foreach_batch(
        insights, lambda batch_df, _: publish_fn(batch_df), checkpoint, interval
    )


def get_mailings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the outbox table of weekly mailings, partitioned by month."""
    return PartitionedTable(
        spark, path, MAILINGS_SCHEMA, {"month": format_month("mailing_at")}
    )


def start_mailings(
    objects: DataFrame,
    outbox: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each incoming report document to its bucket's digest for the first Friday mailing after it was written.

    The query is stateless. Documents are recorded in a ledger under the outbox path, used to rebuild affected mailings.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = write_ledger_batch(
            batch_df, f"{outbox.path}/_ledger/documents", "mailing_at", batch_id
        )
        incoming_df = ledger_df.filter(F.col("batch") == batch_id)
        months = [
            month for (month,) in incoming_df.select("month").distinct().collect()
        ]
        affected_df = ledger_df.filter(is_in_dates("month", months)).join(
            incoming_df.select(*MAILING_KEY_COLUMNS).distinct(),
            list(MAILING_KEY_COLUMNS),
        )
        mailings_df = affected_df.groupBy(*MAILING_KEY_COLUMNS).agg(
            F.expr("count_if(NOT is_monthly) AS weekly_count"),
            F.expr("count_if(is_monthly) AS monthly_count"),
            concat_ordered(F.col("object_key"), DIGEST_ORDER, "\n").alias(
                "object_keys"
            ),
        )
        outbox.upsert(mailings_df, MAILING_KEY_COLUMNS)

    scheduled_df = report_files(objects).withColumn(
        "mailing_at", get_next_mailing_time(F.col("last_modified"))
    )
    return start_foreach_batch(
        scheduled_df.select(*MAILING_KEY_COLUMNS, *DIGEST_ORDER),
        process_batch,
        checkpoint,
        interval,
    )

"""Queries that turn model responses into insights, documents and digests, and validate each step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import insights, listings, model_calls, notices
from tillroll.operators.insights import OBJECT_ID_COLUMNS
from tillroll.operators.periods import REPORT_KEYS
from tillroll.plans.digest import run_digest
from tillroll.plans.documents import DocumentStore
from tillroll.plans.insights import InsightStore
from tillroll.runtime import create_scratch_dir, ensure_min_partitions
from tillroll.sources.tables import read_table


def _read_insight_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "insight_files").select("version_id", "body")
    )


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_objects")


def resolve_model_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's narrative from the first successful model in the fallback order."""
    return model_calls.resolve_fallback(
        read_table(spark, data_dir, "model_calls")
    ).drop("called_at")


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures, truncated responses and token usage by month and model."""
    return model_calls.model_reliability(read_table(spark, data_dir, "model_calls"))


def publish_insights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert narratives from the call log into a store seeded with the current insight files."""
    insight_store = InsightStore(
        spark, f"{output or create_scratch_dir(spark, 'insights')}/insights"
    )
    insight_store.import_files(read_table(spark, data_dir, "insight_files"))
    return insight_store.publish(read_table(spark, data_dir, "model_calls"))


def classify_narrative_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every narrative into lines, and mark headings, subheadings, bullets and section membership."""
    return insights.extract_narrative_lines(_read_insight_bodies(spark, data_dir))


def check_narrative_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each narrative contains the five required sections in order."""
    return insights.check_sections(_read_insight_bodies(spark, data_dir))


def check_narrative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the product IDs cited in narratives against the period's actual sales."""
    return insights.check_product_mentions(
        _read_insight_bodies(spark, data_dir),
        read_table(spark, data_dir, "sales_history"),
    )


def check_narrative_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the amounts quoted in narratives against the tables in the model's prompt."""
    return insights.check_quoted_amounts(
        _read_insight_bodies(spark, data_dir),
        read_table(spark, data_dir, "sales_history"),
    )


def build_report_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render the latest version of each insight as a titled, styled document and store it."""
    document_store = DocumentStore(
        spark, f"{output or create_scratch_dir(spark, 'documents')}/documents"
    )
    document_store.publish(read_table(spark, data_dir, "insight_files"))
    return document_store.documents()


def report_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the report type, date, title and file names from each insight's object key in the storage events."""
    return notices.extract_notified_reports(
        ensure_min_partitions(
            read_table(spark, data_dir, "storage_events").select("payload")
        )
    )


def list_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bucket's report documents with their type, date and position in the digest."""
    files_df = listings.with_digest_position(
        listings.report_files(_read_objects(spark, data_dir))
    )
    return files_df.select(
        *OBJECT_ID_COLUMNS, "last_modified", *REPORT_KEYS, "position"
    )


def recent_report_files(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 6, 21, 10)
) -> DataFrame:
    """List the documents modified within the mailing lookback window ending at ``as_of``."""
    files_df = listings.filter_recent_files(
        listings.report_files(_read_objects(spark, data_dir)), as_of
    )
    return files_df.select(
        *OBJECT_ID_COLUMNS, "last_modified", "lookback_days", "age_seconds"
    )


def reconcile_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose export, insight or document is missing or stale."""
    return listings.reconcile_reports(_read_objects(spark, data_dir))


def build_report_digest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one digest message per bucket to an outbox, listing all of the bucket's report documents."""
    digest_run = run_digest(
        _read_objects(spark, data_dir),
        f"{output or create_scratch_dir(spark, 'digest')}/outbox",
    )
    return digest_run.messages.drop("part", "mailing_day")


def paged_report_digest(
    spark: SparkSession, data_dir: str, max_entries: int = 25
) -> DataFrame:
    """Paginate each bucket's digest into numbered messages to stay within mail server size limits."""
    return listings.build_digests(
        listings.report_files(_read_objects(spark, data_dir)), max_entries=max_entries
    )

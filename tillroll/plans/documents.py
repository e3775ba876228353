"""Document job that renders insight files as formatted report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import extract_month_from_name
from tillroll.functions.keys import BRAND
from tillroll.functions.markdown import render_plain_text
from tillroll.operators.frames import get_latest_records
from tillroll.operators.insights import (
    OBJECT_ID_COLUMNS,
    VERSION_ORDER,
    get_current_versions,
    build_document_versions,
    explode_lines,
)
from tillroll.operators.periods import REPORT_KEYS, REPORT_TYPES
from tillroll.runtime import materialize
from tillroll.sources.files import load_file_contents
from tillroll.sources.store import PartitionedTable
from tillroll.sources.uploads import list_insight_files

SCHEMA = """bucket_name string, object_key string, written_at timestamp_ntz, version_id bigint, status string,
            report_type string, report_date string, title string, document_key string,
            lines array<struct<kind string, text string, in_section boolean>>"""
_WITHDRAWN = "withdrawn"


class DocumentStore:
    """Stores one row per insight with its document or build error, partitioned by report type and month."""

    def __init__(self, spark: SparkSession, path: str, brand: str = BRAND) -> None:
        report_type = F.col("report_type")
        partitions = {
            "reports": F.when(report_type.isin(*REPORT_TYPES), report_type).otherwise(
                "other"
            ),
            "month": extract_month_from_name("object_key"),
        }
        self._store = PartitionedTable(spark, path, SCHEMA, partitions)
        self._brand = brand

    def publish(self, files: DataFrame) -> None:
        """Build and upsert documents from insight versions. Each fully replaces the stored row unless that is newer."""
        self._store.upsert(
            build_document_versions(get_current_versions(files), self._brand),
            OBJECT_ID_COLUMNS,
            newest_by=VERSION_ORDER,
        )

    def keep_newest(self, documents: DataFrame) -> None:
        """Like ``publish``, for documents already built by ``build_document_versions``."""
        self._store.upsert(
            get_current_versions(documents), OBJECT_ID_COLUMNS, newest_by=VERSION_ORDER
        )

    def follow(self, listing: DataFrame) -> None:
        """Sync the documents with a listing of insight files, which must be complete for each bucket it covers.

        Only new and changed files are read, regardless of their timestamps. Documents of missing files are soft-deleted.
        """
        self._store.recover()
        source_files = materialize(listing)
        existing = self._read()
        updates = build_document_versions(
            load_file_contents(source_files.join(existing, "version_id", "left_anti")),
            self._brand,
        )
        bucket_documents = existing.join(
            source_files.select("bucket_name").distinct(), "bucket_name", "left_semi"
        )
        orphaned = bucket_documents.join(
            source_files, list(OBJECT_ID_COLUMNS), "left_anti"
        ).select(*OBJECT_ID_COLUMNS, *REPORT_KEYS)
        self._store.upsert(
            updates.unionByName(orphaned.withColumn("status", F.lit(_WITHDRAWN)), True),
            OBJECT_ID_COLUMNS,
        )

    def documents(self) -> DataFrame:
        """Return each insight's ``status`` and its document's ``title``, ``document_key`` and plain-text ``content``."""
        return self._read().select(
            *OBJECT_ID_COLUMNS,
            "version_id",
            "status",
            "title",
            "document_key",
            render_plain_text(F.col("lines")).alias("content"),
        )

    def errors(self) -> DataFrame:
        """Return the insights whose current version failed to produce a document, with the error status."""
        return (
            self._read()
            .filter("status <> 'ok'")
            .select(*OBJECT_ID_COLUMNS, *VERSION_ORDER, "status")
        )

    def lines(self) -> DataFrame:
        """Return the styled lines of all documents."""
        lines = explode_lines(self._read(), F.col("lines"))
        return lines.select(
            *OBJECT_ID_COLUMNS,
            "line_no",
            "version_id",
            *REPORT_KEYS,
            "kind",
            "text",
            "in_section",
        )

    def listing(self) -> DataFrame:
        """Return the documents as an object listing for the digest job.

        Insights with nonstandard names can map to the same document key, in which case the latest is used.
        """
        documents = (
            self._read()
            .filter("status = 'ok'")
            .select("bucket_name", "document_key", *VERSION_ORDER)
        )
        latest_documents = get_latest_records(
            documents, ["bucket_name", "document_key"], VERSION_ORDER
        )
        return latest_documents.selectExpr(
            "bucket_name", "document_key AS object_key", "written_at AS last_modified"
        )

    def _read(self) -> DataFrame:
        return self._store.read().filter(F.col("status") != _WITHDRAWN)


def run_documents(
    spark: SparkSession, bucket: str, output: str, bucket_name: str, brand: str = BRAND
) -> DocumentStore:
    """Build documents from the insight files under ``bucket`` and store their styled lines in ``output/documents``."""
    store = DocumentStore(spark, f"{output}/documents", brand)
    store.follow(list_insight_files(spark, bucket, bucket_name))
    return store

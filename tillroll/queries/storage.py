"""Queries on uploaded files, stored tables and the partition catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import csv_uploads, listings, loads
from tillroll.operators.csv_parsing import parse_files
from tillroll.operators.frames import cast_decimals_to_doubles
from tillroll.operators.notices import parse_notification_records
from tillroll.plans.catalog import run_catalog_refresh
from tillroll.plans.export import CsvExport
from tillroll.plans.ingest import UploadLog
from tillroll.plans.loading import LatestLoads, load_sales
from tillroll.runtime import materialize, create_scratch_dir, ensure_min_partitions
from tillroll.sources.sales_table import SalesTable, scratch_table_name
from tillroll.sources.tables import (
    limit_listing_parallelism,
    read_partitioned,
    read_table,
)

_NEW_YEAR = datetime(2024, 1, 1)
_FURTHER_DATE_PATTERNS = ("M/d/yy", "M/d/yyyy H:mm", "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "upload_files"))


def upload_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every uploaded CSV file without loading it, and quarantine the invalid ones."""
    upload_log = UploadLog(
        spark, f"{output or create_scratch_dir(spark, 'uploads')}/validation"
    )
    upload_log.process(_read_upload_files(spark, data_dir))
    return upload_log.statuses().drop("uploaded_at")


def infer_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each upload's header and infer which columns are numeric and which are text."""
    return csv_uploads.infer_column_roles(
        parse_files(_read_upload_files(spark, data_dir)).pieces
    ).drop("uploaded_at")


def merge_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the schemas of all uploads and report schema drift."""
    return csv_uploads.merge_schemas(
        csv_uploads.infer_column_roles(
            parse_files(_read_upload_files(spark, data_dir)).pieces
        )
    )


def export_cleaned_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date_patterns: Sequence[str] = _FURTHER_DATE_PATTERNS,
) -> DataFrame:
    """Clean every uploaded CSV file, accepting additional date formats, and write it as one CSV file per day."""
    exporter = CsvExport(
        spark, output or create_scratch_dir(spark, "export"), date_patterns
    )
    exporter.export(_read_upload_files(spark, data_dir))
    return exporter.read()


def write_sales_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    cutoff: datetime = _NEW_YEAR,
) -> DataFrame:
    """Append sales to a date-partitioned table in two batches split at ``cutoff``, and summarise it via the catalog."""
    output = output or create_scratch_dir(spark, "sales")
    sales_df = read_table(spark, data_dir, "sales_history")
    undated_path = f"{output}/undated"
    with scratch_table_name(spark) as table_name, limit_listing_parallelism(spark):
        table = SalesTable(spark, f"{output}/sales", table_name, file_format)
        for batch_df in loads.split_by_load_time(sales_df, cutoff):
            load_sales(batch_df, table, undated_path)
        undated_df = read_partitioned(spark, undated_path, sales_df.schema).drop("dt")
        daily_totals_df = loads.day_totals(
            spark.table(table_name).unionByName(undated_df, allowMissingColumns=True)
        )
        return materialize(cast_decimals_to_doubles(daily_totals_df))


def register_sales_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the date partitions discovered in every bucket into a stored copy of the partition catalog."""
    return run_catalog_refresh(
        read_table(spark, data_dir, "bucket_objects"),
        f"{output or create_scratch_dir(spark, 'catalog')}/catalog",
        known=read_table(spark, data_dir, "catalog_partitions"),
    )


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads missing from the date partitions, and check whether the cleaning job was notified of them."""
    objects_df = read_table(spark, data_dir, "bucket_objects").union(
        read_table(spark, data_dir, "intake_objects")
    )
    events_df = read_table(spark, data_dir, "storage_events").union(
        read_table(spark, data_dir, "intake_events")
    )
    return listings.reconcile_uploads(
        objects_df,
        parse_notification_records(ensure_min_partitions(events_df.select("payload"))),
    )


def replace_resent_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = _NEW_YEAR,
) -> DataFrame:
    """Upsert sales by source file in two batches split at ``cutoff``, and report what each resent file superseded."""
    sales_df = read_table(spark, data_dir, "sales_history")
    table = LatestLoads(
        spark, f"{output or create_scratch_dir(spark, 'loads')}/latest-loads"
    )
    for batch_df in loads.split_by_load_time(sales_df, cutoff):
        table.merge(batch_df)
    return cast_decimals_to_doubles(
        loads.summarize_superseded_loads(sales_df, table.read())
    )


def dedup_across_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales across all uploads, removing the duplicates that per-file cleaning misses."""
    return cast_decimals_to_doubles(
        loads.deduplicate_sales(read_table(spark, data_dir, "sales_history"))
    )

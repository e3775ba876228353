"""Ingestion job that cleans uploaded CSV files and loads them into daily partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import CLEANED_FOLDER
from tillroll.functions.money import exact_sum
from tillroll.operators.cleaning import STANDARD_LAYOUT, Layout
from tillroll.operators.csv_parsing import ParsedFiles, parse_files
from tillroll.operators.csv_uploads import clean_files, build_cleaned_schema
from tillroll.sources.files import locate_files, write_files
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.tables import read_partitioned, write_partitioned
from tillroll.sources.uploads import list_uploads, load_upload_contents

STATUS_SCHEMA = """file_id bigint, object_key string, uploaded_at timestamp_ntz, status string, column_count int,
                   row_count bigint"""


class UploadLog:
    """Maintains the ``upload-status`` table, with one row per file, and raw copies of ``rejected`` files."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.status_path = f"{output}/upload-status"
        self.rejected_path = f"{output}/rejected"
        self._spark = spark

    def statuses(self) -> DataFrame:
        return read_partitioned(self._spark, self.status_path, STATUS_SCHEMA)

    def process(
        self, files: DataFrame, load_fn: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Read and validate files with no status yet, pass their parsed chunks to ``load_fn``, then record the statuses.

        ``files`` is a listing of uploads, with or without their contents.
        """
        new_files = files.join(self.statuses(), "file_id", "left_anti")
        parsed = parse_files(
            load_upload_contents(new_files), with_records=load_fn is not None
        )
        if parsed.statuses.isEmpty():
            return
        if load_fn:
            load_fn(parsed.pieces)
        self.record(parsed)

    def record(self, parsed: ParsedFiles) -> None:
        """Copy each rejected file to ``rejected/<status>/<file_id>.csv``, then write every file's status.

        Large files are copied as numbered blocks that can be concatenated to restore the original.
        """
        object_key = F.expr(
            "concat_ws('.', concat(status, '/', file_id), 'csv', lpad(block_no, 8, '0'))"
        )
        write_files(
            parsed.rejected.withColumn("object_key", object_key), self.rejected_path
        )
        write_partitioned(parsed.statuses, self.status_path, by=[])


class Ingestion:
    """Ingests uploads into an output directory containing the sales ``table`` and the upload ``log``.

    A file's status is written last and marks it as processed. If a run fails before that, the next run retries the
    file and appends only the rows missing from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_name: str | None = None,
        layout: Layout = STANDARD_LAYOUT,
    ) -> None:
        self.table = SalesTable(
            spark,
            f"{output}/{CLEANED_FOLDER}",
            table_name,
            schema=build_cleaned_schema(layout),
        )
        self.log = UploadLog(spark, output)
        self._layout = layout

    def ingest(self, files: DataFrame) -> None:
        """Validate, clean and append the files that have no status yet."""
        keys = ["file_id", "row_no"]
        self.log.process(
            files,
            lambda chunks: self.table.append_missing(
                clean_files(chunks, self._layout), keys
            ),
        )

    def lineage(self, bucket_name: str) -> DataFrame:
        """Return the lineage keys of the stored rows as an object listing with upload timestamps."""
        objects = self.table.read().selectExpr(
            "cleaned_key AS object_key", "loaded_at AS last_modified"
        )
        return objects.distinct().withColumn("bucket_name", F.lit(bucket_name))

    def receipts(self) -> DataFrame:
        """Return row counts and sales totals per file and day. A file that added no rows has one row with null ``dt``."""
        daily_totals = (
            self.table.read()
            .groupBy("file_id", "dt", "cleaned_key")
            .agg(
                F.count("*").alias("row_count"),
                exact_sum(F.col("sale_amount")).alias("total_sales"),
            )
        )
        file_stats = (
            self.log.statuses()
            .select("file_id", "status")
            .join(daily_totals, "file_id", "left")
        )
        return file_stats.fillna(0, "row_count").select(
            "file_id", "dt", "status", "row_count", "total_sales", "cleaned_key"
        )

    def day_totals(self) -> DataFrame:
        """Return the file count, row count, total sales and total quantity for each day."""
        return (
            self.table.read()
            .groupBy("dt")
            .agg(
                F.count_distinct("file_id").alias("file_count"),
                F.count("*").alias("row_count"),
                exact_sum(F.col("sale_amount")).alias("total_sales"),
                exact_sum(F.col("quantity")).alias("total_quantity"),
            )
        )


def run_ingest(
    spark: SparkSession,
    input_folder: str,
    output: str,
    table_name: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    manifest: DataFrame | None = None,
) -> Ingestion:
    """Ingest the new CSV files under ``input_folder``. Already processed files are listed but not read.

    A ``manifest`` with ``path``, ``file_id``, ``object_key`` and ``uploaded_at`` overrides the file names and
    timestamps.
    """
    ingestion = Ingestion(spark, output, table_name, layout)
    ingestion.ingest(
        list_uploads(spark, input_folder)
        if manifest is None
        else locate_files(manifest, input_folder)
    )
    return ingestion

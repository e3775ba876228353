"""End-to-end pipeline that ingests uploads and rebuilds the reports, documents and digest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.functions.keys import CLEANED_FOLDER
from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.cleaning import (
    REPORTING_LAYOUT,
    ROW_KEY_COLUMNS,
    Layout,
    clean_sales,
)
from tillroll.operators.csv_uploads import clean_files, build_cleaned_schema
from tillroll.operators.frames import as_lookup, join_null_safe
from tillroll.operators.periods import (
    PERIOD_KEYS,
    REPORT_TYPES,
    Calendar,
    filter_valid_dates,
)
from tillroll.operators.ranking import top_k
from tillroll.operators.report import extract_top_sellers
from tillroll.plans.digest import DigestRun, run_digest
from tillroll.plans.documents import DocumentStore, run_documents
from tillroll.plans.ingest import UploadLog
from tillroll.plans.reports import ReportRun, run_reports, quarantine_oversized_amounts
from tillroll.runtime import materialize, utc_now
from tillroll.sources.folders import Folder
from tillroll.sources.narrators import OFFLINE_TEXT_GENERATORS, Narrator
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.tables import write_partitioned
from tillroll.sources.uploads import list_uploads


class ChainRun(NamedTuple):
    reports: ReportRun
    documents: DocumentStore
    digest: DigestRun


class Chain:
    """Pipeline for one bucket's sales table, upload ``log``, exports, insights, documents and ``outbox``.

    Amounts are stored as decimals. ``row_no`` is set for uploaded rows and null for imported history.
    Every stage is idempotent, so an interrupted run can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        bucket: str,
        bucket_name: str,
        table_name: str | None = None,
        layout: Layout = REPORTING_LAYOUT,
    ) -> None:
        amount_field = StructField("sale_amount", DataType.fromDDL(MONEY_TYPE))
        schema = StructType(
            [
                amount_field if field.name == amount_field.name else field
                for field in build_cleaned_schema(layout)
            ]
        )
        self.table = SalesTable(
            spark, f"{bucket}/{CLEANED_FOLDER}", table_name, schema=schema
        )
        self.log = UploadLog(spark, bucket)
        self._spark = spark
        self._bucket = bucket
        self._bucket_name = bucket_name
        self._layout = layout

    def import_history(self, sales: DataFrame) -> None:
        """Backfill the sales table with historical rows that have a valid date. Call before the first ``run``.

        After a successful import, further calls are no-ops.
        """
        table_dir = Folder(self._spark, self.table.path)
        if (table_dir / "_IMPORTED").exists():
            return
        if not self.table.read().filter("row_no IS NOT NULL").isEmpty():
            raise ValueError(
                f"{self.table.path} already holds uploads, which importing history would overwrite."
            )
        write_partitioned(
            self._conformed(filter_valid_dates(sales)),
            self.table.path,
            ["dt"],
            replace=True,
        )
        table_dir.mark("_IMPORTED")

    def run(
        self,
        uploads: DataFrame,
        text_generators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
        now: datetime | None = None,
    ) -> ChainRun:
        """Clean and append rows of standard-layout uploads, then rebuild the reports, their documents and the digest.

        Each upload is identified by its ``source_file`` and appended only once.
        """
        now = now or utc_now()
        self._append(
            clean_sales(uploads, self._layout).withColumn(
                "loaded_at", timestamp_ntz_literal(now)
            ),
            ROW_KEY_COLUMNS,
        )
        return self._rebuild(text_generators, now)

    def run_on_folder(
        self,
        folder: str,
        text_generators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
        now: datetime | None = None,
    ) -> ChainRun:
        """Like ``run``, for new CSV files of any layout under ``folder``. Validates each file and logs its status."""
        files = list_uploads(self._spark, folder)
        keys = ["file_id", "row_no"]
        self.log.process(
            files, lambda chunks: self._append(clean_files(chunks, self._layout), keys)
        )
        return self._rebuild(text_generators, now or utc_now())

    def upload_share(
        self, calendar: Calendar, results: DataFrame | None = None
    ) -> DataFrame:
        """Return each period's top sellers with their total ``row_count`` and the ``new_rows`` added by uploads.

        If ``results`` is given, only its ranked products are aggregated. It must reflect the current table contents.
        """
        sales = self.table.read()
        if results is not None:
            product_id = F.col("product_id").cast(sales.schema["product_id"].dataType)
            ranked_products = as_lookup(
                extract_top_sellers(results).select(product_id).distinct()
            )
            sales = join_null_safe(sales, ranked_products, ["product_id"], "left_semi")
        totals = (
            calendar.assign(sales)
            .groupBy(*PERIOD_KEYS, "product_id")
            .agg(
                F.sum("sale_amount").alias("total_sales"),
                F.count("*").alias("row_count"),
                F.count("row_no").alias("new_rows"),
            )
        )
        ranked = top_k(totals, PERIOD_KEYS, "total_sales", "product_id")
        return calendar.labelled(ranked.select("rank", *totals.columns))

    def _append(self, cleaned_sales: DataFrame, keys: Sequence[str]) -> None:
        valid_sales = quarantine_oversized_amounts(
            materialize(cleaned_sales), self._bucket
        )
        self.table.append_missing(self._conformed(valid_sales), keys, is_stored=True)

    def _rebuild(self, text_generators: Sequence[Narrator], now: datetime) -> ChainRun:
        reports = run_reports(
            self.table, self._bucket, REPORT_TYPES, text_generators, now
        )
        documents = run_documents(
            self._spark, self._bucket, self._bucket, self._bucket_name
        )
        return ChainRun(
            reports,
            documents,
            run_digest(documents.listing(), f"{self._bucket}/outbox", now),
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"cast({field.name if field.name in df.columns else 'NULL'} AS {field.dataType.simpleString()})"
                f" AS {field.name}"
                for field in self.table.schema
            )
        )

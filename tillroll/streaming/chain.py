"""The end-to-end streaming pipeline. Each stage reads the stored output of the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.keys import EXPORT_FOLDER, export_key, insight_key
from tillroll.operators.cleaning import REPORTING_LAYOUT, Layout
from tillroll.operators.insights import parse_insights
from tillroll.operators.periods import PERIOD_KEYS, REPORT_KEYS
from tillroll.operators.report import data_block, render_report_tables
from tillroll.plans.documents import DocumentStore
from tillroll.plans.ingest import Ingestion
from tillroll.plans.reports import Publisher
from tillroll.sources.files import read_files
from tillroll.sources.narrators import OFFLINE_TEXT_GENERATORS, Narrator
from tillroll.sources.uploads import (
    read_insight_files,
    watch_insight_files,
    watch_uploads,
)
from tillroll.streaming.publishing import start_documents
from tillroll.streaming.sales import LiveReports, start_period_reports
from tillroll.streaming.uploads import start_ingest


class StreamingPipeline:
    """Updates a bucket's sales partitions, exports, insights and documents as uploads arrive in a directory."""

    def __init__(
        self,
        spark: SparkSession,
        bucket: str,
        bucket_name: str,
        anchor: date,
        table_name: str | None = None,
        text_generators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
        cleaning_config: Layout = REPORTING_LAYOUT,
    ) -> None:
        self.ingestion = Ingestion(spark, bucket, table_name, cleaning_config)
        self.reports = LiveReports(
            spark, f"{bucket}/live-reports", anchor, Publisher(bucket, text_generators)
        )
        self.documents = DocumentStore(spark, f"{bucket}/documents")
        self._spark = spark
        self._bucket = bucket
        self._bucket_name = bucket_name

    def start(
        self, upload_dir: str, checkpoint: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the three queries. Without an ``interval``, they process the available data sequentially and stop."""
        insights_df = watch_insight_files(self._spark, self._bucket, self._bucket_name)
        stages = {
            "ingest": (
                start_ingest,
                watch_uploads(self._spark, upload_dir),
                self.ingestion,
            ),
            "reports": (
                start_period_reports,
                self.ingestion.table.watch(),
                self.reports,
            ),
            "documents": (start_documents, insights_df, self.documents),
        }
        queries = []
        for name, (start_fn, source_df, sink) in stages.items():
            queries.append(start_fn(source_df, sink, f"{checkpoint}/{name}", interval))
            if not interval:
                queries[-1].awaitTermination()
        return queries

    def periods(self) -> DataFrame:
        """Return the stored ``row_count``, report tables, export, narrative and document for each period."""
        report_key_cols = tuple(map(F.col, REPORT_KEYS))
        tables_df = render_report_tables(self.reports.read()).select(
            *REPORT_KEYS, data_block().alias("data_block")
        )
        exports_df = read_files(self._spark, self._bucket, EXPORT_FOLDER)
        insights_df = parse_insights(
            read_insight_files(self._spark, self._bucket, self._bucket_name)
        )
        text_columns = ("csv_content", "llm_summary", "document_key", "content")
        return (
            self.reports.row_counts()
            .join(tables_df, list(REPORT_KEYS))
            .withColumns(
                {
                    "export_key": export_key(*report_key_cols),
                    "object_key": insight_key(*report_key_cols),
                }
            )
            .join(
                exports_df.selectExpr(
                    "object_key AS export_key", "body AS csv_content"
                ),
                "export_key",
                "full",
            )
            .join(insights_df.select("object_key", "llm_summary"), "object_key", "full")
            .join(self.documents.documents(), "object_key", "full")
            .select(
                *PERIOD_KEYS, "report_date", "row_count", "data_block", *text_columns
            )
        )

"""Storage notification handling: clean new uploads and convert new insights to documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import extract_month_from_name
from tillroll.functions.money import exact_sum
from tillroll.operators.insights import OBJECT_ID_COLUMNS, build_document_versions
from tillroll.operators.versions import get_versions_as_of
from tillroll.plans.documents import DocumentStore
from tillroll.plans.ingest import Ingestion
from tillroll.runtime import materialize, ensure_min_partitions
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import read_table
from tillroll.streaming.common import start_foreach_batch
from tillroll.streaming.notices import start_routing, watch_queues

_LEDGER_KEY_COLUMNS = (*OBJECT_ID_COLUMNS, "opened_id", "route")
_LEDGER_SCHEMA = """bucket_name string, object_key string, opened_id bigint, route string,
                    first_notice_at timestamp_ntz, status string, row_count bigint, document_key string"""


@dataclass(frozen=True)
class ObjectStore:
    """A versioned object store backed by the ``upload_files`` and ``insight_files`` tables in ``folder``.

    Attributes:
        upload_bucket: the bucket that holds the uploads.
    """

    spark: SparkSession
    folder: str
    upload_bucket: str

    def uploads(self) -> DataFrame:
        return read_table(self.spark, self.folder, "upload_files")

    def insights(self) -> DataFrame:
        return read_table(self.spark, self.folder, "insight_files")

    def versions(self) -> DataFrame:
        """Return the metadata for each ``version``: its ``route``, bucket, object key and write time."""
        bucket_col = F.lit(self.upload_bucket)
        uploads_df = self.uploads().select(
            F.lit("clean"), bucket_col, "object_key", "uploaded_at", "file_id"
        )
        insights_df = self.insights().select(
            F.lit("document"), *OBJECT_ID_COLUMNS, "written_at", "version_id"
        )
        return uploads_df.union(insights_df).toDF(
            "route", *OBJECT_ID_COLUMNS, "at", "version"
        )


class NotificationHandler:
    """Writes sales partitions, documents and a ledger of notification outcomes to an output directory.

    The ledger is written last and all earlier steps are idempotent, so replaying a batch has no effect.
    """

    def __init__(
        self, store: ObjectStore, output: str, table_name: str | None = None
    ) -> None:
        self.ingestion = Ingestion(store.spark, output, table_name)
        self.documents = DocumentStore(store.spark, f"{output}/documents")
        self._ledger = PartitionedTable(
            store.spark,
            f"{output}/actions",
            _LEDGER_SCHEMA,
            {"month": extract_month_from_name("object_key")},
        )
        self._store, self._output = store, output

    def start(
        self,
        notification_streams: Mapping[str, DataFrame],
        checkpoint: str,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Route each named notification stream and consume the resulting queues. Event IDs are scoped per stream."""
        routing_queries, queue_dfs = [], []
        for name, stream_df in notification_streams.items():
            queue_path = f"{self._output}/queues/{name}"
            routing_queries.append(
                start_routing(
                    stream_df, queue_path, f"{checkpoint}/routing/{name}", interval
                )
            )
            queue_dfs.append(watch_queues(self._store.spark, queue_path))
        for query in () if interval else routing_queries:
            query.awaitTermination()
        entries_df = reduce(DataFrame.unionByName, queue_dfs).filter(
            "route IN ('clean', 'document')"
        )
        return [
            *routing_queries,
            start_foreach_batch(
                entries_df,
                lambda batch_df, _: self.act(batch_df),
                f"{checkpoint}/acting",
                interval,
            ),
        ]

    def act(self, entries_df: DataFrame) -> None:
        """Process each queue entry using the object's version as of the time the notification was sent."""
        requests_df = entries_df.withColumnRenamed("sent_at", "at")
        resolved_df = get_versions_as_of(
            requests_df, self._store.versions(), ["route", *OBJECT_ID_COLUMNS]
        )
        requested_versions_df = materialize(
            resolved_df.withColumnRenamed("version", "opened_id")
            .groupBy(*_LEDGER_KEY_COLUMNS)
            .agg(F.min("at").alias("first_notice_at"))
        )
        unprocessed_df = requested_versions_df.join(
            self._ledger.read(), list(_LEDGER_KEY_COLUMNS), "left_anti"
        )

        def filter_unprocessed(
            versions_df: DataFrame, route: str, id_column: str
        ) -> DataFrame:
            ids_df = unprocessed_df.filter(F.col("route") == route).select(
                F.col("opened_id").alias(id_column)
            )
            return ensure_min_partitions(versions_df).join(
                ids_df, id_column, "left_semi"
            )

        self.ingestion.ingest(
            filter_unprocessed(self._store.uploads(), "clean", "file_id")
        )
        documents_df = materialize(
            build_document_versions(
                filter_unprocessed(self._store.insights(), "document", "version_id")
            )
        )
        self.documents.keep_newest(documents_df)

        outcomes_df = documents_df.selectExpr(
            "'document' AS route",
            "version_id AS opened_id",
            "status",
            "bigint(array_size(lines)) AS row_count",
            "document_key",
        )
        self._ledger.merge(
            requested_versions_df.join(outcomes_df, ["route", "opened_id"], "left"),
            _merge_ledger_entries,
        )

    def read(self) -> DataFrame:
        """Return the ``status`` and results for each processed version and each ``missing`` object."""
        sales_by_file = self.ingestion.table.read().groupBy("file_id")
        uploads_df = self.ingestion.log.statuses().join(
            sales_by_file.agg(
                F.count("*").alias("survivors"),
                exact_sum(F.col("sale_amount")).alias("total_sales"),
            ),
            "file_id",
            "left",
        )
        cleaning_outcomes_df = uploads_df.selectExpr(
            "'clean' AS route",
            "file_id AS opened_id",
            "status AS verdict",
            "survivors",
            "total_sales",
        )
        return (
            self._ledger.read()
            .join(cleaning_outcomes_df, ["route", "opened_id"], "left")
            .selectExpr(
                *_LEDGER_KEY_COLUMNS,
                "first_notice_at",
                "coalesce(verdict, status, 'missing') AS status",
                "coalesce(survivors, row_count, 0) AS row_count",
                "total_sales",
                "document_key",
            )
        )


def _merge_ledger_entries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    agg_exprs = (
        F.min(name).alias(name)
        for name in stored.columns
        if name not in _LEDGER_KEY_COLUMNS
    )
    return stored.unionByName(arrived).groupBy(*_LEDGER_KEY_COLUMNS).agg(*agg_exprs)

"""Insight store that holds the latest narrative for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import extract_month_from_name, utc_stamp
from tillroll.operators.insights import (
    OBJECT_ID_COLUMNS,
    get_current_versions,
    serialize_insight,
)
from tillroll.operators.model_calls import get_latest_narratives
from tillroll.runtime import materialize
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import SCHEMAS


class InsightStore:
    """Stores one JSON document per bucket and object key, in the format the document job reads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = PartitionedTable(
            spark,
            path,
            SCHEMAS["insight_files"],
            {"month": extract_month_from_name("object_key")},
        )

    def read(self) -> DataFrame:
        return self._store.read()

    def import_files(self, files: DataFrame) -> None:
        """Upsert the current version of each existing insight file."""
        self._store.upsert(
            get_current_versions(files), OBJECT_ID_COLUMNS, newest_by=["written_at"]
        )

    def publish(self, model_calls: DataFrame) -> DataFrame:
        """Upsert the narratives from a model call log that are strictly newer than the stored ones.

        Returns one row per stored key with its ``action``: ``inserted``, ``replaced`` or ``kept``. A failed request
        never overwrites an existing narrative.
        """
        self._store.recover()
        is_newer = F.expr("written_at IS NULL OR called_at > written_at")
        joined = materialize(
            get_latest_narratives(model_calls).join(
                self.read().select(*OBJECT_ID_COLUMNS, "written_at"),
                list(OBJECT_ID_COLUMNS),
                "full",
            )
        )
        documents = joined.filter(is_newer).select(
            F.xxhash64(*OBJECT_ID_COLUMNS, "called_at").alias("version_id"),
            *OBJECT_ID_COLUMNS,
            F.col("called_at").alias("written_at"),
            serialize_insight(F.col("called_at")).alias("body"),
        )
        self._store.upsert(documents, OBJECT_ID_COLUMNS, newest_by=["written_at"])
        return joined.select(
            *OBJECT_ID_COLUMNS,
            F.when(F.isnull("written_at"), "inserted")
            .when(is_newer, "replaced")
            .otherwise("kept")
            .alias("action"),
            F.greatest("called_at", "written_at").alias("updated_at"),
            F.when(is_newer, utc_stamp(F.col("called_at"))).alias("generated_on"),
            F.when(is_newer, F.col("llm_summary")).alias("llm_summary"),
        )

"""Streaming ingestion and cleaning of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.ingest import Ingestion
from tillroll.runtime import ensure_min_partitions
from tillroll.streaming.common import start_foreach_batch


def start_ingest(
    files: DataFrame, ingestion: Ingestion, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that validates, cleans and appends each incoming CSV file exactly once.

    For an invalid file, only the status is recorded.

    ``files`` is the output of ``watch_uploads`` or a stream of whole files with a ``body`` column.
    """
    return start_foreach_batch(
        files,
        lambda batch_df, _: ingestion.ingest(ensure_min_partitions(batch_df)),
        checkpoint,
        interval,
    )

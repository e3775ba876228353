"""Shared helpers for the streaming jobs.

No job sets a watermark, because a store's sales can arrive months late and must still be counted. Without an
``interval``, a job processes all available data and then stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.runtime import session_settings
from tillroll.sources.tables import read_partitioned, write_partitioned


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``batch_handler``. A restart may replay the last batch."""

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the handlers are batch jobs that need it for skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            batch_handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch_with_aqe),
        checkpoint,
        interval,
    )


def write_ledger_batch(
    batch_df: DataFrame, path: str, date_col: Column | str, batch_id: int
) -> DataFrame:
    """Write a micro-batch to the ledger, partitioned by the ``month`` of ``date_col``, and return the full ledger.

    The ledger is also partitioned by ``batch``, so a replayed batch overwrites its own earlier output.
    """
    entries_df = batch_df.withColumns(
        {
            "month": F.trunc(F.to_date(date_col), "month"),
            "batch": F.lit(batch_id).cast("bigint"),
        }
    )
    write_partitioned(entries_df, path, ["month", "batch"], replace=True)
    return read_partitioned(batch_df.sparkSession, path, entries_df.schema)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, however late the duplicates arrive. Rows with equal ``keys`` must be identical.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be shuffled to one task.
    Deduplicating within each Arrow batch first reduces this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def add_first_occurrence_rows(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row, flagged ``is_first`` and holding only ``keys``, for the first occurrence of each key.

    Counting the markers gives an exact distinct count, which streaming aggregations do not support. The state is one
    small entry per key, distributed across partitions, whereas a set per group would grow in a single partition.
    """
    first_occurrences_df = deduplicate_stream(stream_df.select(*keys), keys).withColumn(
        "is_first", F.lit(True)
    )
    return stream_df.withColumn("is_first", F.lit(False)).unionByName(
        first_occurrences_df, allowMissingColumns=True
    )

"""Streaming jobs that route storage notifications and register new partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.listings import PARTITION, filter_data_files
from tillroll.operators.notices import parse_notification_records, route_notifications
from tillroll.plans.catalog import PartitionCatalog
from tillroll.sources.tables import read_partitioned, watch_partitioned
from tillroll.streaming.common import (
    deduplicate_stream,
    start,
    start_foreach_batch,
    add_first_occurrence_rows,
)

QUEUE_SCHEMA = """event_id bigint, record_no int, sent_at timestamp_ntz, bucket_name string, object_key string,
                  payload string, route string"""


def start_routing(
    notices: DataFrame, queues: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate notifications by event ID and append each record to its work queue, ``queues/route=<job>``."""
    routed_df = route_notifications(deduplicate_stream(notices, ["event_id"]))
    return start(
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", queues),
        checkpoint,
        interval,
    )


def read_queues(spark: SparkSession, queues: str) -> DataFrame:
    """Read the committed entries from all queues. Filter by ``route`` to read a single queue."""
    return read_partitioned(spark, queues, QUEUE_SCHEMA)


def watch_queues(spark: SparkSession, queues: str) -> DataFrame:
    """Read the entries from all queues as a stream."""
    return watch_partitioned(spark, queues, StructType.fromDDL(QUEUE_SCHEMA), "route")


def start_registration(
    notices: DataFrame,
    catalog: PartitionCatalog,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Register the date partition of each data file in the notifications, and count distinct files per partition."""
    files_df = filter_data_files(parse_notification_records(notices)).filter(
        "bucket_name IS NOT NULL"
    )
    partitions_df = (
        add_first_occurrence_rows(
            files_df.select(*PARTITION, "object_key", "sent_at"),
            [*PARTITION, "object_key"],
        )
        .groupBy(*PARTITION)
        .agg(
            F.max("sent_at").alias("registered_at"),
            F.count_if("is_first").alias("announced_files"),
            F.min("sent_at").alias("first_announced_at"),
        )
    )
    return start_foreach_batch(
        partitions_df,
        lambda batch_df, _: catalog.announce(batch_df),
        checkpoint,
        interval,
    )

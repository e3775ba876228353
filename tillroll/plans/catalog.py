"""Catalog of the known daily partitions in each bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import extract_month_from_name
from tillroll.operators.listings import PARTITION, detect_partition_changes
from tillroll.runtime import materialize
from tillroll.sources.store import PartitionedTable

SCHEMA = """bucket_name string, dt string, registered_at timestamp_ntz, is_new boolean, announced_files bigint,
            first_announced_at timestamp_ntz"""


class PartitionCatalog:
    """A persistent partition catalog updated from object listings and notifications.

    ``is_new`` indicates that a partition was absent from the imported catalog. Entries are merged using only min and
    max aggregations, so updates are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = PartitionedTable(
            spark, path, SCHEMA, {"month": extract_month_from_name("dt")}
        )

    def read(self) -> DataFrame:
        return self._store.read()

    def import_known(self, known: DataFrame) -> None:
        """Import an existing catalog with ``bucket_name``, ``dt`` and ``registered_at`` columns."""
        self._register(known, "registered_at", is_new=False)

    def refresh(self, listing: DataFrame) -> DataFrame:
        """Register new or changed partitions from a listing and return the ``detect_partition_changes`` result.

        A partition is registered as of its newest file, so a file that the listing just missed counts as new next time.
        """
        self._store.recover()
        changes = materialize(detect_partition_changes(listing, self.read()))
        self._register(
            changes.filter("action IN ('added', 'refreshed')"),
            "newest_file_at",
            is_new=True,
        )
        return changes

    def announce(self, partitions: DataFrame) -> None:
        """Upsert partitions from their cumulative ``announced_files``, ``first_announced_at`` and ``registered_at``."""
        self._store.merge(partitions.withColumn("is_new", F.lit(True)), _merge_entries)

    def _register(
        self, partitions: DataFrame, timestamp_column: str, is_new: bool
    ) -> None:
        entries = partitions.selectExpr(
            *PARTITION,
            f"{timestamp_column} AS registered_at",
            f"{is_new} AS is_new",
            "0L AS announced_files",
            "cast(NULL AS timestamp_ntz) AS first_announced_at",
        )
        self._store.merge(entries, _merge_entries)


def _merge_entries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy(*PARTITION)
        .agg(
            F.max("registered_at").alias("registered_at"),
            F.bool_and("is_new").alias("is_new"),
            F.max("announced_files").alias("announced_files"),
            F.min("first_announced_at").alias("first_announced_at"),
        )
    )


def run_catalog_refresh(
    listing: DataFrame, path: str, known: DataFrame | None = None
) -> DataFrame:
    """Import ``known`` if given, merge the listing into the catalog at ``path``, and return the changes."""
    catalog = PartitionCatalog(listing.sparkSession, path)
    if known is not None:
        catalog.import_known(known)
    return catalog.refresh(listing)

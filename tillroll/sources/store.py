"""Upserts into a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import get_latest_records
from tillroll.runtime import materialize
from tillroll.sources.folders import Folder
from tillroll.sources.tables import read_partitioned, write_partitioned

_BACKUPS_DIR = "_backups"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table whose updates rewrite only the affected partitions.

    Spark's partition overwrite is not atomic: it deletes the old partition and then moves the new one into place.
    To prevent data loss, partitions are backed up first, and the next update starts by restoring any leftover backup.

    Attributes:
        schema: the stored columns, as DDL.
        partitions: the partition column names and the expressions that derive them, in directory order.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: Mapping[str, Column]

    def read(self) -> DataFrame:
        return self._read_placed().drop(*self.partitions)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> None:
        """Upsert rows, keeping existing rows that are newer. ``keys`` must be unique and determine the partition."""

        def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("_arrived", F.lit(False)).unionByName(
                incoming_df.withColumn("_arrived", F.lit(True))
            )
            return get_latest_records(combined_df, keys, [*newest_by, "_arrived"]).drop(
                "_arrived"
            )

        self.merge(df, merge_latest)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, df)``, or write ``df`` to an empty table."""
        self.recover()
        if not self._folder.names(f"{next(iter(self.partitions))}=*"):
            self._replace(df)
            return
        df = materialize(df)
        self.rewrite(
            self.partitions_of(df), lambda existing_df: merge_fn(existing_df, df)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the relative partition paths for the rows in ``df``, such as ``month=2024-03``."""
        return {
            name
            for (name,) in self._placed(df)
            .select(self._folder_name())
            .distinct()
            .collect()
        }

    def rewrite(
        self,
        partitions: Collection[str],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with ``transform_fn(existing_df)``, which must return at least one row for each."""
        if not partitions:
            return
        existing_partitions = [
            name for name in partitions if (self._folder / name).exists()
        ]
        existing_df = (
            self._read_placed()
            .filter(self._folder_name().isin(existing_partitions))
            .drop(*self.partitions)
        )
        if not existing_partitions:
            self._replace(transform_fn(existing_df))
            return
        with (self._folder / _BACKUPS_DIR).new_stage() as backup:
            existing_df.write.parquet(backup.path)
            backup.mark("_COMPLETE")
            self._replace(
                transform_fn(read_partitioned(self.spark, backup.path, self.schema))
            )
            backup.mark("_OBSOLETE")

    def recover(self) -> None:
        """Roll back any interrupted update. The job reapplies it on restart."""
        for backup in (self._folder / _BACKUPS_DIR).unfinished_stages():
            self._replace(read_partitioned(self.spark, backup.path, self.schema))
            backup.mark("_OBSOLETE")

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _folder_name(self) -> Column:
        return F.format_string(
            "/".join(f"{name}=%s" for name in self.partitions), *self.partitions
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr.cast("string") for name, expr in self.partitions.items()}
        )

    def _read_placed(self) -> DataFrame:
        schema = ", ".join(
            [self.schema, *(f"{name} string" for name in self.partitions)]
        )
        return read_partitioned(self.spark, self.path, schema)

    def _replace(self, df: DataFrame) -> None:
        write_partitioned(
            self._placed(df), self.path, list(self.partitions), replace=True
        )

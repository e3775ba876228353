"""The sales table, partitioned by date into ``dt=yyyy-MM-dd`` directories."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import is_in_dates
from tillroll.operators.frames import as_lookup
from tillroll.runtime import get_target_task_count, materialize
from tillroll.sources.files import list_files
from tillroll.sources.folders import Folder
from tillroll.sources.tables import (
    READ_OPTIONS,
    create_partition_writer,
    read_partitioned,
    watch_partitioned,
    write_partitioned,
)

_COMPACTIONS_DIR = "_compactions"
_DATE_PARTITION_GLOB = "dt=[0-9][0-9][0-9][0-9]-[0-9]*-[0-9]*"


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


@contextmanager
def scratch_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table from the catalog on exit. Its data files are not deleted."""
    name = f"sales_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass
class SalesTable:
    """A table partitioned by the date column ``dt``, stored as Parquet or as CSV with a header.

    Attributes:
        name: the catalog table name. Each append registers its partitions there. None skips registration.
        schema: the table schema. Defaults to that of the first append, or is inferred from the files (Parquet only).
    """

    spark: SparkSession
    path: str
    name: str | None = None
    file_format: str = "parquet"
    schema: StructType | None = None

    def __post_init__(self) -> None:
        if self.file_format not in READ_OPTIONS:
            raise ValueError(
                f"Unknown storage format {self.file_format!r}; use {' or '.join(READ_OPTIONS)}."
            )

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, self.schema, self.file_format)

    def watch(self) -> DataFrame:
        """Read the table as a stream. Do not compact a streamed table, as rewritten files are read as new data."""
        return watch_partitioned(
            self.spark,
            self.path,
            self.schema or self.read().schema,
            "dt",
            self.file_format,
        )

    def day_names(self) -> list[str]:
        """Return the ``dt`` partition values, using a single listing of the table's root directory."""
        return [
            name.removeprefix("dt=")
            for name in Folder(self.spark, self.path).names(_DATE_PARTITION_GLOB)
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions, preserving existing rows."""
        self._finish_compaction()
        self.schema = self.schema or df.schema
        write_partitioned(
            df.select(*self.schema.names),
            self.path,
            ["dt"],
            file_format=self.file_format,
        )
        if self.name:
            self.register()

    def append_missing(
        self, df: DataFrame, keys: Sequence[str], is_stored: bool = False
    ) -> None:
        """Append the rows whose ``keys`` are not already in their date partition.

        This is idempotent, and retrying a partial append writes only the remaining rows. The check reads only the
        key columns of the affected partitions. ``df`` is materialized for the check unless ``is_stored`` is set.
        """
        self.schema = self.schema or df.schema
        if Folder(self.spark, self.path).exists():
            self._finish_compaction()
            df = df if is_stored else materialize(df)
            dates = [row.dt for row in df.select("dt").distinct().collect()]
            df = df.join(
                self.read().filter(is_in_dates("dt", dates)), ["dt", *keys], "left_anti"
            )
        self.append(df)

    def register(self) -> None:
        """Create the catalog table if it does not exist, and add any unregistered partitions."""
        fields = (self.schema or self.read().schema).fields
        columns_sql = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in fields
        )
        options = {
            **READ_OPTIONS[self.file_format],
            "path": Folder(self.spark, self.path).qualified,
        }
        options_sql = ", ".join(
            f"{key} {_quote_sql_literal(value)}" for key, value in options.items()
        )
        table = f"IDENTIFIER({_quote_sql_literal(self.name)})"
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} ({columns_sql})
                USING {self.file_format} OPTIONS ({options_sql}) PARTITIONED BY (dt)""")
        registered_dates = {
            name.removeprefix("dt=")
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if partitions_sql := " ".join(
            f"PARTITION (dt = {_quote_sql_literal(dt)})"
            for dt in self.day_names()
            if dt not in registered_dates
        ):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions_sql}")
        self.spark.catalog.refreshTable(self.name)

    def file_counts(self) -> DataFrame:
        """Return the number of data ``files`` in each date partition."""
        dt_col = (
            F.regexp_extract("object_key", "^dt=([^/]+)/[^/._][^/]*$", 1)
            .try_cast("date")
            .alias("dt")
        )
        return (
            list_files(self.spark, self.path)
            .select(dt_col)
            .dropna()
            .groupBy("dt")
            .agg(F.count("*").alias("files"))
        )

    def compact(self, max_rows: int) -> list[date]:
        """Compact each partition into the fewest files of at most ``max_rows`` rows, and return the rewritten dates.

        The affected partitions are backed up first. Spark overwrites a partition only after all new files are written.
        If the overwrite is interrupted, the next compaction or append restores the partitions from the backup.
        """
        if max_rows < 1:
            raise ValueError("A file needs room for at least one row.")
        self._finish_compaction()
        df = self.read()
        file_row_counts_df = df.groupBy("dt", "_metadata.file_path").count()
        partition_stats_df = file_row_counts_df.groupBy("dt").agg(
            F.sum("count").alias("total"), F.max("count").alias("largest")
        )
        needs_compaction = (
            f"largest > {max_rows:d} OR (files - 1) * {max_rows:d} >= total"
        )
        to_compact_df = partition_stats_df.join(self.file_counts(), "dt").filter(
            needs_compaction
        )
        dates = sorted(dt for (dt,) in to_compact_df.select("dt").collect())
        if dates:
            with (
                Folder(self.spark, self.path) / _COMPACTIONS_DIR
            ).new_stage() as backup:
                df.filter(is_in_dates("dt", dates)).sortWithinPartitions(
                    "dt"
                ).write.parquet(backup.path)
                backup.mark("_COMPLETE")
                self._write_full_files(self.spark.read.parquet(backup.path), max_rows)
                backup.mark("_OBSOLETE")
        if self.name:
            self.register()
        return dates

    def _write_full_files(self, backup_df: DataFrame, max_rows: int) -> None:
        """Number each date's rows and rewrite them in files of ``max_rows``. Backup files must be sorted by ``dt``."""
        indexed_df = backup_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
        )
        file_stats_df = indexed_df.groupBy("dt", "_file").agg(
            F.count("*").alias("rows"), F.max("_index").alias("last")
        )
        row_offset = (
            F.sum("rows").over(Window.partitionBy("dt").orderBy("_file"))
            - F.col("last")
            - 1
        )
        with_offsets_df = indexed_df.join(
            as_lookup(file_stats_df.select("dt", "_file", row_offset.alias("_shift"))),
            ["dt", "_file"],
        )
        repartitioned_df = with_offsets_df.repartition(
            get_target_task_count(self.spark),
            "dt",
            F.expr(f"(_index + _shift) div {max_rows:d}"),
        )
        writer = create_partition_writer(
            repartitioned_df.select(*backup_df.columns),
            ["dt"],
            replace=True,
            file_format=self.file_format,
        )
        writer.option("maxRecordsPerFile", max_rows).save(self.path)

    def _finish_compaction(self) -> None:
        for backup in (
            Folder(self.spark, self.path) / _COMPACTIONS_DIR
        ).unfinished_stages():
            write_partitioned(
                self.spark.read.parquet(backup.path),
                self.path,
                ["dt"],
                True,
                self.file_format,
            )
            backup.mark("_OBSOLETE")

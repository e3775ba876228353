"""Export job that writes cleaned sales as one CSV file, with a header, per upload and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import cleaned_key
from tillroll.operators.cleaning import Layout
from tillroll.operators.csv_export import (
    DAY_FILE_KEYS,
    format_csv_line,
    summarize_day_files,
)
from tillroll.operators.csv_uploads import clean_records
from tillroll.plans.ingest import UploadLog
from tillroll.runtime import materialize
from tillroll.sources.files import locate_files, load_file_contents, write_files
from tillroll.sources.tables import read_partitioned, write_partitioned

MANIFEST_SCHEMA = (
    "file_id bigint, dt date, cleaned_key string, row_count bigint, path string"
)
# Maximum file name length supported by all common file systems.
_MAX_NAME_BYTES = 255


class CsvExport:
    """Exports CSV files to ``dt=`` partitions and maintains their ``manifest`` and the upload ``log``.

    Each file is written to its lineage key (``cleaned_key``). If that key belongs to another upload or is not a valid
    file name, the upload's ID replaces its name. The manifest's ``path`` records the actual location. Paths are saved
    first and statuses last, so retrying an interrupted run writes the same files.
    """

    def __init__(
        self, spark: SparkSession, output: str, date_patterns: Sequence[str] = ()
    ) -> None:
        self.log = UploadLog(spark, output)
        self._spark = spark
        self._output = output
        self._layout = Layout(date_patterns=tuple(date_patterns))

    def export(self, files: DataFrame) -> None:
        """Validate, clean and write the uploads that have no status yet."""
        self.log.process(files, self._write)

    def manifest(self) -> DataFrame:
        return read_partitioned(
            self._spark, f"{self._output}/manifest", MANIFEST_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the manifest with each file's ``content`` in place of its path."""
        return load_file_contents(
            locate_files(self.manifest(), self._output)
        ).withColumnRenamed("body", "content")

    def _write(self, chunks: DataFrame) -> None:
        records = materialize(clean_records(chunks, self._layout, also=["columns"]))
        day_files = materialize(summarize_day_files(records))
        self._assign_paths(
            day_files.join(self.manifest(), list(DAY_FILE_KEYS), "left_anti")
        )
        files_with_paths = day_files.select(
            *DAY_FILE_KEYS, "first_row_no", "has_times"
        ).join(self.manifest(), list(DAY_FILE_KEYS))
        lines = records.join(files_with_paths.hint("merge"), list(DAY_FILE_KEYS))
        write_files(
            lines.withColumns({"object_key": F.col("path"), "body": format_csv_line()}),
            self._output,
            order="row_no",
        )

    def _assign_paths(self, day_files: DataFrame) -> None:
        key_owners = day_files.groupBy("cleaned_key").agg(
            F.min("file_id").alias("owner")
        )
        files_with_owners = day_files.join(
            key_owners.join(self.manifest(), "cleaned_key", "left_anti"),
            "cleaned_key",
            "left",
        )
        file_name = F.substring_index("cleaned_key", "/", -1)
        is_valid_name = (
            F.octet_length(file_name) <= _MAX_NAME_BYTES
        ) & ~file_name.contains("\0")
        can_use_key = is_valid_name & (F.col("owner") == F.col("file_id"))
        fallback_path = cleaned_key(
            F.format_string("#%d.csv", "file_id"), F.col("uploaded_at"), F.col("dt")
        )
        path = (
            F.when(can_use_key, F.col("cleaned_key"))
            .otherwise(fallback_path)
            .alias("path")
        )
        entries = files_with_owners.select(
            *DAY_FILE_KEYS, "cleaned_key", "row_count", path
        )
        write_partitioned(entries, f"{self._output}/manifest", by=[])

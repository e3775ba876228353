"""File listings for store uploads and model-generated insights. Jobs read only the files they have not yet processed.

A file is identified by its object key, modification time and size, so a re-uploaded file gets a new ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import INSIGHT_FOLDER
from tillroll.runtime import CSV_BLOCK_BYTES
from tillroll.sources.files import list_files, load_file_contents, watch_files

_VERSION_COLUMNS = ("object_key", "last_modified", "size_bytes")


def _select_upload_columns(files_df: DataFrame) -> DataFrame:
    uploaded_at = F.col("last_modified").alias("uploaded_at")
    return files_df.select(
        F.xxhash64(*_VERSION_COLUMNS).alias("file_id"),
        "object_key",
        uploaded_at,
        "file",
    )


def _select_insight_columns(files_df: DataFrame, bucket_name: str) -> DataFrame:
    return files_df.select(
        F.xxhash64(F.lit(bucket_name), *_VERSION_COLUMNS).alias("version_id"),
        F.lit(bucket_name).alias("bucket_name"),
        "object_key",
        F.col("last_modified").alias("written_at"),
        "file",
    )


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list all files under ``path``, regardless of name, size or age."""
    return _select_upload_columns(list_files(spark, path))


def watch_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream in which each micro-batch is a new ``list_uploads`` snapshot."""
    return _select_upload_columns(watch_files(spark, path))


def load_upload_contents(files_df: DataFrame) -> DataFrame:
    """Load the contents of each listed upload into ``body``, splitting large files into blocks."""
    return load_file_contents(files_df, CSV_BLOCK_BYTES.of(files_df.sparkSession))


def list_insight_files(
    spark: SparkSession, bucket_path: str, bucket_name: str
) -> DataFrame:
    """List the insight files under ``bucket_path``, one row per file."""
    return _select_insight_columns(
        list_files(spark, bucket_path, INSIGHT_FOLDER), bucket_name
    )


def read_insight_files(
    spark: SparkSession, bucket_path: str, bucket_name: str
) -> DataFrame:
    """Return the ``list_insight_files`` listing with each file's contents in ``body``."""
    return load_file_contents(list_insight_files(spark, bucket_path, bucket_name))


def watch_insight_files(
    spark: SparkSession, bucket_path: str, bucket_name: str
) -> DataFrame:
    """Return a stream in which each micro-batch is a new ``list_insight_files`` snapshot."""
    return _select_insight_columns(
        watch_files(spark, bucket_path, INSIGHT_FOLDER), bucket_name
    )

"""Input table schemas and readers, and I/O helpers for partitioned datasets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.runtime import get_target_task_count, session_settings
from tillroll.sources.folders import Folder

SCHEMAS = {
    "sales_history": """
        source_file string, loaded_at timestamp_ntz, dt string, sold_at timestamp_ntz,
        product_id bigint, store_id bigint, city_id bigint, city string, quantity double, sale_amount decimal(18,2),
        discount double, holiday_flag double, precpt double, avg_temperature double""",
    "upload_rows": """
        source_file string, row_no bigint, dt string, product_id string, store_id string, city_id string,
        city string, channel string, quantity string, sale_amount string, discount string, holiday_flag string,
        precpt string, avg_temperature string, hours_sale string, hours_stock_status string""",
    "upload_files": "file_id bigint, object_key string, uploaded_at timestamp_ntz, body string",
    "bucket_objects": "bucket_name string, object_key string, size_bytes bigint, last_modified timestamp_ntz",
    "catalog_partitions": "bucket_name string, dt string, registered_at timestamp_ntz",
    "storage_events": "event_id bigint, sent_at timestamp_ntz, payload string",
    "insight_files": "version_id bigint, bucket_name string, object_key string, written_at timestamp_ntz, body string",
    "model_calls": """
        call_id bigint, run_id bigint, bucket_name string, report_type string, report_date string, model_rank int,
        called_at timestamp_ntz, error_text string, response string""",
}
SCHEMAS |= {
    "intake_objects": SCHEMAS["bucket_objects"],
    "intake_events": SCHEMAS["storage_events"],
}

# Options that let each storage format round-trip values losslessly. CSV writes null as an empty field and an empty
# string as "", and the reader can distinguish them only if nullValue is set to a different token.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS | {"nullValue": "\uffff"}}

# By default, Spark's file stream source ignores files over a week older than the latest file seen (maxFileAge).
_UNLIMITED_FILE_AGE = "3650000d"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def watch_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a directory using the named input table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def watch_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the rows appended to a dataset partitioned ``by`` a single column.

    Spark infers partition columns when a stream starts and finds none in an empty directory, so the partition value
    is parsed from each file's path instead.
    """
    Folder(spark, path).create()
    reader = spark.readStream.format(file_format).schema(
        StructType([field for field in schema if field.name != by])
    )
    stream_df = reader.options(
        **READ_OPTIONS[file_format],
        maxFileAge=_UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    ).load(path)
    partition_value = F.regexp_extract(
        "_metadata.file_path", f"/{by}=([^/]+)/[^/]+$", 1
    )
    return stream_df.withColumn(by, partition_value.try_cast(schema[by].dataType))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core. Spark's default is one task per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a partitioned dataset. Return an empty DataFrame if a schema is given and the path does not exist."""
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    if schema is not None:
        if not Folder(spark, path).exists():
            row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return (
                spark.range(0)
                .select(F.lit(None).cast(row_type).alias("row"))
                .select("row.*")
                .limit(0)
            )
        reader = reader.schema(schema)
    with limit_listing_parallelism(spark):
        return reader.load(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    replace: bool = False,
    file_format: str = "parquet",
) -> None:
    """Append rows to their partitions, or overwrite only those partitions if ``replace`` is set.

    Rebalancing produces one file for a typical partition and splits a skewed one across tasks according to its size.
    """
    spark = df.sparkSession
    writer = create_partition_writer(
        df.hint("rebalance", get_target_task_count(spark), *by),
        by,
        replace,
        file_format,
    )
    with session_settings(spark, _get_write_partition_size_conf(spark)):
        writer.save(path)


def create_partition_writer(
    df: DataFrame, by: Sequence[str], replace: bool, file_format: str
) -> DataFrameWriter:
    """Build the writer used by ``write_partitioned``. Assumes ``df`` is already repartitioned for the write."""
    return (
        df.write.format(file_format)
        .partitionBy(*by)
        .mode("overwrite" if replace else "append")
        .options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS[file_format])
        # By default Hadoop stages all appends under one attempt ID, which would commit a killed job's leftover files.
        .option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
    )


def _get_write_partition_size_conf(spark: SparkSession) -> dict[str, str]:
    """Return AQE settings that favor large files on large clusters and parallelism over file size on small ones."""
    target_size_mb = min(max(2 * spark.sparkContext.defaultParallelism, 16), 256)
    return {
        _ADVISORY_PARTITION_SIZE_KEY: spark.conf.get(
            _ADVISORY_PARTITION_SIZE_KEY, f"{target_size_mb}m"
        ),
        _MIN_PARTITION_SIZE_KEY: "4k",
    }

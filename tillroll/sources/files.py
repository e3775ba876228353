"""Read and write whole files as DataFrame rows. A file's ``object_key`` is its path relative to the base directory.

Directory listing and file I/O run on the executors. Spark's built-in file sources are unsuitable: they collect all
paths on the driver, skip empty files and names that start with ``_`` or ``.``, and don't detect overwritten files.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import batched, groupby

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sources.folders import Folder

# Identifies one version of a file. During listing, a null size marks a directory that has yet to be expanded.
_FILE_ARROW_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "key": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us"),
    }
)
_FILE_SPARK_SCHEMA = from_arrow_schema(_FILE_ARROW_SCHEMA, prefer_timestamp_ntz=True)
# Number of directory levels to expand and repartition before each task lists its directories recursively.
_LISTING_FANOUT_DEPTH = 2
_TEMP_FILE_PREFIX = ".tillroll-draft-"
_BATCH_BYTES = 16 * 2**20


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _get_file_version(info: FileInfo) -> dict:
    if info.type != FileType.File:
        return {"size": None, "modified": None}
    return {
        "size": info.size,
        "modified": datetime(1970, 1, 1)
        + timedelta(microseconds=info.mtime_ns // 1000),
    }


def _list_files_per_tick(ticks_df: DataFrame, base_dir: str, prefix: str) -> DataFrame:
    """List the files under ``base_dir/prefix`` once for each row of ``ticks_df``."""
    uri = Folder(ticks_df.sparkSession, base_dir).uri
    num_cores = ticks_df.sparkSession.sparkContext.defaultParallelism

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = _file_system(uri)
            key_offset = len(root.rstrip("/")) + 1
            for batch in batches:
                yield batch.filter(batch["size"].is_valid()).cast(_FILE_ARROW_SCHEMA)
                for key in batch["key"].filter(batch["size"].is_null()).to_pylist():
                    file_infos = file_system.get_file_info(
                        FileSelector(posixpath.join(root, key), bool(key), recursive)
                    )
                    file_types = (
                        (FileType.File,)
                        if recursive
                        else (FileType.File, FileType.Directory)
                    )
                    matches = (
                        info
                        for info in file_infos
                        if info.type in file_types
                        and not info.base_name.startswith(_TEMP_FILE_PREFIX)
                    )
                    for chunk in batched(matches, 10_000):
                        rows = [
                            {
                                "folder": uri,
                                "key": info.path[key_offset:],
                                **_get_file_version(info),
                            }
                            for info in chunk
                        ]
                        yield pa.RecordBatch.from_pylist(rows, _FILE_ARROW_SCHEMA)

        return entries_df.mapInArrow(list_partition, _FILE_SPARK_SCHEMA)

    root_entry = F.struct(
        F.lit(uri), F.lit(prefix.strip("/")), F.lit(None), F.lit(None)
    ).cast(_FILE_SPARK_SCHEMA)
    entries_df = ticks_df.select(root_entry.alias("top")).select("top.*")
    for _ in range(_LISTING_FANOUT_DEPTH):
        entries_df = expand_directories(entries_df, recursive=False).repartition(
            num_cores, "key"
        )
    return expand_directories(entries_df, recursive=True).selectExpr(
        "key AS object_key",
        "size AS size_bytes",
        "modified AS last_modified",
        "struct(*) AS file",
    )


def list_files(spark: SparkSession, base_dir: str, prefix: str = "") -> DataFrame:
    """Recursively list the files under ``base_dir/prefix``.

    Each row has ``object_key``, ``size_bytes``, ``last_modified`` and a ``file`` struct used to open the file.
    """
    return _list_files_per_tick(spark.range(1, numPartitions=1), base_dir, prefix)


def watch_files(spark: SparkSession, base_dir: str, prefix: str = "") -> DataFrame:
    """Return a stream in which every micro-batch is a fresh ``list_files`` snapshot.

    The consumer deduplicates by key, modification time and size, so there is no maximum file age and an overwritten
    file counts as new.
    """
    ticks_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _list_files_per_tick(ticks_df, base_dir, prefix)


def locate_files(manifest_df: DataFrame, base_dir: str) -> DataFrame:
    """Replace each row's ``path``, relative to ``base_dir``, with a ``file`` struct holding its current metadata."""
    uri = Folder(manifest_df.sparkSession, base_dir).uri

    @F.arrow_udf(_FILE_SPARK_SCHEMA)
    def get_file_metadata(paths: pa.Array) -> pa.Array:
        (file_system, root), keys = _file_system(uri), paths.to_pylist()
        file_infos = file_system.get_file_info(
            [posixpath.join(root, key) for key in keys]
        )
        rows = [
            {"folder": uri, "key": key, **_get_file_version(info)}
            for key, info in zip(keys, file_infos)
        ]
        return pa.array(rows, pa.struct(_FILE_ARROW_SCHEMA))

    return manifest_df.withColumn("file", get_file_metadata("path")).drop("path")


def _read_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, end)``."""
    with io.BufferedReader(file) as reader:
        if start:
            reader.seek(start - 1)
            reader.readline()
        data = reader.read(max(end - reader.tell(), 0))
        return data + reader.readline() if data and not data.endswith(b"\n") else data


def load_file_contents(
    files_df: DataFrame, block_bytes: int | None = None
) -> DataFrame:
    """Replace the ``file`` column with the file's contents in ``body``, which is empty if no file was found.

    A DataFrame that already has a ``body`` column is returned unchanged.

    Files larger than ``block_bytes``, if given, are split into line-aligned blocks that separate tasks read.
    ``block_no`` is the zero-based block index, or null for an unsplit file, which is limited to 2 GiB. An unsplit file
    that has changed since it was listed is skipped until the next listing. A split file that changes fails the job.
    """
    if "body" in files_df.columns:
        return files_df

    def read_bodies(batch: pa.RecordBatch) -> Iterator[bytes | None]:
        for uri, rows in groupby(
            batch.select(["file", "block_no"]).to_pylist(),
            lambda row: row["file"]["folder"],
        ):
            file_system, root = _file_system(uri)
            for file, block_no in (row.values() for row in rows):
                path = posixpath.join(root, file["key"])
                is_unsplit = block_no is None
                byte_range = (
                    (0, file["size"])
                    if is_unsplit
                    else (block_no * block_bytes, (block_no + 1) * block_bytes)
                )
                try:
                    body = (
                        _read_lines(file_system.open_input_file(path), *byte_range)
                        if file["size"]
                        else b""
                    )
                except FileNotFoundError:
                    body = None
                is_unchanged = (
                    _get_file_version(file_system.get_file_info(path)).items()
                    <= file.items()
                )
                if not is_unsplit and not is_unchanged:
                    raise OSError(
                        f"{file['key']} changed while it was being read. Run the job again."
                    )
                yield body if is_unchanged else None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, body in enumerate(read_bodies(batch), 1):
                buffer.append(body)
                buffered_bytes += len(body or b"")
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(buffer) : end].append_column(
                        "body", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    block_numbers_sql = f"if(file.size > {block_bytes}, sequence(0, int((file.size - 1) div {block_bytes})), NULL)"
    blocks_df = files_df.selectExpr(
        "*",
        f"{f'explode_outer({block_numbers_sql})' if block_bytes else 'int(NULL)'} AS block_no",
    )
    return (
        blocks_df.repartition(
            files_df.sparkSession.sparkContext.defaultParallelism,
            "file.key",
            "block_no",
        )
        .mapInArrow(read_partition, f"{blocks_df.schema.toDDL()}, body binary")
        .where("body IS NOT NULL")
        .withColumn("body", F.col("body").cast("string"))
        .drop("file", *([] if block_bytes else ["block_no"]))
    )


def read_files(spark: SparkSession, base_dir: str, prefix: str = "") -> DataFrame:
    """List files as ``list_files`` does and load each file's contents into ``body``."""
    return load_file_contents(list_files(spark, base_dir, prefix))


def _resolve_path(root: str, key: str) -> str:
    if {"", ".", ".."} & set(key.split("/")):
        raise ValueError(
            f"The key {key!r} doesn't name a file inside the output folder."
        )
    return posixpath.join(root, key)


def write_files(files_df: DataFrame, base_dir: str, order: str | None = None) -> int:
    """Write each row's ``body`` to ``base_dir/object_key`` from the executors, and return the number of files.

    With ``order``, rows that share a key are sorted by that column and streamed into one file, which may be larger than
    memory. Each write is atomic and overwrites any file with the same key, so retries are idempotent.
    """
    uri = Folder(files_df.sparkSession, base_dir).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _file_system(uri)
        created_dirs, written_count = set(), 0
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, parts in (
            groupby(rows, lambda row: row[0])
            if order
            else ((row[0], [row]) for row in rows)
        ):
            parent, name = posixpath.split(_resolve_path(root, key))
            if parent not in created_dirs:
                file_system.create_dir(parent)
                created_dirs.add(parent)
            temp_path = f"{parent}/{_TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=2**16
            ) as stream:
                for _, body in parts:
                    stream.write(body or b"")
            file_system.move(temp_path, f"{parent}/{name}")
            written_count += 1
        yield pa.record_batch({"written": [written_count]})

    if order:
        files_df = files_df.repartition("object_key").sortWithinPartitions(
            F.xxhash64("object_key"), "object_key", order
        )
    counts_df = files_df.select("object_key", F.col("body").cast("binary")).mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def archive_files(files_df: DataFrame, base_dir: str, archive_prefix: str) -> int:
    """Move each ``object_key`` under ``base_dir/archive_prefix``, skipping missing files. Return the number moved."""
    uri = Folder(files_df.sparkSession, base_dir).uri

    def archive_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = _file_system(uri)
        for batch in batches:
            keys = batch["object_key"].to_pylist()
            file_infos = file_system.get_file_info(
                [_resolve_path(root, key) for key in keys]
            )
            existing_keys = [
                key for key, info in zip(keys, file_infos) if info.type == FileType.File
            ]
            for key in existing_keys:
                file_system.create_dir(
                    posixpath.dirname(
                        target := _resolve_path(root, f"{archive_prefix}/{key}")
                    )
                )
                file_system.move(_resolve_path(root, key), target)
            yield pa.record_batch({"moved": [len(existing_keys)]})

    return (
        files_df.select("object_key")
        .mapInArrow(archive_partition, "moved bigint")
        .agg(F.sum("moved"))
        .first()[0]
        or 0
    )

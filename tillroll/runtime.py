"""Spark session configuration, shared scratch directories and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class SizeThreshold(NamedTuple):
    """A session-configurable size at which jobs switch execution strategy. It never affects their results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of rows in an upload or bucket that a single task processes without splitting.
MAX_UNSPLIT_GROUP_ROWS = SizeThreshold("spark.tillroll.groups.maxWholeRows", 200_000)
# Maximum number of oversized groups that are listed by key and have their summaries broadcast.
MAX_LISTED_GROUPS = SizeThreshold("spark.tillroll.groups.maxListed", 1_000)
# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = SizeThreshold(
    "spark.tillroll.lookups.maxBroadcastBytes", 32 * 2**20
)
# CSV files beyond this size are parsed in blocks of about this size.
CSV_BLOCK_BYTES = SizeThreshold("spark.tillroll.csv.blockBytes", 4 * 2**20)


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the settings that the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as the jobs expect."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the shared directory. It is deleted when the application exits."""
    scratch_dir = Folder(
        spark, f"{get_shared_dir(spark)}/tillroll-{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Truncate the lineage of loop state between iterations by writing it to Parquet and reading it back.

    ``materialize`` preserves the optimiser's size estimate. Joins multiply estimates, so after ten iterations the
    estimate has millions of digits and query planning stalls. Reading from Parquet resets it to the actual size.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'pass')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_target_task_count(spark: SparkSession) -> int:
    """Return a task count that balances skewed work: eight per core, or the shuffle partition count if higher."""
    return max(
        8 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with too few splits to one partition per core, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

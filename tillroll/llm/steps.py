"""Split a job into checkpointed steps whose results survive executor loss."""

from __future__ import annotations

import pickle
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import MAX_BROADCAST_BYTES, checkpoint_iteration, session_settings

# Per-row memory overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def step_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the session settings for writing a step's result.

    Shuffle file cleanup is enabled because the files are no longer needed once the result is stored.
    """
    return session_settings(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": 8 * 2**20,
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to shared storage."""
    with step_settings(df.sparkSession):
        return checkpoint_iteration(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size fits the broadcast limit. Supports any column type."""
    (size_bytes,) = df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join. Broadcast it if small, otherwise use a sort-merge join with skew handling."""
    lookup = materialize(df)
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup.hint("merge")


class _CloudpickleWrapper(NamedTuple):
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors don't need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))

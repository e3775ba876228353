"""Rankings and running totals that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import prepend_hash_key, join_null_safe
from tillroll.runtime import materialize

DEFAULT_TOP_K = 10


def build_ranking_order(measure: str, key: str) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, then ``key`` ascending, nulls last in both."""
    # Comparing wide decimals allocates memory, so sort as doubles first, which resolves nearly every comparison.
    return [
        F.col(measure).cast("double").desc_nulls_last(),
        F.desc_nulls_last(measure),
        F.asc_nulls_last(key),
    ]


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    key: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*prepend_hash_key(*group_by)).orderBy(
            *build_ranking_order(measure, key)
        )
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    Range partitioning gives partitions of similar size regardless of group skew. Each partition computes a local
    running total, offset by the group's total in preceding partitions. Range boundaries come from sampling, so the
    partitions are materialised to ensure that a recomputed task sees the same ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_band", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*group_by, "_band")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_by,
            "_band",
            F.coalesce(F.sum("_weight").over(offset_window), F.lit(0)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned_df.withColumn(
        output_column, F.sum(weight).over(running_window)
    )
    return join_null_safe(
        local_totals, offsets.hint("shuffle_hash"), [*group_by, "_band"]
    ).select(
        *df.columns, (F.col(output_column) + F.col("_offset")).alias(output_column)
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return with_running_total(df, group_by, order_by, F.lit(1), output_column)

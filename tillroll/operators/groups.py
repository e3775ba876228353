"""Skew-aware per-group operations, for data where most uploads are small and a few are very large.

Groups are classified by row count. Regular groups are shuffled by key once, and every later step reuses that
partitioning. Oversized groups are never collected into a single task: they are processed in blocks and combined
through partial aggregates. Both paths produce the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import as_lookup, prepend_hash_key, join_null_safe
from tillroll.runtime import (
    MAX_LISTED_GROUPS,
    MAX_UNSPLIT_GROUP_ROWS,
    materialize,
    ensure_min_partitions,
)

# Row numbers are unique within a group, so a block holds at most 2**12 rows. Blocks are aggregated hierarchically,
# which keeps every window partition small however sparse the 64-bit row numbers are.
_BLOCK_BITS = (12, 17, 17)
# Below this size, the extra passes needed for splitting take longer than processing the group in one task.
_MIN_SPLIT_ROWS = 20_000
_NUM_SALTS = 1024


@dataclass(frozen=True)
class GroupPartitioning:
    """Partitioning strategy for the groups of a DataFrame.

    Attributes:
        key: the grouping column; never null.
        split: whether the groups are too large for a single task.
        few: whether the group count is known to be small enough to broadcast per-group aggregates.
    """

    key: str
    split: bool = False
    few: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the group key, with a single shuffle shared by all consumers of the result.

        Spark reuses a shuffle only when all consumers read the same columns. Observing a checksum of every column
        prevents it from pruning columns differently for each consumer. Split groups are returned unchanged.
        """
        if self.split:
            return df
        return df.repartition(self.key).observe(
            f"rows-{uuid.uuid4().hex}", F.bit_xor(F.xxhash64(*df.columns))
        )

    def attach(
        self, df: DataFrame, aggregates: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Left join per-group aggregates onto each row, using a broadcast or salted join for split groups."""
        join_keys = [self.key, *also_on]
        if not self.split:
            return df.join(aggregates.hint("shuffle_hash"), join_keys, "left")
        if self.few:
            return df.join(F.broadcast(aggregates), join_keys, "left")
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), _NUM_SALTS))
        replicated = aggregates.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        )
        return salted.join(
            replicated.hint("merge"), [*join_keys, "_salt"], "left"
        ).drop("_salt")


def split_by_size(
    df: DataFrame, key: str, size_expr: Column
) -> list[tuple[DataFrame, GroupPartitioning]]:
    """Split ``df`` into regular groups and oversized groups (if any), each paired with its partitioning.

    A group is oversized if the aggregate ``size_expr`` exceeds what fits in one task's memory, or one core's share.
    """
    spark = df.sparkSession
    max_unsplit_rows = MAX_UNSPLIT_GROUP_ROWS.of(spark)
    max_listed_groups = MAX_LISTED_GROUPS.of(spark)
    group_sizes = df.rollup(key).agg(size_expr.alias("_size"))
    largest_sizes = dict(
        map(tuple, group_sizes.orderBy(F.desc("_size")).take(max_listed_groups + 2))
    )
    size_per_core = largest_sizes.pop(None, 0) / spark.sparkContext.defaultParallelism
    threshold = min(max_unsplit_rows, max(size_per_core, _MIN_SPLIT_ROWS))

    oversized_keys = [
        group_key
        for group_key, group_size in largest_sizes.items()
        if group_size > threshold
    ]
    if not oversized_keys:
        return [(df, GroupPartitioning(key))]

    has_few_keys = len(oversized_keys) <= max_listed_groups
    if has_few_keys:
        is_oversized = F.col(key).isin(oversized_keys)
        regular = df.filter(~is_oversized)
        oversized = df.filter(is_oversized)
    else:
        key_lookup = as_lookup(
            group_sizes.filter(F.col("_size") > threshold).select(key).dropna()
        )
        regular = df.join(key_lookup, key, "left_anti")
        oversized = df.join(key_lookup, key, "left_semi")
    return [
        (regular, GroupPartitioning(key)),
        (oversized, GroupPartitioning(key, split=True, few=has_few_keys)),
    ]


def apply_per_group(
    df: DataFrame,
    key: str,
    func: Callable[[DataFrame, GroupPartitioning], DataFrame],
    columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` separately to the regular and oversized groups of ``df``, and union the results.

    If ``columns`` are given, ``func`` receives only those columns. They are computed once, before any shuffle.
    """
    results = []
    for subset, partitioning in split_by_size(df, key, F.count("*")):
        if columns:
            subset = ensure_min_partitions(subset).select(*columns)
            subset = materialize(subset) if partitioning.split else subset
        results.append(func(partitioning.arrange(subset), partitioning))
    return reduce(DataFrame.unionByName, results)


def forward_fill(
    df: DataFrame,
    partitioning: GroupPartitioning,
    column: str,
    order_by: str = "row_no",
) -> DataFrame:
    """Fill nulls in ``column`` with the previous non-null value in the group. Leading nulls remain null."""
    with_previous = _with_previous_value(
        df,
        partitioning.key,
        order_by,
        column,
        _BLOCK_BITS if partitioning.split else (),
    )
    return with_previous.withColumn(column, F.coalesce(column, "_above")).drop("_above")


def _with_previous_value(
    df: DataFrame, key: str, order_by: str, column: str, block_bits: Sequence[int]
) -> DataFrame:
    """Add ``_above``, the previous non-null value in the row's block, falling back to earlier blocks."""

    def previous_non_null(*partition_by: str) -> Column:
        window = Window.partitionBy(*prepend_hash_key(*partition_by)).orderBy(order_by)
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if not block_bits:
        return df.withColumn("_above", previous_non_null(key))

    block_key = f"_block_{len(block_bits)}"
    with_block = df.withColumn(
        block_key, F.shiftright(F.col(order_by).cast("bigint"), block_bits[0])
    )
    last_value = F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order_by)))
    last_per_block = materialize(
        with_block.groupBy(key, block_key).agg(last_value.alias(column))
    )
    carry_values = _with_previous_value(
        last_per_block, key, block_key, column, block_bits[1:]
    ).select(key, block_key, F.col("_above").alias("_carry"))
    return (
        with_block.join(carry_values.hint("shuffle_hash"), [key, block_key])
        .withColumn("_above", previous_non_null(key, block_key))
        .select(*df.columns, F.coalesce("_above", "_carry").alias("_above"))
    )


def deduplicate_keep_first(df: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row. Duplicates are combined map-side."""
    dedup_columns = [name for name in df.columns if name != order_by]
    return (
        df.groupBy(*dedup_columns)
        .agg(F.min(order_by).alias(order_by))
        .select(*df.columns)
    )


def with_first_occurrence(
    df: DataFrame,
    partitioning: GroupPartitioning,
    match_columns: Sequence[str],
    output_column: str,
    order_by: str = "row_no",
) -> DataFrame:
    """Add the minimum ``order_by`` among the group's rows with the same ``match_columns``, using null-safe equality."""
    group_keys = [partitioning.key, *match_columns]
    if not partitioning.split:
        return df.withColumn(
            output_column,
            F.min(order_by).over(Window.partitionBy(*prepend_hash_key(*group_keys))),
        )

    with_block = materialize(df).withColumn(
        "_block", F.shiftright(order_by, _BLOCK_BITS[0])
    )
    first_occurrences = (
        with_block.groupBy(*group_keys, "_block")
        .agg(F.min(order_by).alias(output_column))
        .withColumn(
            output_column,
            F.min(output_column).over(
                Window.partitionBy(*prepend_hash_key(*group_keys))
            ),
        )
    )
    return join_null_safe(
        with_block, first_occurrences.hint("shuffle_hash"), [*group_keys, "_block"]
    ).drop("_block")

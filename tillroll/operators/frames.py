"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField

from tillroll.runtime import MAX_BROADCAST_BYTES, materialize


def with_computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the expression
    in a generator prevents this.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def prepend_hash_key(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of ``keys`` to speed up sorting without changing the grouping.

    Spark's sort compares an eight-byte prefix of the first key and compares full rows only on a tie. File names and
    report types nearly always share that prefix; hashes don't.
    """
    return [F.xxhash64(*keys), *keys] if keys else []


def cast_decimals_to_doubles(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to doubles, as the last step before results are presented."""
    decimal_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan a DataFrame of numbers, dates, strings and numeric arrays to check if it is small enough to broadcast."""

    def build_size_sql(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return f"16L + coalesce(octet_length({field.name}), 0)"
        return (
            f"16L + 8L * coalesce(array_size({field.name}), 0)"
            if isinstance(field.dataType, ArrayType)
            else "16L"
        )

    (estimated_bytes,) = frame.selectExpr(
        f"coalesce(sum({' + '.join(map(build_size_sql, frame.schema))}), 0)"
    ).first()
    return estimated_bytes <= MAX_BROADCAST_BYTES.of(frame.sparkSession)


def as_lookup(frame: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join on potentially skewed keys.

    The table is broadcast if it is small enough. Otherwise, materializing it leaves a plain shuffle on both sides of
    the sort-merge join, which is the plan shape adaptive query execution needs to split skewed partitions.
    """
    materialized_df = materialize(frame)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def get_latest_records(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_by``. Each task shuffles only its own latest record per key."""
    value_columns = [name for name in frame.columns if name not in (*keys, *order_by)]
    latest_df = frame.groupBy(*prepend_hash_key(*keys)).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*frame.columns)


def concat_ordered(
    text: Column, order_by: Sequence[Column | str], separator: str
) -> Column:
    """Concatenate a group's strings, sorted by ``order_by``. The group must be small enough to fit in one value."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("_text"))))["_text"],
        separator,
    )

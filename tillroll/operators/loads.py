"""Handle uploads that were loaded more than once, and deduplicate sales across uploads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.conditions import nan_to_null
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.operators.frames import prepend_hash_key
from tillroll.runtime import MAX_BROADCAST_BYTES, materialize

LOAD_KEYS = ("source_file", "loaded_at")
# Broadcast size of one Bloom filter word and its index.
_WORD_BYTES = 32


def split_by_load_time(
    sales: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``sales`` into rows loaded before ``cutoff`` and rows loaded at or after it."""
    is_before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(cutoff)
    return sales.filter(is_before_cutoff), sales.filter(~is_before_cutoff)


def day_totals(sales: DataFrame) -> DataFrame:
    """Return the row count, load count and total sales for each ``dt``."""
    return sales.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*LOAD_KEYS).alias("load_count"),
        F.sum("sale_amount").alias("total_sales"),
    )


def summarize_superseded_loads(
    loaded_sales: DataFrame, retained_sales: DataFrame
) -> DataFrame:
    """Summarize each upload's loads, with the row counts and sales totals that were retained and removed."""
    loaded_totals = loaded_sales.groupBy("source_file").agg(
        F.expr("count(DISTINCT loaded_at) AS load_count"),
        F.expr("count(*) AS sent_rows"),
        F.expr("coalesce(sum(sale_amount), 0) AS sent_sales"),
    )
    retained_totals = retained_sales.groupBy("source_file").agg(
        F.expr("max(loaded_at) AS latest_loaded_at"),
        F.expr("count(*) AS kept_rows"),
        F.expr("coalesce(sum(sale_amount), 0) AS kept_sales"),
    )
    return loaded_totals.join(retained_totals, "source_file").selectExpr(
        "source_file",
        "load_count",
        "latest_loaded_at",
        "kept_rows",
        "sent_rows - kept_rows AS removed_rows",
        "kept_sales",
        "sent_sales - kept_sales AS removed_sales",
    )


def classify_loads(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per load of the uploads in ``incoming``, with ``has_arrived`` and ``is_latest`` flags."""
    incoming_loads = incoming.select(*LOAD_KEYS).distinct()
    existing_loads = (
        existing.select(*LOAD_KEYS)
        .distinct()
        .join(incoming_loads, "source_file", "left_semi")
    )
    loads = materialize(
        existing_loads.selectExpr("*", "false AS has_arrived")
        .union(incoming_loads.selectExpr("*", "true"))
        .groupBy(*LOAD_KEYS)
        .agg(F.bool_or("has_arrived").alias("has_arrived"))
    )
    latest_loads = loads.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"), F.lit(True).alias("is_latest")
    )
    return loads.join(latest_loads, list(LOAD_KEYS), "left").fillna(False, "is_latest")


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales across all loads, keeping each sale's earliest load and adding its ``copy_count``.

    NaN is treated as null, and negative zero as zero. Only duplicate candidates are shuffled as full rows, so
    ``sales`` is read more than once and must be deterministic.
    """
    value_columns = [name for name in sales.columns if name not in LOAD_KEYS]
    double_columns = [
        field.name for field in sales.schema if isinstance(field.dataType, DoubleType)
    ]
    unique, candidates = _split_duplicate_candidates(
        sales.withColumns({name: nan_to_null(name) + 0.0 for name in double_columns}),
        value_columns,
    )
    deduplicated = (
        candidates.groupBy(*prepend_hash_key(*value_columns))
        .agg(
            F.min(F.struct("loaded_at", "source_file")).alias("first"),
            F.count("*").alias("copy_count"),
        )
        .select("first.source_file", "first.loaded_at", *value_columns, "copy_count")
    )
    return deduplicated.unionByName(
        unique.withColumn("copy_count", F.lit(1).cast("bigint"))
    )


def _split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows known to be unique on ``keys`` and duplicate candidates. Only row hashes are shuffled.

    Repeated hashes are added to a Bloom filter sized to fit the broadcast limit: each sets three bits in one 64-bit
    word. Hash collisions or a saturated filter only cause false positives, where unique rows become candidates.
    """
    num_words = max(MAX_BROADCAST_BYTES.of(df.sparkSession) // _WORD_BYTES, 1)
    word_index = F.pmod(F.shiftright("_hash", 18), num_words)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed = hashed.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)

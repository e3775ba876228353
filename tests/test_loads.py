"""Tests for deduplicating sales across uploads."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import collect_sorted_rows
from tillroll.operators.loads import deduplicate_sales
from tillroll.runtime import MAX_BROADCAST_BYTES, session_settings


def make_sales_with_duplicates(spark, count):
    """Build sales with a 128-character pseudorandom note, duplicating every 50th row in an earlier upload."""
    sales_df = spark.range(count).selectExpr(
        "id AS product_id", "sha2(string(id), 512) AS note"
    )
    later_df = sales_df.selectExpr(
        "'a.csv' AS source_file",
        "timestamp_ntz'2024-02-01' AS loaded_at",
        "*",
        "0D AS discount",
    )
    earlier_df = sales_df.filter("product_id % 50 = 0").selectExpr(
        "'b.csv'", "timestamp_ntz'2024-01-01'", "*", "double('-0')"
    )
    return later_df.union(earlier_df)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 64, 0])
def test_deduplicates_regardless_of_filter_saturation(spark, broadcast_bytes):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        deduplicated_df = deduplicate_sales(make_sales_with_duplicates(spark, 2000))
    actual = collect_sorted_rows(
        deduplicated_df, "product_id", "source_file", "loaded_at", "copy_count"
    )
    expected_unique = ("a.csv", datetime(2024, 2, 1), 1)
    expected_duplicate = ("b.csv", datetime(2024, 1, 1), 2)
    assert actual == [
        (product_id, *(expected_unique if product_id % 50 else expected_duplicate))
        for product_id in range(2000)
    ]


def test_unique_sales_are_not_shuffled(spark, shuffled_bytes):
    assert (
        deduplicate_sales(make_sales_with_duplicates(spark, 50_000)).toArrow().num_rows
        == 50_000
    )
    assert 0 < shuffled_bytes() < 32 * 50_000

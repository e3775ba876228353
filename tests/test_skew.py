"""Tests for the helpers that distribute skewed groups across tasks, and the shared directory they rely on."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import read_visible_files, get_executed_plan, collect_sorted_rows
from tillroll.operators import frames
from tillroll.operators.groups import (
    forward_fill,
    apply_per_group,
    with_first_occurrence,
)
from tillroll.operators.ranking import with_running_total
from tillroll.runtime import (
    MAX_BROADCAST_BYTES,
    MAX_UNSPLIT_GROUP_ROWS,
    create_scratch_dir,
    session_settings,
    get_shared_dir,
)
from tillroll.sources.tables import write_partitioned

ROW_COUNT = 600_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with two thirds of its rows in group 0 and a mostly null ``value`` column."""
    with session_settings(
        spark,
        {
            MAX_UNSPLIT_GROUP_ROWS.key: 10_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield spark.range(ROW_COUNT).selectExpr(
            "if(id % 3 = 0, id % 100, 0) AS upload",
            "id AS row_no",
            "if(id % 70001 = 7, id, NULL) AS value",
        )


def max_rows_per_task(df):
    task_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("result")
    )
    return max(task.rows for task in task_stats_df.collect())


def assert_equal_and_balanced(actual_df, expected_df):
    assert actual_df.count() == ROW_COUNT
    assert actual_df.select(*expected_df.columns).exceptAll(expected_df).isEmpty()
    assert max_rows_per_task(actual_df) < ROW_COUNT / 3 < max_rows_per_task(expected_df)


def test_forward_fill_handles_skew(skewed):
    filled_df = apply_per_group(
        skewed.withColumn("result", F.col("value")),
        "upload",
        lambda *args: forward_fill(*args, "result"),
    )
    expected_col = F.last("value", ignorenulls=True).over(
        Window.partitionBy("upload").orderBy("row_no")
    )
    assert_equal_and_balanced(filled_df, skewed.withColumn("result", expected_col))


def test_first_occurrence_handles_skew(skewed):
    result_df = apply_per_group(
        skewed,
        "upload",
        lambda df, groups: with_first_occurrence(df, groups, ["value"], "result"),
    )
    assert_equal_and_balanced(
        result_df,
        skewed.withColumn(
            "result", F.min("row_no").over(Window.partitionBy("upload", "value"))
        ),
    )


def test_running_total_handles_skewed_null_key(skewed):
    df = skewed.withColumn("upload", F.nullif("upload", F.lit(0)))
    sort_order = F.desc("row_no")
    weight = F.col("row_no") % 5
    expected_col = F.sum(weight).over(Window.partitionBy("upload").orderBy(sort_order))
    assert_equal_and_balanced(
        with_running_total(df, ["upload"], [sort_order], weight, "result"),
        df.withColumn("result", expected_col),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}
    ):
        write_partitioned(skewed, str(tmp_path), ["upload"])
    skewed_file_count, *other_file_counts = (
        len(read_visible_files(tmp_path / f"upload={upload}")) for upload in range(100)
    )
    assert skewed_file_count > 2
    # The few keys that hash to the same shuffle partition as the skewed key are also split across files.
    assert other_file_counts.count(1) >= 95


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: 160}):
        small_join_df, large_join_df = (
            skewed.join(frames.as_lookup(spark.range(size).toDF("upload")), "upload")
            for size in (10, 11)
        )
    assert "BroadcastHashJoin" in get_executed_plan(small_join_df)
    assert "Broadcast" not in get_executed_plan(large_join_df)


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.sql("VALUES (NULL, 'a'), (1, 'b') AS t(key, text)")
    assert collect_sorted_rows(
        frames.join_null_safe(left_df, left_df.toDF("key", "other"), ["key"])
    ) == [(1, "b", "b"), (None, "a", "a")]


def test_scratch_dir_is_under_shared_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

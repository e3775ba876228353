"""Tests for table and file storage, with a focus on recovery from interrupted writes."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    read_visible_files,
    make_df,
    write_file,
    make_sale,
    stop_once,
    collect_sorted_rows,
)
from tillroll.operators.periods import filter_valid_dates
from tillroll.plans.catalog import PartitionCatalog, run_catalog_refresh
from tillroll.plans.compaction import run_compaction
from tillroll.plans.loading import LatestLoads, load_sales
from tillroll.runtime import materialize
from tillroll.sources.files import (
    list_files,
    load_file_contents,
    read_files,
    write_files,
)
from tillroll.sources.sales_table import SalesTable, scratch_table_name
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import read_table

ENTRIES_SCHEMA = "key int, version int, text string"


@pytest.fixture
def store(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path), ENTRIES_SCHEMA, {"parity": F.col("key") % 2}
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_sales_table_round_trip(spark, awkward_dir, tmp_path, file_format):
    sales_df = read_table(spark, awkward_dir, "sales_history")
    with scratch_table_name(spark) as table_name:
        table = SalesTable(spark, str(tmp_path / "sales"), table_name, file_format)
        for batch_df in (
            sales_df.filter("source_file < 'store_5'"),
            sales_df.filter("source_file >= 'store_5'"),
        ):
            load_sales(batch_df, table, str(tmp_path / "undated"))
            assert (
                filter_valid_dates(batch_df)
                .exceptAll(spark.table(table_name).select(*sales_df.columns))
                .isEmpty()
            )
        assert (
            spark.table(table_name)
            .select(*sales_df.columns)
            .exceptAll(filter_valid_dates(sales_df))
            .isEmpty()
        )
    assert (
        table.read().count() + spark.read.parquet(str(tmp_path / "undated")).count()
        == sales_df.count()
    )
    assert all(
        key.endswith(f".{file_format}")
        for key in read_visible_files(tmp_path / "sales/dt=2024-01-03")
    )


def test_rejects_unknown_storage_format(spark):
    with pytest.raises(ValueError, match="Unknown storage format"):
        SalesTable(spark, "anywhere", file_format="xlsx")


def test_upsert_preserves_newer_rows_and_unaffected_partitions(spark, store):
    store.upsert(
        make_df(spark, ENTRIES_SCHEMA, [(1, 5, "a"), (2, 5, "b"), (3, 5, "c")]),
        ["key"],
        ["version"],
    )
    even_partition_files = read_visible_files(f"{store.path}/parity=0")
    store.upsert(
        make_df(
            spark, ENTRIES_SCHEMA, [(1, 4, "older"), (3, 5, "again"), (5, 1, "new")]
        ),
        ["key"],
        ["version"],
    )
    store.upsert(make_df(spark, ENTRIES_SCHEMA, []), ["key"])
    assert collect_sorted_rows(store.read()) == [
        (1, 5, "a"),
        (2, 5, "b"),
        (3, 5, "again"),
        (5, 1, "new"),
    ]
    assert read_visible_files(f"{store.path}/parity=0") == even_partition_files


def test_upsert_recovers_partition_after_interrupted_swap(spark, store):
    store.upsert(make_df(spark, ENTRIES_SCHEMA, [(1, 1, "a"), (3, 1, "c")]), ["key"])
    update_df = make_df(spark, ENTRIES_SCHEMA, [(3, 2, "changed")])
    with stop_once(PartitionedTable, "_replace"):
        store.upsert(update_df, ["key"])
    shutil.rmtree(f"{store.path}/parity=1")

    store.upsert(update_df, ["key"])
    store.upsert(make_df(spark, ENTRIES_SCHEMA, [(2, 1, "b")]), ["key"])
    assert collect_sorted_rows(store.read()) == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 2, "changed"),
    ]


def load(source_file, month, *amounts):
    return [
        make_sale(
            "?", 1, amount, source_file=source_file, loaded_at=datetime(2024, month, 1)
        )
        for amount in amounts
    ]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_keeps_latest_load_regardless_of_arrival_order(spark, tmp_path, order):
    batches = [
        load("a", 1, 1, 2, 3),
        load("a", 2, 4) + load("b", 2, 5, 5),
        load("a", 3, 6, 6),
    ]
    table = LatestLoads(spark, str(tmp_path))
    for batch_index in (*order, order[0]):
        table.merge(make_df(spark, "sales_history", batches[batch_index]))
    assert collect_sorted_rows(table.read(), "source_file", "sale_amount") == [
        ("a", 6),
        ("a", 6),
        ("b", 5),
        ("b", 5),
    ]
    assert collect_sorted_rows(table.superseded()) == [
        ("a", datetime(2024, 1, 1)),
        ("a", datetime(2024, 2, 1)),
    ]


def test_merge_does_not_rewrite_unaffected_week_partitions(spark, tmp_path):
    table = LatestLoads(spark, str(tmp_path))
    table.merge(make_df(spark, "sales_history", load("a", 1, 1) + load("b", 2, 2)))
    january_files = read_visible_files(tmp_path / "load_week=2024-01-01")
    table.merge(make_df(spark, "sales_history", load("b", 3, 3)))
    assert (
        january_files
        and read_visible_files(tmp_path / "load_week=2024-01-01") == january_files
    )


def test_catalog_refresh_is_idempotent(spark, tmp_path):
    keys = [f"retail-cleaned-data/dt={day}/a.csv" for day in ("new", "grown")]
    objects_df = make_df(
        spark, "bucket_objects", [("b", key, 1, datetime(2024, 2, 1)) for key in keys]
    )
    registered_df = make_df(
        spark,
        "catalog_partitions",
        [("b", day, datetime(2024, 1, 1)) for day in ("grown", "gone")],
    )

    def refresh_catalog():
        return dict(
            collect_sorted_rows(
                run_catalog_refresh(objects_df, str(tmp_path), registered_df),
                "dt",
                "action",
            )
        )

    assert refresh_catalog() == {"new": "added", "grown": "refreshed", "gone": "empty"}
    assert refresh_catalog() == {
        "new": "unchanged",
        "grown": "unchanged",
        "gone": "empty",
    }
    catalog_df = PartitionCatalog(spark, str(tmp_path)).read()
    assert collect_sorted_rows(catalog_df, "dt", "is_new") == [
        ("gone", False),
        ("grown", False),
        ("new", True),
    ]


def test_file_round_trip_preserves_names_and_contents(spark, tmp_path):
    files = [
        (".a", "1"),
        ("_b/.c/_d/e/f", ""),
        ("a/dt=1/é +%20.csv.gz", "one\r\n"),
        ("b.json", "\ufeff😀"),
    ]
    bucket_dir = str(tmp_path / "bücket 1")
    assert (
        write_files(make_df(spark, "object_key string, body string", files), bucket_dir)
        == 4
    )
    assert (
        collect_sorted_rows(read_files(spark, bucket_dir), "object_key", "body")
        == files
    )
    listing_df = list_files(spark, bucket_dir)
    assert all(
        abs((row.last_modified.date() - date.today()).days) <= 1
        for row in listing_df.collect()
    )


def test_file_modified_after_listing_is_skipped_or_fails_multi_block_read(
    spark, tmp_path
):
    for name in "ab":
        write_file(tmp_path, name, b"one\ntwo\n")
    listing_df = materialize(list_files(spark, str(tmp_path)))
    write_file(tmp_path, "b", b"ten\nsix\n", datetime(2024, 5, 1))
    assert collect_sorted_rows(
        load_file_contents(listing_df), "object_key", "body"
    ) == [("a", "one\ntwo\n")]
    with pytest.raises(Exception, match="changed while it was being read"):
        load_file_contents(listing_df, block_bytes=4).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, file_format
):
    def make_daily_sales(day, count):
        return filter_valid_dates(
            make_df(
                spark,
                "sales_history",
                [make_sale(f"2024-04-0{day}", n % 2) for n in range(count)],
            )
        )

    with scratch_table_name(spark) as table_name:
        table = SalesTable(spark, str(tmp_path), table_name, file_format)
        for rows in (
            make_daily_sales(1, 4)
            .union(make_daily_sales(2, 9))
            .union(make_daily_sales(3, 2)),
            make_daily_sales(3, 2),
        ):
            table.append(rows)
        rows, already_compact_files = collect_sorted_rows(
            spark.table(table_name)
        ), read_visible_files(tmp_path / "dt=2024-04-01")
        with stop_once(SalesTable, "_write_full_files"):
            table.compact(4)
        shutil.rmtree(tmp_path / "dt=2024-04-02")

        assert collect_sorted_rows(
            run_compaction(table, 4), "dt", "row_count", "files_after"
        ) == [
            (date(2024, 4, day), row_count, file_count)
            for day, row_count, file_count in [(1, 4, 1), (2, 9, 3), (3, 4, 1)]
        ]
        assert (
            collect_sorted_rows(spark.table(table_name)) == rows
            and read_visible_files(tmp_path / "dt=2024-04-01") == already_compact_files
        )
        assert table.compact(4) == [] and table.compact(5) == [date(2024, 4, 2)]
        assert collect_sorted_rows(
            table.read().groupBy("_metadata.file_path").count(), "count"
        ) == [(4,), (4,), (4,), (5,)]


@pytest.mark.parametrize("key", ["../escaped", "a/../../escaped", "/"])
def test_write_files_rejects_path_traversal(spark, tmp_path, key):
    with pytest.raises(Exception, match="inside the output folder"):
        write_files(
            make_df(spark, "object_key string, body string", [(key, "x")]),
            str(tmp_path / "out"),
        )
    assert not read_visible_files(tmp_path)

"""Compaction job that merges the small files left in daily partitions by repeated appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime import materialize
from tillroll.sources.sales_table import SalesTable


def run_compaction(table: SalesTable, max_rows: int) -> DataFrame:
    """Compact a table and return each day's row count, load count, total sales and file counts before and after."""
    counts_before = materialize(table.file_counts().toDF("dt", "files_before"))
    table.compact(max_rows)
    sales_by_day = table.read().groupBy("dt")
    totals = sales_by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file", "loaded_at").alias("load_count"),
        F.sum("sale_amount").alias("total_sales"),
    )
    file_counts = counts_before.join(
        table.file_counts().toDF("dt", "files_after"), "dt", "right"
    ).fillna(0, "files_before")
    return totals.join(file_counts, "dt")

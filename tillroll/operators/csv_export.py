"""Serialize cleaned uploads to CSV, using each upload's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv import format_csv_record
from tillroll.functions.keys import cleaned_key
from tillroll.operators.cleaning import HOURLY_COLUMNS
from tillroll.operators.csv_parsing import FILE_COLUMNS

DAY_FILE_KEYS = ("file_id", "dt")


def summarize_day_files(records_df: DataFrame) -> DataFrame:
    """Return ``cleaned_key``, ``row_count`` and ``has_times`` per upload and day of ``clean_records`` output."""
    daily_df = records_df.groupBy(*FILE_COLUMNS, "dt").agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.expr("any(sold_at <> cast(dt AS timestamp_ntz)) AS has_times"),
    )
    return daily_df.withColumn(
        "cleaned_key",
        cleaned_key(F.col("object_key"), F.col("uploaded_at"), F.col("dt")),
    )


def format_csv_line() -> Column:
    """Format a ``clean_records`` row as a CSV line, prepending the header to each daily file's first row.

    The row must already be joined with its ``summarize_day_files`` summary.
    """
    names = F.array_except("columns", F.lit(list(HOURLY_COLUMNS)))
    formatted_date = F.when(
        F.col("has_times"), F.col("sold_at").cast("string")
    ).otherwise(F.col("dt").cast("string"))

    def format_cell(name: Column) -> Column:
        number, text = (
            F.get(f"{kind}s", F.array_position(f"{kind}_names", name) - 1)
            for kind in ("number", "text")
        )
        formatted_number = F.regexp_replace(
            F.format_string("%.2f", number + 0.0), "0$", ""
        )
        return (
            F.when(name == "date", formatted_date)
            .when(number.isNotNull(), formatted_number)
            .otherwise(F.coalesce(text, F.lit("")))
        )

    header = F.when(
        F.col("row_no") == F.col("first_row_no"), format_csv_record(names)
    ).otherwise("")
    return F.concat(header, format_csv_record(F.transform(names, format_cell)))

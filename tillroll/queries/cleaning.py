"""Queries for cleaning standard-layout uploads: the full pipeline and its individual steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_time
from tillroll.functions.numbers import to_number
from tillroll.operators import cleaning, outliers, quality
from tillroll.operators.cleaning import (
    NUMERIC_COLUMNS,
    ROW_KEY_COLUMNS,
    UPLOAD_COLUMN,
    get_column_name_at,
    build_numbers_array,
)
from tillroll.operators.groups import apply_per_group
from tillroll.operators.prediction import predict_amounts
from tillroll.operators.recleaning import repair_until_stable
from tillroll.runtime import create_scratch_dir, ensure_min_partitions
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.tables import read_partitioned, read_table, write_partitioned

_MEASURES = ("sale_amount", "quantity", "discount", "precpt", "avg_temperature")
_FENCES = ("value_count", "q1", "q3", "lower_fence", "upper_fence")


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_rows")


def clean_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shielded: Sequence[str] = (),
) -> DataFrame:
    """Clean uploads using per-upload statistics and write the cleaned rows partitioned by day."""
    cleaned_df = cleaning.clean_sales(
        _read_uploads(spark, data_dir), cleaning.STANDARD_LAYOUT.shielding(shielded)
    )
    table = SalesTable(
        spark, f"{output or create_scratch_dir(spark, 'cleaning')}/sales"
    )
    table.append_missing(cleaned_df, ROW_KEY_COLUMNS)
    return table.read().select(*cleaned_df.columns)


def clean_uploads_keep_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shielded: Sequence[str] = cleaning.ID_AND_FLAG_COLUMNS,
) -> DataFrame:
    """Clean uploads for reporting, excluding IDs and the holiday flag from outlier replacement and imputation."""
    return clean_uploads(spark, data_dir, output, shielded)


def parse_upload_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date in any supported format, returning null if it is unparseable."""
    return _read_uploads(spark, data_dir).select(
        *ROW_KEY_COLUMNS, parse_time("dt").alias("parsed_at")
    )


def forward_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or unparseable dates in row order within each upload."""
    return cleaning.fill_dates(_read_uploads(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert amounts and quantities to numbers and flag non-null values that fail to parse."""
    raw_amount = F.col("sale_amount")
    raw_quantity = F.col("quantity")
    parsed_amount = to_number(raw_amount)
    parsed_quantity = to_number(raw_quantity)
    return _read_uploads(spark, data_dir).select(
        *ROW_KEY_COLUMNS,
        parsed_amount.alias("sale_amount"),
        parsed_quantity.alias("quantity"),
        (parsed_amount.isNull() & raw_amount.isNotNull()).alias("amount_is_junk"),
        (parsed_quantity.isNull() & raw_quantity.isNotNull()).alias("quantity_is_junk"),
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, whitespace and missing values in the city and channel columns."""
    return _read_uploads(spark, data_dir).select(
        *ROW_KEY_COLUMNS, *cleaning.normalize_text_columns(cleaning.TEXT_COLUMNS)
    )


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for each numeric column per upload."""
    fences_df = apply_per_group(
        _read_uploads(spark, data_dir),
        UPLOAD_COLUMN,
        outliers.iqr_fences,
        [UPLOAD_COLUMN, build_numbers_array(NUMERIC_COLUMNS)],
    )
    return fences_df.select(
        UPLOAD_COLUMN, get_column_name_at(NUMERIC_COLUMNS), *_FENCES
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR fences in a single pass, without sorting each upload."""
    numeric_df = ensure_min_partitions(
        _read_uploads(spark, data_dir).select(UPLOAD_COLUMN, *NUMERIC_COLUMNS)
    )
    fences_df = outliers.approx_iqr_fences(
        numeric_df.select(UPLOAD_COLUMN, build_numbers_array(NUMERIC_COLUMNS)),
        UPLOAD_COLUMN,
        len(NUMERIC_COLUMNS),
    )
    return fences_df.select(
        UPLOAD_COLUMN, get_column_name_at(NUMERIC_COLUMNS), *_FENCES
    )


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every outlier with the value that would replace it."""
    outliers_df = apply_per_group(
        _read_uploads(spark, data_dir),
        UPLOAD_COLUMN,
        outliers.outlier_cells,
        [*ROW_KEY_COLUMNS, build_numbers_array(NUMERIC_COLUMNS)],
    )
    return outliers_df.select(
        *ROW_KEY_COLUMNS,
        get_column_name_at(NUMERIC_COLUMNS),
        "value",
        "side",
        "replacement",
    )


def repair_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outliers with the median and impute nulls with the mean in each upload's measures, keeping all rows."""
    repaired_df = cleaning.repair_columns(_read_uploads(spark, data_dir), _MEASURES)
    return repaired_df.select(
        *ROW_KEY_COLUMNS, *_MEASURES, F.col("sale_amount_action").alias("amount_action")
    )


def repair_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each upload's sales would change if cleaning were repeated until convergence."""
    return repair_until_stable(_read_uploads(spark, data_dir))


def dropped_upload_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows dropped by cleaning with their raw values, and return the reason each was dropped."""
    path = f"{output or create_scratch_dir(spark, 'cleaning')}/dropped"
    dropped_df = quality.find_dropped_rows(_read_uploads(spark, data_dir))
    write_partitioned(dropped_df, path, ["reason"], replace=True)
    return read_partitioned(spark, path, dropped_df.schema).select(
        *ROW_KEY_COLUMNS, "reason", "kept_row_no"
    )


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw upload to identify sources of invalid dates, non-numeric values and duplicates."""
    return quality.profile_uploads(_read_uploads(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly impact of cleaning on sales, product IDs and holiday flags."""
    return quality.compute_monthly_cleaning_impact(_read_uploads(spark, data_dir))


def impute_amounts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing amounts from other columns, holding out labeled rows at every tenth row number for evaluation."""
    return predict_amounts(
        _read_uploads(spark, data_dir), held_out=F.col("row_no") % 10 == 0
    )

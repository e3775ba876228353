"""Data quality audits of standard-layout uploads and the effects of cleaning them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import DEFAULT_THRESHOLDS
from tillroll.functions.dates import format_month, parse_time
from tillroll.functions.money import exact_sum
from tillroll.operators.cleaning import (
    ROW_KEY_COLUMNS,
    STANDARD_LAYOUT,
    UPLOAD_COLUMN,
    Layout,
    build_conversion_columns,
    build_numbers_array,
    repair_rows,
)
from tillroll.operators.groups import (
    GroupPartitioning,
    apply_per_group,
    with_first_occurrence,
)
from tillroll.operators.outliers import build_distribution, compute_repair_stats


def _get_data_columns(uploads: DataFrame) -> list[str]:
    return [name for name in uploads.columns if name not in ROW_KEY_COLUMNS]


def _repair_with_lineage(uploads: DataFrame, config: Layout, raw: Column) -> DataFrame:
    """Repair all rows, adding the pre-repair ``raw`` value and the ``kept_row_no`` of each row's first occurrence."""

    def repair_and_mark_duplicates(
        df: DataFrame, groups: GroupPartitioning
    ) -> DataFrame:
        return with_first_occurrence(
            repair_rows(df, groups, config.fence_distance),
            groups,
            dedup_columns,
            "kept_row_no",
        )

    dedup_columns = [
        "sold_at",
        "numbers",
        *config.shielded,
        *config.text,
        *config.hourly,
    ]
    return apply_per_group(
        uploads,
        UPLOAD_COLUMN,
        repair_and_mark_duplicates,
        [*ROW_KEY_COLUMNS, raw.alias("raw"), *build_conversion_columns(config)],
    )


def find_dropped_rows(
    uploads: DataFrame, config: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the rows that cleaning drops, with their raw values and a ``reason``: ``undated`` or ``duplicate``.

    For a duplicate, ``kept_row_no`` identifies the row retained by deduplication.
    """
    has_date = F.col("sold_at").isNotNull()
    return (
        _repair_with_lineage(uploads, config, F.struct(*_get_data_columns(uploads)))
        .filter(~has_date | (F.col("row_no") != F.col("kept_row_no")))
        .select(
            *ROW_KEY_COLUMNS,
            F.when(has_date, "duplicate").otherwise("undated").alias("reason"),
            F.when(has_date, F.col("kept_row_no")).alias("kept_row_no"),
            "raw.*",
        )
    )


def compute_monthly_cleaning_impact(uploads: DataFrame) -> DataFrame:
    """Compare monthly row counts and sales before and after cleaning with no columns exempt from repair.

    Also counts the product IDs and holiday flags that cleaning changed.
    """
    audited_columns = ("sale_amount", "product_id", "holiday_flag")
    is_retained = F.col("row_no") == F.col("kept_row_no")
    raw_amount, raw_product, raw_flag = (
        F.get("raw", position)["value"] for position in range(len(audited_columns))
    )
    clean_amount, clean_product, clean_flag = (
        F.when(is_retained, F.get("numbers", STANDARD_LAYOUT.repaired.index(name)))
        for name in audited_columns
    )
    holiday_threshold = DEFAULT_THRESHOLDS.holiday_from
    return (
        _repair_with_lineage(
            uploads, STANDARD_LAYOUT, build_numbers_array(audited_columns)
        )
        .filter(F.col("sold_at").isNotNull())
        .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.coalesce(exact_sum(raw_amount), F.lit(0.0)).alias("raw_sales"),
            F.count_if(is_retained).alias("clean_rows"),
            F.coalesce(exact_sum(clean_amount), F.lit(0.0)).alias("clean_sales"),
            F.count_if(raw_product != clean_product).alias("changed_product_ids"),
            F.count_if(raw_product.isNull() & clean_product.isNotNull()).alias(
                "filled_product_ids"
            ),
            F.count_if(
                (raw_flag >= holiday_threshold) & (clean_flag < holiday_threshold)
            ).alias("erased_holidays"),
        )
        .withColumn("month", format_month("month"))
    )


def profile_uploads(uploads: DataFrame, config: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return one row per upload with counts of invalid dates, invalid and outlier amounts, and exact duplicates."""

    def compute_profile(df: DataFrame, groups: GroupPartitioning) -> DataFrame:
        date_stats = (
            df.select(
                *ROW_KEY_COLUMNS,
                F.to_date(parse_time(config.date, config.date_patterns)).alias("day"),
            )
            .groupBy(UPLOAD_COLUMN)
            .agg(
                F.expr("count_if(day IS NULL) AS bad_dates"),
                F.expr("min(if(day IS NULL, NULL, row_no)) AS first_dated_row"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
            )
        )
        row_counts = (
            groups.attach(df.select(*ROW_KEY_COLUMNS, "sale_amount"), date_stats)
            .groupBy(*date_stats.columns)
            .agg(
                F.count("*").alias("row_count"),
                F.expr(
                    "count_if(first_dated_row IS NULL OR row_no < first_dated_row) AS undated_rows"
                ),
                F.expr("count_if(sale_amount IS NULL) AS null_amounts"),
            )
        )
        distribution = build_distribution(
            df.select(UPLOAD_COLUMN, build_numbers_array(["sale_amount"])), groups
        )
        outlier_stats = compute_repair_stats(
            distribution, config.fence_distance
        ).select(UPLOAD_COLUMN, "value_count", "outlier_count")
        distinct_counts = (
            df.drop("row_no")
            .distinct()
            .groupBy(UPLOAD_COLUMN)
            .agg(F.count("*").alias("distinct_rows"))
        )
        return row_counts.join(outlier_stats.hint("merge"), UPLOAD_COLUMN).join(
            distinct_counts.hint("merge"), UPLOAD_COLUMN
        )

    return apply_per_group(uploads, UPLOAD_COLUMN, compute_profile).selectExpr(
        UPLOAD_COLUMN,
        "row_count",
        "bad_dates",
        "undated_rows",
        "first_day",
        "last_day",
        "null_amounts",
        "row_count - null_amounts - value_count AS junk_amounts",
        "outlier_count AS outlier_amounts",
        "row_count - distinct_rows AS repeated_rows",
    )

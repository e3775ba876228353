"""Compute the seven sales report metrics for all periods at once.

Each metric function takes sales rows and a calendar, and returns rows keyed by ``report_type`` and ``period_start``.
Amounts remain decimals throughout. Rows without a valid date are excluded, and null ids form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.conditions import DEFAULT_THRESHOLDS, ConditionThresholds
from tillroll.functions.money import MONEY_TYPE, mean_to_cents
from tillroll.operators.periods import (
    PERIOD_KEYS,
    Calendar,
    filter_date_range,
    filter_valid_dates,
)
from tillroll.operators.ranking import (
    DEFAULT_TOP_K,
    build_ranking_order,
    with_row_number,
    top_k,
)


def prepare_reportable_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid ``dt`` and cast ``sale_amount`` to decimal, as newly cleaned amounts are doubles.

    An amount exceeding ``MONEY_LIMIT`` raises an error. The jobs quarantine such rows upstream.
    """
    valid_sales = filter_valid_dates(sales)
    if isinstance(sales.schema["sale_amount"].dataType, DecimalType):
        return valid_sales
    amount = F.nanvl("sale_amount", F.lit(None))
    overflow_error = F.raise_error(
        F.format_string("The sale_amount %s is too large to report on.", amount)
    )
    return valid_sales.withColumn(
        "sale_amount",
        F.coalesce(
            amount.try_cast(MONEY_TYPE), F.when(amount.isNotNull(), overflow_error)
        ),
    )


def aggregate_product_store_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product, store and day: ``row_count``, ``amount``, and ``sold`` (any positive sale).

    The grouping key is granular enough to avoid skew from a dominant product, and lets distinct store-days be
    computed with a plain count.
    """
    return (
        prepare_reportable_sales(sales)
        .groupBy("dt", "product_id", "store_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("sale_amount").alias("amount"),
            F.expr("count_if(sale_amount > 0) > 0 AS sold"),
        )
    )


def merge_store_days(store_days: DataFrame) -> DataFrame:
    """Merge ``aggregate_product_store_days`` results from several batches, which may contain the same store-day."""
    return store_days.groupBy("dt", "product_id", "store_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount").alias("amount"),
        F.bool_or("sold").alias("sold"),
    )


def aggregate_product_totals(store_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``aggregate_product_store_days`` results per product. ``product_days`` is null if it has no positive sale."""
    return store_days.groupBy(*by, "product_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("amount").alias("total_sales"),
        F.expr("sum(if(sold, int(store_id IS NOT NULL), NULL)) AS product_days"),
    )


def top_sellers(
    sales: DataFrame, calendar: Calendar, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by total sales."""
    totals = (
        calendar.assign(prepare_reportable_sales(sales))
        .groupBy(*PERIOD_KEYS, "product_id")
        .agg(F.sum("sale_amount").alias("total_sales"))
    )
    return top_k(totals, PERIOD_KEYS, "total_sales", "product_id", k).select(
        *PERIOD_KEYS, "rank", "product_id", "total_sales"
    )


def sales_by_city(
    sales: DataFrame, calendar: Calendar, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` cities by total sales."""
    daily_totals = (
        prepare_reportable_sales(sales)
        .groupBy("dt", "city_id")
        .agg(F.sum("sale_amount").alias("amount"))
    )
    totals = (
        calendar.assign(daily_totals)
        .groupBy(*PERIOD_KEYS, "city_id")
        .agg(F.sum("amount").alias("total_sales"))
    )
    return top_k(totals, PERIOD_KEYS, "total_sales", "city_id", k).select(
        *PERIOD_KEYS, "rank", "city_id", "total_sales"
    )


def co_purchase_days(
    sales: DataFrame, calendar: Calendar, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by store-days with a positive sale. Rows with a null store are not counted."""
    store_days = (
        prepare_reportable_sales(sales)
        .filter("sale_amount > 0")
        .select("dt", "product_id", "store_id")
        .distinct()
    )
    counts = (
        calendar.assign(store_days)
        .groupBy(*PERIOD_KEYS, "product_id")
        .agg(F.count("store_id").alias("product_days"))
    )
    return top_k(counts, PERIOD_KEYS, "product_days", "product_id", k).select(
        *PERIOD_KEYS, "rank", "product_id", "product_days"
    )


def weekly_trend(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return total sales and ``days_covered`` per Monday-to-Sunday ``week``, counting only days within the period."""
    daily_totals = (
        prepare_reportable_sales(sales)
        .groupBy("dt")
        .agg(F.sum("sale_amount").alias("amount"))
    )
    return (
        calendar.assign(daily_totals)
        .groupBy(*PERIOD_KEYS, F.trunc("dt", "week").alias("week"))
        .agg(
            F.sum("amount").alias("total_sales"),
            F.count("*").cast("int").alias("days_covered"),
        )
    )


def _compute_average_sale(
    sales: DataFrame,
    calendar: Calendar,
    conditions: ConditionThresholds,
    category_columns: Sequence[str],
) -> DataFrame:
    category_exprs = conditions.classes()
    daily_totals = (
        prepare_reportable_sales(sales)
        .groupBy("dt", *(category_exprs[name].alias(name) for name in category_columns))
        .agg(
            F.sum("sale_amount").alias("amount"),
            F.count("sale_amount").alias("amount_count"),
        )
    )
    average = mean_to_cents(F.sum("amount"), F.sum("amount_count"))
    return (
        calendar.assign(daily_totals)
        .groupBy(*PERIOD_KEYS, *category_columns)
        .agg(average.alias("avg_sales"))
    )


def holiday_sales(
    sales: DataFrame,
    calendar: Calendar,
    conditions: ConditionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the average sale on holidays and non-holidays."""
    return _compute_average_sale(sales, calendar, conditions, ["day_type"])


def weather_impact(
    sales: DataFrame,
    calendar: Calendar,
    conditions: ConditionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the average sale by rain and temperature band."""
    return _compute_average_sale(sales, calendar, conditions, ["weather", "temp_range"])


def discount_impact(
    sales: DataFrame,
    calendar: Calendar,
    conditions: ConditionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the average sale by discount level."""
    return _compute_average_sale(sales, calendar, conditions, ["discount_level"])


def rank_product_sales_between(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each product's row count, total sales and store-days in a date range, ranked by sales."""
    totals = aggregate_product_totals(
        aggregate_product_store_days(filter_date_range(sales, start_date, end_date)),
        by=[],
    )
    ranked = with_row_number(
        totals.fillna(0, "product_days"),
        [],
        build_ranking_order("total_sales", "product_id"),
        "rank",
    )
    return ranked.select("rank", *totals.columns)

"""Comparisons over time and across rankings, precomputed so narratives don't rely on a model's arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_literal, format_month
from tillroll.functions.money import percent_change, safe_divide
from tillroll.operators.frames import join_null_safe
from tillroll.operators.metrics import (
    aggregate_product_store_days,
    aggregate_product_totals,
    prepare_reportable_sales,
    top_sellers,
    weekly_trend,
)
from tillroll.operators.periods import (
    PERIOD_KEYS,
    WEEKLY,
    Calendar,
    count_rows_per_day,
    filter_valid_dates,
)
from tillroll.operators.ranking import (
    DEFAULT_TOP_K,
    build_ranking_order,
    with_row_number,
    top_k,
)
from tillroll.runtime import materialize


def with_month(sales: DataFrame) -> DataFrame:
    """Return reportable sales with a ``month`` column holding the first day of the month."""
    return prepare_reportable_sales(sales).withColumn("month", F.trunc("dt", "month"))


def week_over_week(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``weekly_trend`` with the week-over-week change within each period, in total and per day covered.

    A period's first and last weeks can be partial, so only the per-day change is directly comparable.
    """
    period_window = Window.partitionBy(*PERIOD_KEYS).orderBy("week")
    total = F.col("total_sales")
    days = F.col("days_covered")
    previous_total = F.lag(total).over(period_window)
    previous_days = F.lag(days).over(period_window)
    return weekly_trend(sales, calendar).withColumns(
        {
            "change_pct": percent_change(total, previous_total),
            "daily_change_pct": percent_change(
                total * previous_days, previous_total * days
            ),
        }
    )


def consistent_products(
    sales: DataFrame, calendar: Calendar, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the products in a period's top ``k`` by both sales and store-days."""
    product_columns = [*PERIOD_KEYS, "product_id", "total_sales", "product_days"]
    product_metrics = (
        aggregate_product_totals(
            calendar.assign(aggregate_product_store_days(sales)), PERIOD_KEYS
        )
        .selectExpr(*product_columns, "total_sales AS sales", "product_days AS days")
        .unpivot(product_columns, None, "contest", "score")
        .filter("contest = 'sales' OR score IS NOT NULL")
    )
    return (
        top_k(product_metrics, [*PERIOD_KEYS, "contest"], "score", "product_id", k)
        .groupBy(*product_columns)
        .agg(
            *(
                F.expr(f"max(if(contest = '{metric}', rank, NULL)) AS {metric}_rank")
                for metric in ("sales", "days")
            )
        )
        .dropna(subset=["sales_rank", "days_rank"])
        .select(
            *PERIOD_KEYS,
            "sales_rank",
            "product_id",
            "days_rank",
            "total_sales",
            "product_days",
        )
    )


def top_seller_streaks(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each streak of consecutive weekly periods in which a product ranked in the top ``k``."""
    row_number = F.row_number().over(
        Window.partitionBy("product_id").orderBy("period_start")
    )
    return (
        top_sellers(sales, Calendar.spanning(sales, [WEEKLY]), k)
        .withColumn("streak", F.unix_date("period_start") - 7 * row_number)
        .groupBy("product_id", "streak")
        .agg(
            F.min("period_start").alias("first_period"),
            F.max("period_start").alias("last_period"),
            F.count("*").cast("int").alias("period_count"),
            F.min("rank").alias("best_rank"),
            F.sum("total_sales").alias("total_sales"),
        )
        .drop("streak")
    )


def top_sellers_by_store(sales: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each store's monthly top ``k`` products with their ``chain_rank`` among all products that month."""
    sales_with_month = with_month(sales)
    total = F.sum("sale_amount").alias("total_sales")
    store_totals = (
        sales_with_month.filter("store_id IS NOT NULL")
        .groupBy("month", "store_id", "product_id")
        .agg(total)
    )
    chain_ranks = with_row_number(
        sales_with_month.groupBy("month", "product_id").agg(total),
        ["month"],
        build_ranking_order("total_sales", "product_id"),
        "chain_rank",
    )
    top_products = top_k(
        store_totals, ["store_id", "month"], "total_sales", "product_id", k
    )
    return join_null_safe(
        top_products, chain_ranks.drop("total_sales"), ["month", "product_id"]
    ).select(
        format_month("month").alias("month"),
        "store_id",
        "rank",
        "product_id",
        "total_sales",
        "chain_rank",
    )


def city_sales_share(sales: DataFrame) -> DataFrame:
    """Compute each city's monthly sales, store count, share of the monthly total and month-over-month growth."""
    city_totals = materialize(
        with_month(sales)
        .groupBy("month", "city_id")
        .agg(
            F.sum("sale_amount").alias("total_sales"),
            F.count_distinct("store_id").alias("store_count"),
        )
    )
    # Safe to broadcast: there is only one row per month.
    monthly_totals = F.broadcast(
        city_totals.groupBy("month").agg(F.sum("total_sales").alias("month_sales"))
    )
    city_window = Window.partitionBy("city_id").orderBy("month")
    previous_total = F.when(
        F.lag("month").over(city_window) == F.add_months("month", -1),
        F.lag("total_sales").over(city_window),
    )
    return city_totals.join(monthly_totals, "month").select(
        format_month("month").alias("month"),
        "city_id",
        "total_sales",
        "store_count",
        safe_divide(F.col("total_sales"), F.col("month_sales")).alias("share"),
        percent_change(F.col("total_sales"), previous_total).alias("growth_pct"),
    )


def store_reporting_gaps(sales: DataFrame) -> DataFrame:
    """Find date ranges with no rows from a store, between its first reporting day and the chain's last.

    ``chain_silent_days`` counts the days in a gap on which no store reported. It is computed by numbering the chain's
    trading days and subtracting, which avoids exploding each gap into one row per day.
    """
    trading_days = materialize(
        with_row_number(
            count_rows_per_day(sales).filter("dt IS NOT NULL").select("dt"),
            [],
            ["dt"],
            "trading_day",
        )
    )
    last_day, day_count = trading_days.agg(F.max("dt"), F.count("*")).first()
    day_after_last = F.date_add(day_literal(last_day), 1)

    # The broadcast table and each store's window partition hold at most one row per calendar day.
    store_days = (
        filter_valid_dates(sales)
        .filter("store_id IS NOT NULL")
        .select("store_id", "dt")
        .distinct()
    )
    store_window = Window.partitionBy("store_id").orderBy("dt")
    intervals = store_days.join(F.broadcast(trading_days), "dt").withColumns(
        {
            "is_open": F.lead("dt").over(store_window).isNull(),
            "next_dt": F.coalesce(F.lead("dt").over(store_window), day_after_last),
            "next_trading_day": F.lead("trading_day", default=day_count + 1).over(
                store_window
            ),
        }
    )
    return intervals.filter("datediff(next_dt, dt) > 1").selectExpr(
        "store_id",
        "date_add(dt, 1) AS gap_start",
        "date_sub(next_dt, 1) AS gap_end",
        "datediff(next_dt, dt) - 1 AS gap_days",
        "is_open",
        "int(datediff(next_dt, dt) - (next_trading_day - trading_day)) AS chain_silent_days",
    )

"""Queries for the weekly and monthly reports, their seven metrics and their text output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import metrics, narration, periods, report, trends
from tillroll.operators.frames import cast_decimals_to_doubles
from tillroll.operators.loads import split_by_load_time
from tillroll.operators.periods import Calendar
from tillroll.plans import reports
from tillroll.plans.chain import Chain
from tillroll.plans.restatement import TopSellerReports
from tillroll.runtime import materialize, create_scratch_dir
from tillroll.sources.narrators import OFFLINE_TEXT_GENERATORS, Narrator
from tillroll.sources.sales_table import scratch_table_name
from tillroll.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history")


def _compute_for_all_periods(
    sales: DataFrame, compute_metric: Callable[[DataFrame, Calendar], DataFrame]
) -> DataFrame:
    calendar = Calendar.spanning(sales)
    return cast_decimals_to_doubles(calendar.labelled(compute_metric(sales, calendar)))


def _build_full_report(sales: DataFrame) -> DataFrame:
    return report.build_period_report(sales, Calendar.spanning(sales))


def sales_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last valid sales dates, and count the rows excluded from all reports."""
    bounds_df = materialize(periods.compute_date_bounds(_read_sales(spark, data_dir)))
    if bounds_df.filter("day_count > 0").isEmpty():
        raise periods.NoSalesError
    return bounds_df


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting periods and show which have sales and therefore produce a report."""
    return periods.compute_period_coverage(_read_sales(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products of every period."""
    return _compute_for_all_periods(_read_sales(spark, data_dir), metrics.top_sellers)


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average sale amount on holidays and non-holidays in every period."""
    return _compute_for_all_periods(_read_sales(spark, data_dir), metrics.holiday_sales)


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average sale amount by rain and temperature band in every period."""
    return _compute_for_all_periods(
        _read_sales(spark, data_dir), metrics.weather_impact
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by calendar week within every period."""
    return _compute_for_all_periods(
        _read_sales(spark, data_dir), metrics.weekly_trend
    ).drop("days_covered")


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average sale amount by discount level in every period."""
    return _compute_for_all_periods(
        _read_sales(spark, data_dir), metrics.discount_impact
    )


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten cities with the highest sales in every period."""
    return _compute_for_all_periods(_read_sales(spark, data_dir), metrics.sales_by_city)


def co_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten products bought on the most store-days in every period."""
    return _compute_for_all_periods(
        _read_sales(spark, data_dir), metrics.co_purchase_days
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in sales within every period, in total and per day covered."""
    return _compute_for_all_periods(_read_sales(spark, data_dir), trends.week_over_week)


def consistent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products in a period's top ten both by sales and by store-days."""
    return _compute_for_all_periods(
        _read_sales(spark, data_dir), trends.consistent_products
    )


def date_range_product_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 4),
    last_day: date = date(2024, 3, 18),
) -> DataFrame:
    """Rank all products by sales within a date range, such as a promotion period."""
    return cast_decimals_to_doubles(
        metrics.rank_product_sales_between(
            _read_sales(spark, data_dir), first_day, last_day
        )
    )


def report_markdown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each period's seven metrics as Markdown tables."""
    return report.render_markdown_tables(
        _build_full_report(_read_sales(spark, data_dir))
    )


def build_report_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one LLM prompt per period from its seven metric tables."""
    return narration.build_prompts(_build_full_report(_read_sales(spark, data_dir)))


def narrate_reports(
    spark: SparkSession,
    data_dir: str,
    narrators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
) -> DataFrame:
    """Generate each period's five-section narrative using the first text generator that succeeds."""
    return narration.narrate(build_report_prompts(spark, data_dir), narrators)


def export_top_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each period's top ten sellers to a CSV file with a header row."""
    sales_df = _read_sales(spark, data_dir)
    calendar = Calendar.spanning(sales_df)
    top_sellers_df = calendar.labelled(metrics.top_sellers(sales_df, calendar))
    return reports.export_top_sellers(
        top_sellers_df, output or create_scratch_dir(spark, "exports")
    )


def refresh_late_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    anchor: date = date(2023, 2, 8),
    cutoff: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Store the top sellers as of ``cutoff``, merge in late-arriving data, and return the restatements."""
    sales_df = _read_sales(spark, data_dir)
    report_store = TopSellerReports(
        spark, f"{output or create_scratch_dir(spark, 'reports')}/top-sellers", anchor
    )
    initial_df, late_df = split_by_load_time(sales_df, cutoff)
    report_store.refresh(initial_df, initial_df)
    return cast_decimals_to_doubles(report_store.restate(sales_df, late_df))


def uploads_to_digest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    narrators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
) -> DataFrame:
    """Run the end-to-end pipeline on a copy of the sales table, and return the new uploads' share of each top ten."""
    with scratch_table_name(spark) as table_name:
        pipeline = Chain(
            spark, output or create_scratch_dir(spark, "chain"), "retail", table_name
        )
        pipeline.import_history(_read_sales(spark, data_dir))
        pipeline_run = pipeline.run(
            read_table(spark, data_dir, "upload_rows"), narrators
        )
    return cast_decimals_to_doubles(
        pipeline.upload_share(
            pipeline_run.reports.calendar, pipeline_run.reports.results
        )
    )

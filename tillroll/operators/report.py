"""Build the seven report sections as one table and render them as text.

All sections derive from two daily rollups, one by product and store and one by city and conditions. Both are additive,
so a streaming job can store them instead of the sales rows and rebuild any period from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import DEFAULT_THRESHOLDS, ConditionThresholds
from tillroll.functions.keys import export_key
from tillroll.functions.markdown import format_table_row
from tillroll.functions.money import mean_to_cents
from tillroll.operators.frames import concat_ordered
from tillroll.operators.metrics import (
    aggregate_product_store_days,
    aggregate_product_totals,
    prepare_reportable_sales,
)
from tillroll.operators.periods import PERIOD_KEYS, REPORT_KEYS, Calendar
from tillroll.operators.ranking import DEFAULT_TOP_K, top_k


@dataclass(frozen=True)
class Section:
    name: str
    title: str
    columns: tuple[str, ...]


# Report sections, in the order they are passed to narrative generation.
REPORT_SECTIONS = (
    Section("top_sellers", "Top-Selling Products", ("product_id", "total_sales")),
    Section("holiday_sales", "Holiday Sales Impact", ("day_type", "avg_sales")),
    Section(
        "weather_impact", "Weather Influence", ("weather", "temp_range", "avg_sales")
    ),
    Section("weekly_trend", "Weekly Trends", ("week", "total_sales")),
    Section("discount_impact", "Discount Impact", ("discount_level", "avg_sales")),
    Section("sales_by_city", "City-wise Sales", ("city_id", "total_sales")),
    Section(
        "co_purchase_days", "Co-purchase Simulation", ("product_id", "product_days")
    ),
)
# The columns of the sales table that a report reads.
INPUT_COLUMNS = (
    "dt",
    "product_id",
    "store_id",
    "city_id",
    "sale_amount",
    "discount",
    "holiday_flag",
    "precpt",
    "avg_temperature",
)
# Upper bound for unranked sections: there are six weather categories, and a month spans at most six weeks.
_MAX_UNRANKED_ROWS = 6


def aggregate_city_condition_days(
    sales: DataFrame, thresholds: ConditionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Sum and count non-null sale amounts by day, city and the four condition categories."""
    category_columns = [
        label.alias(name) for name, label in thresholds.classes().items()
    ]
    return (
        prepare_reportable_sales(sales)
        .groupBy("dt", "city_id", *category_columns)
        .agg(
            F.sum("sale_amount").alias("amount"),
            F.count("sale_amount").alias("amount_count"),
        )
    )


def build_sections_from_rollups(
    product_rollup: DataFrame, city_rollup: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build all sections as ``section``, ``label``, ``rank`` and ``value`` from rollups with periods assigned."""
    product_sections = (
        aggregate_product_totals(product_rollup, PERIOD_KEYS)
        .selectExpr(
            *PERIOD_KEYS,
            "product_id AS id",
            "total_sales AS top_sellers",
            "product_days AS co_purchase_days",
        )
        .unpivot([*PERIOD_KEYS, "id"], None, "section", "value")
        .filter("section = 'top_sellers' OR value IS NOT NULL")
    )
    stack_expr = """stack(5,
        'sales_by_city', city_id, NULL,
        'weekly_trend', NULL, string(trunc(dt, 'week')),
        'holiday_sales', NULL, day_type,
        'weather_impact', NULL, concat(weather, '/', temp_range),
        'discount_impact', NULL, discount_level) AS (section, id, label)"""
    total = F.sum("amount")
    is_total = F.col("section").isin("sales_by_city", "weekly_trend")
    condition_sections = (
        city_rollup.selectExpr(*PERIOD_KEYS, "amount", "amount_count", stack_expr)
        .groupBy(*PERIOD_KEYS, "section", "id", "label")
        .agg(
            F.when(is_total, total)
            .otherwise(mean_to_cents(total, F.sum("amount_count")))
            .alias("value")
        )
    )
    all_sections = condition_sections.unionByName(
        product_sections, allowMissingColumns=True
    )
    return (
        top_k(
            all_sections,
            [*PERIOD_KEYS, "section"],
            "value",
            "id",
            max(k, _MAX_UNRANKED_ROWS),
        )
        .filter(f"label IS NOT NULL OR rank <= {k:d}")
        .selectExpr(
            *PERIOD_KEYS,
            "section",
            "coalesce(label, string(id)) AS label",
            "if(label IS NULL, rank, NULL) AS rank",
            "value",
        )
    )


def build_period_report(
    sales: DataFrame,
    calendar: Calendar,
    thresholds: ConditionThresholds = DEFAULT_THRESHOLDS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build all seven sections for each period with sales, keyed by ``report_type`` and ``report_date``.

    ``label`` is the grouping key as a string, ``rank`` is null in unranked sections, and ``value`` is a decimal.
    """
    product_rollup = aggregate_product_store_days(sales)
    city_rollup = aggregate_city_condition_days(sales, thresholds)
    return calendar.labelled(
        build_sections_from_rollups(
            calendar.assign(product_rollup), calendar.assign(city_rollup), k
        )
    )


def _format_header(columns: Sequence[str]) -> str:
    return f"| {' | '.join(columns)} |"


def render_report_tables(report: DataFrame) -> DataFrame:
    """Return one row per period, with each section rendered as a pipe-delimited table in a column named after it."""
    section, value = F.col("section"), F.col("value")
    formatted_value = F.when(
        section == "co_purchase_days", value.try_cast("bigint").cast("string")
    ).otherwise(value.cast("string"))
    line = format_table_row(
        F.replace("label", F.lit("/"), F.lit(" | ")), formatted_value
    )
    period_lines = report.groupBy(*REPORT_KEYS).agg(
        F.sort_array(
            F.collect_list(F.struct("section", "rank", "label", line.alias("line")))
        ).alias("lines")
    )
    table_exprs = [
        f"""concat_ws('\\n', '{_format_header(spec.columns)}', filter(lines, entry -> entry.section = '{spec.name}').line)
            AS {spec.name}"""
        for spec in REPORT_SECTIONS
    ]
    return period_lines.selectExpr(*REPORT_KEYS, *table_exprs)


def render_markdown_tables(report: DataFrame) -> DataFrame:
    """Return seven rows per period with ``section`` and ``markdown``. Empty sections contain only the header."""
    return render_report_tables(report).unpivot(
        list(REPORT_KEYS), None, "section", "markdown"
    )


def data_block() -> Column:
    """Concatenate the tables in a ``render_report_tables`` row into one string, each under its title."""
    return F.concat_ws(
        "\n\n",
        *(F.concat(F.lit(f"{spec.title}:\n"), spec.name) for spec in REPORT_SECTIONS),
    )


def extract_top_sellers(report: DataFrame) -> DataFrame:
    """Extract the top sellers from ``build_period_report`` output as ``product_id`` and ``total_sales``."""
    top_sellers = report.filter(F.col("section") == "top_sellers")
    return top_sellers.selectExpr(
        *REPORT_KEYS, "rank", "label AS product_id", "value AS total_sales"
    )


def build_top_seller_files(top_sellers: DataFrame) -> DataFrame:
    """Render each period's ranked products as CSV with a header: ``object_key``, ``product_count`` and ``content``."""
    csv_line = F.expr(
        "concat(coalesce(string(product_id), ''), ',', coalesce(string(total_sales), ''))"
    )
    files = top_sellers.groupBy(*REPORT_KEYS).agg(
        F.count("*").cast("int").alias("product_count"),
        F.concat(
            F.lit("product_id,total_sales\n"), concat_ordered(csv_line, ["rank"], "\n")
        ).alias("content"),
    )
    object_key = export_key(F.col("report_type"), F.col("report_date"))
    return files.select(
        *REPORT_KEYS, object_key.alias("object_key"), "product_count", "content"
    )

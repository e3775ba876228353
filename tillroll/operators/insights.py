"""Parse and validate insight files (one report's narrative as JSON), and build documents from them.

The input has one row per stored version: ``version_id``, ``bucket_name``, ``object_key``, ``written_at``, ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_utc_stamp, utc_stamp
from tillroll.functions.json import cast_variant, variant_to_string
from tillroll.functions.keys import (
    BRAND,
    document_key,
    document_title,
    parse_insight_key,
)
from tillroll.functions.markdown import SECTIONS, styled_lines
from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.frames import get_latest_records, with_computed
from tillroll.operators.metrics import (
    aggregate_product_store_days,
    aggregate_product_totals,
)
from tillroll.operators.periods import PERIOD_KEYS, REPORT_KEYS, Calendar
from tillroll.operators.ranking import top_k
from tillroll.operators.report import build_period_report
from tillroll.runtime import materialize

OBJECT_ID_COLUMNS = ("bucket_name", "object_key")
VERSION_ORDER = ("written_at", "version_id")
INSIGHT_FIELDS = ("report_type", "report_date", "generated_on", "llm_summary")

_PRODUCT_MENTION_PATTERN = r"(?<!\p{L})(?i:product) (\d{1,18})(?!\d)"
# The first pattern matches a number with any id, currency or percent marker; the second selects the monetary amounts.
_FIGURE_PATTERN = r"(?i:(?:product|city) |[$€£])?\d++(?:,\d{3})*+(?:\.\d++)?%?"
_AMOUNT_PATTERN = r"^(?:[$€£]|\d++[,.])[\d,.]++$"


def serialize_insight(generated_at: Column) -> Column:
    """Serialize a row with ``report_type``, ``report_date`` and ``llm_summary`` to the JSON of an insight file."""
    fields = F.struct(
        "report_type",
        "report_date",
        utc_stamp(generated_at).alias("generated_on"),
        "llm_summary",
    )
    return F.ltrim(F.to_json(fields, {"pretty": "true", "ignoreNullFields": "false"}))


def parse_insights(files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_valid`` and the four fields, which are null unless it is one complete JSON object."""
    parsed = with_computed(
        files, "_insight", variant_to_string(F.col("body"), INSIGHT_FIELDS)
    )
    report_type, report_date, generated_on, summary = (
        cast_variant(F.col(f"_insight.{name}")) for name in INSIGHT_FIELDS
    )
    is_valid = F.col("_insight").isNotNull()
    return parsed.withColumns(
        {
            "is_valid": is_valid,
            "report_type": report_type,
            "report_date": report_date,
            "generated_on": parse_utc_stamp(generated_on),
            "llm_summary": F.when(is_valid, F.coalesce(summary, F.lit(""))),
        }
    ).drop("body", "_insight")


def get_current_versions(files: DataFrame) -> DataFrame:
    """Return the latest version of each object, whether or not it is valid."""
    return get_latest_records(files, OBJECT_ID_COLUMNS, VERSION_ORDER)


def parse_insight_versions(
    files: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Return every version with its parsed fields and the ``is_valid`` and ``is_current`` flags.

    Pass a listing as ``versions`` if that is cheaper to read than the files.
    """
    version_metadata = (files if versions is None else versions).select(
        *OBJECT_ID_COLUMNS, *VERSION_ORDER
    )
    current_versions = get_current_versions(version_metadata).select(
        "version_id", F.lit(True).alias("is_current")
    )
    flagged = (
        parse_insights(files)
        .join(current_versions, "version_id", "left")
        .fillna(False, "is_current")
    )
    return flagged.select(
        "version_id", *OBJECT_ID_COLUMNS, "is_valid", "is_current", *INSIGHT_FIELDS
    )


def _parse_valid_insights(files: DataFrame) -> DataFrame:
    return parse_insights(files).filter("is_valid")


def explode_lines(documents: DataFrame, lines: Column) -> DataFrame:
    """Explode ``lines`` into one row per styled line: 1-based ``line_no``, ``kind``, ``text`` and ``in_section``."""
    exploded = documents.select("*", F.posexplode(lines).alias("_index", "_line"))
    return exploded.select(
        *documents.columns, (F.col("_index") + 1).alias("line_no"), "_line.*"
    )


def extract_narrative_lines(files: DataFrame) -> DataFrame:
    """Return the styled lines of every valid version."""
    lines = explode_lines(
        _parse_valid_insights(files), styled_lines(F.col("llm_summary"))
    )
    return lines.select("version_id", "line_no", "kind", "text", "in_section")


def build_document_versions(files: DataFrame, brand: str = BRAND) -> DataFrame:
    """Build the document for each version: ``status``, ``title``, ``document_key`` and ``lines``.

    The report is identified by the object key, not the body. A version with status ``bad_key`` or ``bad_json`` has
    null document fields.
    """
    parsed = parse_insights(files).withColumns(parse_insight_key(F.col("object_key")))
    report_type, report_date = map(F.col, REPORT_KEYS)
    status = (
        F.when(report_date.isNull(), "bad_key")
        .when(~F.col("is_valid"), "bad_json")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        *OBJECT_ID_COLUMNS,
        *VERSION_ORDER,
        "status",
        *REPORT_KEYS,
        F.when(is_ok, document_title(report_type, report_date, brand)).alias("title"),
        F.when(is_ok, document_key(report_type, report_date, brand)).alias(
            "document_key"
        ),
        F.when(is_ok, styled_lines(F.col("llm_summary"))).alias("lines"),
    )


def check_sections(files: DataFrame) -> DataFrame:
    """Check which of the requested sections each valid version contains, and whether they are in order."""
    section_names = F.lit(list(SECTIONS))
    positions = F.transform(section_names, lambda name: F.instr(F.col("_text"), name))
    narratives = with_computed(
        _parse_valid_insights(files), "_text", F.col("llm_summary")
    )
    found_positions = F.array_remove("_places", 0)
    in_order = found_positions == F.sort_array(found_positions)
    missing_sections = F.filter(
        section_names, lambda _, index: F.get("_places", index) == 0
    )
    return narratives.select("version_id", positions.alias("_places")).select(
        "version_id",
        F.size(found_positions).alias("section_count"),
        F.array_join(missing_sections, ", ").alias("missing_sections"),
        in_order.alias("in_order"),
        (in_order & (F.size(found_positions) == len(SECTIONS))).alias("is_complete"),
    )


def check_product_mentions(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate each product id in a narrative against the sales, returning its ``mention_count`` and ``verdict``.

    The verdict is ``unknown_period``, ``ranked`` (in a top ten that the model was shown), ``sold`` or ``absent``.
    """
    plain_text = F.translate("llm_summary", "*`", "")
    product_ids = F.regexp_extract_all(
        plain_text, F.lit(_PRODUCT_MENTION_PATTERN), 1
    ).cast("array<bigint>")
    mentions = (
        _parse_valid_insights(files)
        .select("version_id", *REPORT_KEYS, F.explode(product_ids).alias("product_id"))
        .groupBy("version_id", *REPORT_KEYS, "product_id")
        .agg(F.count("*").alias("mention_count"))
    )

    calendar = Calendar.spanning(sales)
    totals = materialize(
        aggregate_product_totals(
            calendar.assign(aggregate_product_store_days(sales)), PERIOD_KEYS
        )
    )
    top_by_sales = top_k(totals, PERIOD_KEYS, "total_sales", "product_id")
    top_by_days = top_k(
        totals.filter("product_days IS NOT NULL"),
        PERIOD_KEYS,
        "product_days",
        "product_id",
    )

    def with_label_and_flag(df: DataFrame, flag_column: str) -> DataFrame:
        return calendar.labelled(df).withColumn(flag_column, F.lit(True))

    # Both are small enough to broadcast: one row and at most twenty rows per calendar period, respectively.
    periods = F.broadcast(
        with_label_and_flag(totals.select(*PERIOD_KEYS).distinct(), "is_period")
    )
    ranked_products = F.broadcast(
        with_label_and_flag(
            top_by_sales.union(top_by_days)
            .select(*PERIOD_KEYS, "product_id")
            .distinct(),
            "is_ranked",
        )
    )
    sold_products = with_label_and_flag(
        totals.select(*PERIOD_KEYS, "product_id"), "is_sold"
    )
    verdict_expr = """CASE WHEN is_period IS NULL THEN 'unknown_period' WHEN is_ranked THEN 'ranked'
                      WHEN is_sold THEN 'sold' ELSE 'absent' END AS verdict"""
    return (
        mentions.join(sold_products.hint("merge"), [*REPORT_KEYS, "product_id"], "left")
        .join(ranked_products, [*REPORT_KEYS, "product_id"], "left")
        .join(periods, list(REPORT_KEYS), "left")
        .selectExpr("version_id", "product_id", "mention_count", verdict_expr)
    )


def check_quoted_amounts(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Validate each amount in a narrative against the period's report, returning its ``mention_count`` and ``verdict``.

    An amount has a currency symbol, a thousands separator or decimals, and is neither an id nor a percentage. It is
    ``supported`` if it matches one of the report's values, ignoring sign, to the cent or to the quoted precision if
    that is lower. Otherwise it is ``unsupported``, or ``unknown_period`` if the period has no report.
    """
    figures = F.regexp_extract_all(
        F.translate("llm_summary", "*`", ""), F.lit(_FIGURE_PATTERN), 0
    )
    mentions = (
        _parse_valid_insights(files)
        .select("version_id", *REPORT_KEYS, F.explode(figures).alias("figure"))
        .filter(F.col("figure").rlike(_AMOUNT_PATTERN))
        .groupBy(
            "version_id",
            *REPORT_KEYS,
            F.regexp_replace("figure", r"[^\d.]", "").alias("figure"),
        )
        .agg(F.count("*").alias("mention_count"))
    )
    rounded_values_expr = "array(string(abs(value)), string(round(abs(value), 1)), string(round(abs(value))))"
    report_figures = (
        build_period_report(sales, Calendar.spanning(sales))
        .groupBy(*REPORT_KEYS)
        .agg(F.expr(f"flatten(collect_list({rounded_values_expr})) AS figures"))
    )
    figure_expr = (
        f"if(figure LIKE '%.___%', string(try_cast(figure AS {MONEY_TYPE})), figure)"
    )
    verdict_expr = f"""CASE WHEN figures IS NULL THEN 'unknown_period'
                       WHEN array_contains(figures, {figure_expr}) THEN 'supported' ELSE 'unsupported' END AS verdict"""
    # Small enough to broadcast: there is one report per calendar period, each with fewer than fifty values.
    joined = mentions.join(F.broadcast(report_figures), list(REPORT_KEYS), "left")
    return joined.selectExpr("version_id", "figure", "mention_count", verdict_expr)

"""Query tests on small inputs with hand-calculated results. LLM responses and malformed values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from tests.awkward import NAN, build_s3_notification
from tests.support import assert_same_rows, make_sale, collect_sorted_rows, write_tables
from tillroll.queries import all_queries


def april(day):
    return datetime(2024, 4, day)


def line(
    dt, product, store, city, amount, holiday, precipitation, temperature, discount
):
    conditions = {
        "holiday_flag": holiday,
        "precpt": precipitation,
        "avg_temperature": temperature,
        "discount": discount,
    }
    return make_sale(dt, product, amount, store_id=store, city_id=city, **conditions)


def make_upload_row(row_no, dt, product, amount, holiday="0", city="x"):
    fields = {
        "dt": dt,
        "product_id": product,
        "sale_amount": amount,
        "holiday_flag": holiday,
        "city": city,
    }
    return {"source_file": "a.csv", "row_no": row_no} | fields


def make_llm_call(call_id, run_id, rank, error=None, response=None):
    return call_id, run_id, "b", "weekly", "2024-04-03", rank, april(4), error, response


def reply(content, finish_reason):
    choice = {"message": {"content": content}, "finish_reason": finish_reason}
    return json.dumps(
        {"choices": [choice], "usage": {"prompt_tokens": 100, "completion_tokens": 7}}
    )


def insight(version_id, report_date, text):
    body = json.dumps(
        {"report_type": "monthly", "report_date": report_date, "llm_summary": text}
    )
    return version_id, "b", "k", april(version_id), body


# The first sale is on Thursday 28 March, so the weekly periods end on 3 April and 5 April (a partial week).
TABLES = {
    "sales_history": [
        line("2024-03-28", 1, 1, 1, "10.00", 0.9, 5.1, 14.9, 0),
        line("2024-3-29", 1, 1, 1, "0.01", 1, 5, 15, 0.5),
        line("2024-04-01", 2, 2, 2, "20.02", None, NAN, 30, -0.1),
        line("2024-04-05", 1, 1, None, "4.00", 0, 0, None, None),
        line("2024-04-05", 3, None, 1, "-1.01", 0.5, 0, 31, 0.9),
        line("no day", 9, 9, 9, "99", 0, 0, 0, 0),
        line("no day", 9, 9, 9, "99", 0, 0, 0, -0.0)
        | {"source_file": "earlier.csv", "loaded_at": datetime(2023, 1, 1)},
    ],
    "upload_rows": [
        make_upload_row(1, "soon", "7", "1"),
        make_upload_row(2, "2024-04-04", "7", "2"),
        make_upload_row(3, None, "7", "2", city=" X "),
        make_upload_row(4, "4/5/2024", "7", "3"),
        make_upload_row(5, "4/5/2024", "7", "3"),
        make_upload_row(6, "2024-05-01", "900", "50.004", holiday="1"),
        make_upload_row(7, "2024-05-02", None, "12,50"),
    ],
    "upload_files": [
        (1, "a", april(1), "DT,Shelf Life\n2024-04-04,3"),
        (2, "b", april(2), "date,shelf_life,quantity\n2024-04-04,long,many"),
        (3, "c", april(3), "shelf life\n3"),
    ],
    "model_calls": [
        make_llm_call(1, 1, 1, "timeout"),
        *[make_llm_call(2, 1, 2, response=reply("text", "length"))] * 2,
        make_llm_call(3, 2, 1, response=reply("lost", "stop") + ',"more":1'),
        make_llm_call(4, 3, 1, "busy"),
        make_llm_call(5, 3, 2, "down"),
    ],
    "storage_events": [
        (
            1,
            april(1),
            build_s3_notification(
                ("b", "llm-insights/bi-weekly/report_2024+04.json"),
                ("b", "llm-insights/x"),
            ),
        ),
        (2, april(1), build_s3_notification(("b", "raw/failed.csv"))),
    ],
    "intake_events": [(1, april(1), build_s3_notification(("intake", "raw/c.csv")))],
    "intake_objects": [("intake", "raw/c.csv", 1, april(1))],
    "insight_files": [
        insight(
            1,
            "2024-03",
            "Sales Highlights: **Product 1.0**, product 2 sold $10, 10.009999999999998 or $9,999.",
        ),
        insight(
            2,
            "2031-01",
            "Consumer Behavior, Executive Summary: byproduct 5, PRODUCT 1 at 2.5, 3.5% in 2 days.",
        ),
    ],
    "bucket_objects": [
        ("b", key, 1, april(day))
        for key, day in {
            "actual-sales/weekly/actual_1.csv": 1,
            "llm-insights/weekly/report_2.json": 1,
            "llm-insights/weekly/report_3.json": 2,
            "pdf-reports/weekly/Retail_Weekly_3.pdf": 1,
            "llm-insights/monthly/report_4.json": 2,
            "pdf-reports/monthly/Retail_Monthly_4.pdf": 2,
            "pdf-reports/monthly/Retail_Weekly_5.pdf": 2,
            "raw/north/raw_Done.csv": 2,
            "raw/resent.csv": 3,
            "raw/failed.csv": 2,
            "raw/quiet.csv": 2,
            "retail-cleaned-data/dt=2024-04-01/cleaned_2024-04-02_00-00-00_2024-04-01_done.csv": 2,
            "retail-cleaned-data/dt=2024-04-01/cleaned_2024-04-02_00-00-00_2024-04-01_resent.csv": 2,
        }.items()
    ],
}

MARCH = ("monthly", "2024-03")
APRIL = ("monthly", "2024-04")
FIRST = ("weekly", "2024-04-03")
SECOND = ("weekly", "2024-04-05")
REQUEST = ("b", "weekly", "2024-04-03")

# Expected rows, keyed by query name with an optional ": <filter>" suffix.
EXPECTED = {
    "holiday_sales": [
        *[(*MARCH, "Holiday", 5.01), (*APRIL, "Non-Holiday", 7.67)],
        *[
            (*FIRST, "Holiday", 5.01),
            (*FIRST, "Non-Holiday", 20.02),
            (*SECOND, "Non-Holiday", 1.5),
        ],
    ],
    "weather_impact: report_type = 'monthly'": [
        *[(*MARCH, "Rainy", "Cold", 10.0), (*MARCH, "Dry", "Moderate", 0.01)],
        *[(*APRIL, "Dry", "Moderate", 20.02), (*APRIL, "Dry", "Hot", 1.5)],
    ],
    "discount_impact: report_type = 'monthly'": [
        *[(*MARCH, "No Discount", 10.0), (*MARCH, "High Discount", 0.01)],
        *[(*APRIL, "Low Discount", 20.02), (*APRIL, "High Discount", 1.5)],
    ],
    "sales_by_city: report_date = '2024-04'": [
        (*APRIL, 1, 2, 20.02),
        (*APRIL, 2, None, 4.0),
        (*APRIL, 3, 1, -1.01),
    ],
    "week_over_week: report_type = 'weekly'": [
        (*FIRST, date(2024, 3, 25), 10.01, 2, None, None),
        (*FIRST, date(2024, 4, 1), 20.02, 1, 100.0, 300.0),
        (*SECOND, date(2024, 4, 1), 2.99, 1, None, None),
    ],
    "consistent_products: report_type = 'weekly'": [
        *[
            (*FIRST, 1, 2, 2, 20.02, 1),
            (*FIRST, 2, 1, 1, 10.01, 2),
            (*SECOND, 1, 1, 1, 4.0, 1),
        ]
    ],
    "top_seller_streaks": [
        (1, date(2024, 3, 28), date(2024, 4, 4), 2, 1, 14.01),
        (2, date(2024, 3, 28), date(2024, 3, 28), 1, 1, 20.02),
        (3, date(2024, 4, 4), date(2024, 4, 4), 1, 2, -1.01),
    ],
    "top_sellers_by_store": [
        ("2024-03", 1, 1, 1, 10.01, 1),
        ("2024-04", 1, 1, 1, 4.0, 2),
        ("2024-04", 2, 1, 2, 20.02, 1),
    ],
    "city_sales_share": [
        ("2024-03", 1, 10.01, 1, 1.0, None),
        ("2024-04", 1, -1.01, 0, -1.01 / 23.01, -1102 / 10.01),
        ("2024-04", 2, 20.02, 1, 20.02 / 23.01, None),
        ("2024-04", None, 4.0, 1, 4 / 23.01, None),
    ],
    "store_reporting_gaps": [
        (1, date(2024, 3, 30), date(2024, 4, 4), 6, False, 5),
        (2, date(2024, 4, 2), date(2024, 4, 5), 4, True, 3),
    ],
    "product_uplift: product_id = 1 OR (product_id = 2 AND factor = 'rain')": [
        (1, "holiday", 2, 1, 5.005, 4.0, 1.25125),
        (1, "rain", 1, 2, 10.0, 2.005, 10 / 2.005),
        (1, "high_discount", 1, 1, 0.01, 10.0, 0.001),
        (2, "rain", 0, 0, None, None, None),
    ],
    "sales_by_conditions: month = '2024-04' AND weather = 'All' AND discount_level = 'All'": [
        ("2024-04", day_type, "All", *rest)
        for day_type in ("All", "Non-Holiday")
        for rest in [
            ("All", "All", 3, 23.01, 7.67),
            ("Hot", "All", 2, 2.99, 1.5),
            ("Moderate", "All", 1, 20.02, 20.02),
        ]
    ],
    "approx_top_sellers": [
        ("2024-03", 1, 10.01, 10.01),
        ("2024-04", 1, 4.0, 24.02),
        ("2024-04", 2, 20.02, 24.02),
    ],
    "dedup_across_uploads: product_id = 9": [
        (
            "earlier.csv",
            datetime(2023, 1, 1),
            "no day",
            None,
            9,
            9,
            9,
            None,
            None,
            99.0,
            0.0,
            0.0,
            0.0,
            0.0,
            2,
        )
    ],
    "flag_outliers": [
        ("a.csv", 6, "product_id", 900.0, "high", 7.0),
        ("a.csv", 6, "sale_amount", 50.004, "high", 2.0),
        ("a.csv", 6, "holiday_flag", 1.0, "high", 0.0),
    ],
    "dropped_upload_rows": [
        ("a.csv", 1, "undated", None),
        ("a.csv", 3, "duplicate", 2),
        ("a.csv", 5, "duplicate", 4),
    ],
    "upload_quality_report": [
        ("a.csv", 7, 2, 1, date(2024, 4, 4), date(2024, 5, 2), 0, 1, 1, 1)
    ],
    "cleaning_impact": [
        ("2024-04", 4, 10.0, 2, 5.0, 0, 0, 0),
        ("2024-05", 2, 50.004, 2, 4.17, 1, 1, 1),
    ],
    "merge_upload_schemas": [
        ("date", "timestamp", 2, 0, 2, april(1), april(2)),
        ("shelf_life", "string", 2, 1, 2, april(1), april(2)),
        ("quantity", "double", 1, 0, 1, april(2), april(2)),
    ],
    "resolve_model_fallback": [
        (1, *REQUEST, 2, 2, "text", "length", 1, None),
        (2, *REQUEST, 1, 3, None, None, 0, None),
        (3, *REQUEST, None, None, None, None, 2, "down"),
    ],
    "model_reliability": [
        ("2024-04", 1, 3, 2, 2 / 3, 1, 0, 0, 0),
        ("2024-04", 2, 2, 1, 0.5, 0, 1, 100, 7),
    ],
    "report_names": [
        (
            *(
                "b",
                "llm-insights/bi-weekly/report_2024 04.json",
                "bi-weekly",
                "2024 04",
            ),
            "Retail Bi-Weekly Report · 2024 04",
            "actual-sales/bi-weekly/actual_2024 04.csv",
            "pdf-reports/bi-weekly/Retail_Bi-Weekly_2024 04.pdf",
        ),
        ("b", "llm-insights/x", None, None, None, None, None),
    ],
    "check_narrative_sections": [
        (
            1,
            1,
            "Executive Summary, Consumer Behavior, External Influences, Strategic Recommendations",
            True,
            False,
        ),
        (
            2,
            2,
            "Sales Highlights, External Influences, Strategic Recommendations",
            False,
            False,
        ),
    ],
    "check_narrative_products": [
        (1, 1, 1, "ranked"),
        (1, 2, 1, "absent"),
        (2, 1, 1, "unknown_period"),
    ],
    "check_narrative_figures": [
        *[
            (1, "10", 1, "supported"),
            (1, "10.009999999999998", 1, "supported"),
            (1, "9999", 1, "unsupported"),
        ],
        (2, "2.5", 1, "unknown_period"),
    ],
    "reconcile_report_files": [
        ("b", "weekly", "1", april(1), None, None, "no_insight"),
        ("b", "weekly", "2", None, april(1), None, "no_document"),
        ("b", "weekly", "3", None, april(2), april(1), "stale_document"),
        ("b", "monthly", "4", None, april(2), april(2), "no_csv"),
    ],
    "reconcile_uploads": [
        ("b", "raw/north/raw_Done.csv", april(2), 1, april(2), "cleaned"),
        ("b", "raw/resent.csv", april(3), 1, april(2), "stale"),
        ("b", "raw/failed.csv", april(2), 0, None, "failed"),
        ("b", "raw/quiet.csv", april(2), 0, None, "unnoticed"),
        ("intake", "raw/c.csv", april(1), 0, None, "failed"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(spark, folder, case):
    query_name, _, condition = case.partition(": ")
    assert_same_rows(
        collect_sorted_rows(
            all_queries()[query_name](spark, folder).filter(condition or "true")
        ),
        EXPECTED[case],
    )

"""Tests for reporting periods, metrics and the report job. The models, their responses and the API key are fake."""

from __future__ import annotations

import io
import json
import uuid
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_table,
    read_visible_files,
    make_df,
    get_executed_plan,
    run_sql,
    make_sale,
    collect_sorted_rows,
)
from tillroll.functions.markdown import SECTIONS
from tillroll.operators import metrics
from tillroll.operators.narration import narrate
from tillroll.operators.periods import (
    Calendar,
    NoSalesError,
    compute_period_coverage,
    filter_valid_dates,
)
from tillroll.operators.report import build_period_report
from tillroll.plans.reports import run_reports, build_calendar_from_table
from tillroll.plans.restatement import TopSellerReports
from tillroll.queries import reports, reports_sql
from tillroll.sources.narrators import (
    OFFLINE_TEXT_GENERATORS,
    ChatModel,
    CompletionRequest,
)
from tillroll.sources.sales_table import SalesTable

NOW = datetime(2024, 5, 1, 12)
TWO_WEEK_SALES = [
    make_sale("2024-04-04", 7, "10.50"),
    make_sale("2024-4-5", None, 2),
    make_sale("2024-04-12", 8, None),
]


def make_stub_narrator(name, fails_on=None):
    """Create a stub that returns its name and request settings, or times out if the prompt contains ``fails_on``."""

    def generate_text(request):
        if fails_on is not None and fails_on in request.prompt:
            raise TimeoutError("no answer")
        return f"{name} {request.max_tokens} {request.temperature}"

    return SimpleNamespace(name=name, narrate=generate_text)


def test_weeks_start_on_first_sale_date_and_only_period_ends_are_clipped(spark):
    sales_df = make_df(
        spark,
        "sales_history",
        [
            make_sale("2024-03-28"),
            make_sale("2024-4-12"),
            make_sale("2024-04-12"),
            make_sale("2024-13-01"),
        ],
    )
    assert collect_sorted_rows(compute_period_coverage(sales_df)) == [
        ("monthly", "2024-03", date(2024, 3, 1), date(2024, 3, 31), 1, 1, True),
        ("monthly", "2024-04", date(2024, 4, 1), date(2024, 4, 12), 2, 1, True),
        ("weekly", "2024-04-03", date(2024, 3, 28), date(2024, 4, 3), 1, 1, True),
        ("weekly", "2024-04-10", date(2024, 4, 4), date(2024, 4, 10), 0, 0, False),
        ("weekly", "2024-04-12", date(2024, 4, 11), date(2024, 4, 12), 2, 1, True),
    ]


def test_calendar_supports_years_1_to_9999(spark):
    sales_df = make_df(
        spark,
        "sales_history",
        [make_sale("0001-01-02"), make_sale("1582-10-10"), make_sale("9999-12-31")],
    )
    calendar = Calendar.spanning(sales_df)
    labels = [
        label
        for (label,) in collect_sorted_rows(
            calendar.labelled(metrics.top_sellers(sales_df, calendar)), "report_date"
        )
    ]
    assert labels == [
        "0001-01",
        "0001-01-08",
        "1582-10",
        "1582-10-11",
        "9999-12",
        "9999-12-31",
    ]


def test_rankings_handle_ties_returns_and_distinct_store_days(spark):
    line_items = [
        (4, 1, 1, 2),
        (4, 1, 1, 3),
        (5, 1, 1, 1),
        (4, 2, 1, 6),
        (4, 2, 2, 0),
        (4, 3, None, 4),
        (4, 4, 1, -1),
    ]
    rows = [
        make_sale(f"2024-04-0{day}", product, amount, store_id=store)
        for day, product, store, amount in line_items
    ]
    sales_df = make_df(spark, "sales_history", rows)
    calendar = Calendar.spanning(sales_df, ["monthly"])
    by_sales = collect_sorted_rows(
        metrics.top_sellers(sales_df, calendar), "rank", "product_id", "total_sales"
    )
    by_days = collect_sorted_rows(
        metrics.co_purchase_days(sales_df, calendar),
        "rank",
        "product_id",
        "product_days",
    )
    assert by_sales == [(1, 1, 6), (2, 2, 6), (3, 3, 4), (4, 4, -1)]
    assert by_days == [(1, 1, 2), (2, 2, 1), (3, 3, 0)]


def test_top_k_limit_does_not_truncate_unranked_sections(spark):
    sales_df = make_df(
        spark,
        "sales_history",
        [make_sale(date(2024, 9, day), day) for day in range(1, 31)],
    )
    row_counts = dict(
        collect_sorted_rows(
            build_period_report(sales_df, Calendar.spanning(sales_df, ["monthly"]), k=1)
            .groupBy("section")
            .count()
        )
    )
    assert (
        row_counts["top_sellers"],
        row_counts["co_purchase_days"],
        row_counts["weekly_trend"],
    ) == (1, 1, 6)


def test_date_range_prunes_partitions_and_columns(spark, tmp_path):
    table = SalesTable(spark, str(tmp_path / "sales"))
    table.append(filter_valid_dates(make_df(spark, "sales_history", TWO_WEEK_SALES)))
    sales_df = table.read()
    for out_of_range_file in (tmp_path / "sales/dt=2024-04-12").glob("*.parquet"):
        out_of_range_file.write_bytes(b"deliberately not Parquet")
    assert collect_sorted_rows(
        metrics.rank_product_sales_between(
            sales_df, date(2024, 4, 4), date(2024, 4, 5)
        ),
        "rank",
        "product_id",
    ) == [
        (1, 7),
        (2, None),
    ]
    ranked_df = metrics.top_sellers(
        sales_df, Calendar(date(2024, 4, 4), date(2024, 4, 12))
    )
    assert (
        "ReadSchema: struct<product_id:bigint,sale_amount:decimal(18,2)>"
        in get_executed_plan(ranked_df)
    )
    assert get_executed_plan(ranked_df).count("WindowGroupLimit") == 2


def test_prompts_contain_data_block_followed_by_required_sections(spark, awkward_dir):
    prompts = reports.build_report_prompts(spark, awkward_dir).toArrow()
    assert_same_table(
        prompts.select(range(3)), run_sql(reports_sql.PROMPT_DATA_BLOCKS, awkward_dir)
    )
    for row in prompts.to_pylist():
        prefix, suffix = row["prompt"].split(row["data_block"])
        assert row["report_type"] in prefix and "never invent" in prefix
        assert sorted(SECTIONS, key=suffix.index) == list(SECTIONS)
        assert row["system_message"] == "You are a retail data analyst."
        assert (row["max_tokens"], row["temperature"]) == (500, 0.7)


def test_offline_generator_names_top_seller_for_every_period(spark, awkward_dir):
    ranked_rows = run_sql(reports_sql.TOP_SELLERS, awkward_dir).to_pylist()
    top_sellers = {
        (row["report_type"], row["report_date"]): row["product_id"]
        for row in ranked_rows
        if row["rank"] == 1
    }
    narratives = {
        row[:2]: row.llm_summary
        for row in reports.narrate_reports(spark, awkward_dir).collect()
    }
    assert narratives.keys() == top_sellers.keys()
    for period, text in narratives.items():
        assert sorted(SECTIONS, key=text.index) == list(SECTIONS)
        assert f"Product {top_sellers[period] or 'unknown'} led" in text


def test_low_token_limit_falls_back_to_shorter_summary(spark, awkward_dir):
    prompts_df = reports.build_report_prompts(spark, awkward_dir).filter(
        "report_date = '2024-01'"
    )
    limited_prompts_df = prompts_df.drop("max_tokens").selectExpr(
        "*", "explode(array(500, 250, 130, 10)) AS max_tokens"
    )
    models = collect_sorted_rows(
        narrate(limited_prompts_df, OFFLINE_TEXT_GENERATORS), "model"
    )
    assert models == [
        ("offline-full",),
        ("offline-headlines",),
        ("offline-short",),
        (None,),
    ]


def test_report_job_writes_export_and_insight_per_period(spark, tmp_path):
    generators = [
        make_stub_narrator("first", fails_on="2024-04-12"),
        make_stub_narrator("second"),
        make_stub_narrator("third"),
    ]
    run_reports(
        make_df(spark, "sales_history", TWO_WEEK_SALES),
        str(tmp_path),
        ["weekly"],
        generators,
        NOW,
    )
    assert read_visible_files(tmp_path / "actual-sales") == {
        "weekly/actual_2024-04-10.csv": b"product_id,total_sales\n7,10.50\n,2.00",
        "weekly/actual_2024-04-12.csv": b"product_id,total_sales\n8,",
    }
    insights = {
        key: json.loads(body)
        for key, body in read_visible_files(tmp_path / "llm-insights").items()
    }
    common_fields = {
        "report_type": "weekly",
        "generated_on": "2024-05-01T12:00:00.000000Z",
    }
    assert insights == {
        "weekly/report_2024-04-10.json": common_fields
        | {"report_date": "2024-04-10", "llm_summary": "first 500 0.7"},
        "weekly/report_2024-04-12.json": common_fields
        | {"report_date": "2024-04-12", "llm_summary": "second 500 0.7"},
    }


def test_rerun_overwrites_files_and_preserves_insight_for_failed_period(
    spark, tmp_path
):
    run_reports(
        make_df(spark, "sales_history", TWO_WEEK_SALES),
        str(tmp_path),
        ["weekly", "monthly"],
        [make_stub_narrator("old")],
        NOW,
    )
    files_before = read_visible_files(tmp_path)
    generators = [
        make_stub_narrator(name, fails_on="2024-04-12") for name in ("a", "b", "c")
    ]
    corrected_df = make_df(
        spark, "sales_history", [*TWO_WEEK_SALES, make_sale("2024-04-04", 7, 1)]
    )
    run_reports(corrected_df, str(tmp_path), ["weekly"], generators, NOW)

    changed_keys = {
        key
        for key, body in read_visible_files(tmp_path).items()
        if files_before.get(key) != body and "log" not in key
    }
    assert changed_keys == {
        "actual-sales/weekly/actual_2024-04-10.csv",
        "llm-insights/weekly/report_2024-04-10.json",
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/narration-log"), "report_date", "model", "error"
    ) == [
        ("2024-04", "old", None),
        ("2024-04-10", "a", None),
        ("2024-04-12", None, "a: no answer; b: no answer; c: no answer"),
    ]


def test_extending_partial_week_supersedes_its_export_and_insight(spark, tmp_path):
    for extra_sales in ([], [make_sale("2024-04-13")]):
        run_reports(
            make_df(spark, "sales_history", TWO_WEEK_SALES + extra_sales),
            str(tmp_path),
            ["weekly"],
            [make_stub_narrator("a")],
            NOW,
        )
    labels = ["2024-04-10", "2024-04-13"]
    assert sorted(read_visible_files(tmp_path / "actual-sales")) == [
        f"weekly/actual_{label}.csv" for label in labels
    ]
    assert sorted(read_visible_files(tmp_path / "llm-insights")) == [
        f"weekly/report_{label}.json" for label in labels
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/narration-log"), "report_date"
    ) == [(label,) for label in labels]
    archived = sorted(
        key.rpartition("/")[2] for key in read_visible_files(tmp_path / "superseded")
    )
    assert archived == ["actual_2024-04-12.csv", "report_2024-04-12.json"]


def test_empty_model_response_is_logged_as_error(spark, tmp_path):
    empty_response_stub = SimpleNamespace(name="mute", narrate=lambda request: None)
    run_reports(
        make_df(spark, "sales_history", TWO_WEEK_SALES),
        str(tmp_path),
        ["monthly"],
        [empty_response_stub],
        NOW,
    )
    assert not read_visible_files(tmp_path / "llm-insights")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/narration-log"), "error"
    ) == [("mute: empty reply",)]


def test_out_of_range_amount_raises_or_is_quarantined(spark, tmp_path):
    sales_df = make_df(spark, "sales_history", TWO_WEEK_SALES).drop("sale_amount")
    sales_df = sales_df.selectExpr(
        "*", "if(product_id <=> 7, 1e300D, 2.5e25D) AS sale_amount"
    )
    with pytest.raises(Exception, match="too large to report on"):
        metrics.top_sellers(sales_df, Calendar.spanning(sales_df)).collect()
    results_df = run_reports(sales_df, str(tmp_path), ["monthly"]).results
    assert collect_sorted_rows(
        results_df.filter("section = 'holiday_sales'"), "value"
    ) == [(25 * 10**24,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set-aside"), "sale_amount", "reason"
    ) == [(1e300, "amount_too_large")]


def test_calendar_from_table_reads_only_first_and_last_partitions(spark, tmp_path):
    table = SalesTable(spark, str(tmp_path))
    table.append(filter_valid_dates(make_df(spark, "sales_history", TWO_WEEK_SALES)))
    for middle_partition_file in (tmp_path / "dt=2024-04-05").glob("*.parquet"):
        middle_partition_file.write_bytes(b"deliberately not Parquet")
    calendar = build_calendar_from_table(table, table.read(), ["weekly"])
    assert calendar == Calendar(date(2024, 4, 4), date(2024, 4, 12), ("weekly",))


def test_report_job_raises_on_unknown_mode_or_no_valid_sales(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown report mode"):
        run_reports(
            make_df(spark, "sales_history", TWO_WEEK_SALES), str(tmp_path), ["daily"]
        )
    with pytest.raises(NoSalesError):
        run_reports(
            make_df(spark, "sales_history", [make_sale("2023-02-30")]),
            str(tmp_path),
            ["weekly"],
        )
    assert not read_visible_files(tmp_path)


def test_spark_job_count_does_not_grow_with_period_count(spark, tmp_path):
    def count_spark_jobs(num_weeks):
        sales_df = make_df(
            spark,
            "sales_history",
            [
                make_sale(date(2020, 1, 1) + timedelta(weeks=n % num_weeks))
                for n in range(200)
            ],
        )
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counting jobs")
        run_reports(sales_df, str(tmp_path / job_group), ["weekly"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_spark_jobs(200) <= count_spark_jobs(2)


def test_chat_model_sends_system_and_user_messages_and_returns_first_choice(
    monkeypatch,
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.StringIO(
            json.dumps(
                {"choices": [{"message": {"content": text}} for text in ("one", "two")]}
            )
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("TILLROLL_MODEL_KEY", "made-up")
    assert (
        ChatModel("small", "https://models.example/v1/").narrate(
            CompletionRequest("role", "task", 500, 0.7)
        )
        == "one"
    )
    (request,) = sent_requests
    assert request.full_url == "https://models.example/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer made-up"
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "role"},
            {"role": "user", "content": "task"},
        ],
        "max_tokens": 500,
        "temperature": 0.7,
    }


def test_late_arriving_sales_restate_only_affected_periods(spark, tmp_path):
    initial_rows = [make_sale("2024-03-01", 1, 5), make_sale("2024-04-04", 1, 5)]
    late_rows = [make_sale("2024-04-05", 2, 9)]
    initial_df, late_df, all_sales_df = (
        make_df(spark, "sales_history", rows)
        for rows in (initial_rows, late_rows, initial_rows + late_rows)
    )
    report_store = TopSellerReports(spark, str(tmp_path), anchor=date(2024, 4, 11))
    report_store.refresh(initial_df, initial_df)
    unaffected_files = {
        key: body
        for key, body in read_visible_files(tmp_path).items()
        if "2024-04" not in key
    }

    restated_df = (
        report_store.restate(all_sales_df, late_df)
        .filter("report_type = 'weekly'")
        .drop("report_type")
    )
    assert collect_sorted_rows(restated_df) == [
        (date(2024, 2, 29), 1, 1, 5, False, 1, 5),
        (date(2024, 4, 4), 1, 2, 9, True, None, None),
        (date(2024, 4, 4), 2, 1, 5, True, 1, 5),
    ]
    assert (
        len(unaffected_files) == 2
        and unaffected_files.items() <= read_visible_files(tmp_path).items()
    )
    rows_before_rerun = collect_sorted_rows(report_store.read())
    report_store.refresh(all_sales_df, late_df)
    assert collect_sorted_rows(report_store.read()) == rows_before_rerun

"""Tests for insights, documents, digests and the end-to-end pipeline. Model responses and narratives are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests.support import (
    read_visible_files,
    make_df,
    make_sale,
    stop_once,
    collect_sorted_rows,
)
from tillroll.operators.insights import parse_insight_versions
from tillroll.plans import chain
from tillroll.plans.chain import Chain
from tillroll.plans.digest import run_digest
from tillroll.plans.documents import run_documents
from tillroll.plans.insights import InsightStore
from tillroll.sources.sales_table import SalesTable, scratch_table_name
from tillroll.sources.tables import read_table
from tillroll.sources.uploads import read_insight_files

NOW = datetime(2024, 6, 21, 10)


def write_insight(bucket_dir, key, body):
    path = bucket_dir / "llm-insights" / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)


def test_malformed_insight_file_does_not_fail_read(spark, tmp_path):
    payload = {
        "report_type": "monthly",
        "generated_on": "2024-03-05T07:08:09.5Z",
        "other": 1,
    }
    write_insight(tmp_path, "weekly/report_1.json", json.dumps(payload, indent=2))
    write_insight(tmp_path, "weekly/report_2.json", json.dumps(payload)[:-5])
    insights_df = parse_insight_versions(
        read_insight_files(spark, str(tmp_path), "b")
    ).drop("version_id", "bucket_name")
    assert collect_sorted_rows(insights_df) == [
        (
            "llm-insights/weekly/report_1.json",
            True,
            True,
            "monthly",
            None,
            datetime(2024, 3, 5, 7, 8, 9, 500000),
            "",
        ),
        ("llm-insights/weekly/report_2.json", False, True, None, None, None, None),
    ]


def test_publish_stores_json_and_is_idempotent(spark, awkward_dir, tmp_path):
    store = InsightStore(spark, str(tmp_path))
    calls_df = read_table(spark, awkward_dir, "model_calls")
    store.import_files(read_table(spark, awkward_dir, "insight_files"))
    before = {row[1:3]: row.body for row in store.read().collect()}
    results = store.publish(calls_df).collect()
    after = {row[1:3]: row.body for row in store.read().collect()}

    assert {row.action for row in results} == {"inserted", "replaced", "kept"}
    assert store.read().count() == len(results)
    for row in results:
        if row.action == "kept":
            assert after[row[:2]] == before[row[:2]]
        else:
            document = json.loads(after[row[:2]])
            assert list(document) == [
                "report_type",
                "report_date",
                "generated_on",
                "llm_summary",
            ]
            assert (document["generated_on"], document["llm_summary"]) == (
                row.generated_on,
                row.llm_summary,
            )

    files = read_visible_files(tmp_path)
    assert {row.action for row in store.publish(calls_df).collect()} == {"kept"}
    assert read_visible_files(tmp_path) == files


def test_document_job_records_invalid_files_and_overwrites_documents(spark, tmp_path):
    bucket_dir = tmp_path / "bucket"
    output_dir = tmp_path / "output"
    assert (
        run_documents(spark, str(bucket_dir), str(output_dir), "b")
        .documents()
        .isEmpty()
    )
    write_insight(
        bucket_dir,
        "weekly/report_2024-04-10.json",
        json.dumps({"llm_summary": "one\ntwo\nthree"}, indent=2),
    )
    write_insight(bucket_dir, "monthly/report_2024-04.json", '{"llm_summary": "cut o')
    write_insight(bucket_dir, "monthly/report_2024-05.json", "")
    write_insight(bucket_dir, "readme.json", "{}")
    run_documents(spark, str(bucket_dir), str(output_dir), "b", brand="Acme")
    write_insight(
        bucket_dir,
        "weekly/report_2024-04-10.json",
        json.dumps({"llm_summary": "# Summary\n---\n- **new**"}),
    )
    result = run_documents(spark, str(bucket_dir), str(output_dir), "b", brand="Acme")

    assert collect_sorted_rows(
        result.documents().filter("status = 'ok'"), "title", "document_key", "content"
    ) == [
        (
            "Acme Weekly Report · 2024-04-10",
            "pdf-reports/weekly/Acme_Weekly_2024-04-10.pdf",
            "Summary\n• new",
        )
    ]
    assert collect_sorted_rows(result.errors(), "status") == [
        ("bad_json",),
        ("bad_json",),
        ("bad_key",),
    ]
    assert {
        key.split("/")[0] for key in read_visible_files(output_dir / "documents")
    } == {
        "reports=weekly",
        "reports=monthly",
        "reports=other",
    }
    assert collect_sorted_rows(result.listing(), "object_key") == [
        ("pdf-reports/weekly/Acme_Weekly_2024-04-10.pdf",)
    ]


def test_buckets_share_outbox_and_empty_rerun_lists_no_reports(spark, tmp_path):
    def run_bucket_digest(bucket, **options):
        listing = [
            (
                bucket,
                "pdf-reports/weekly/Retail_Weekly_2024-05-31.pdf",
                1,
                datetime(2024, 6, 1),
            )
        ]
        return run_digest(
            make_df(spark, "bucket_objects", listing), str(tmp_path), NOW, **options
        ).document_count

    assert [
        run_bucket_digest("a"),
        run_bucket_digest("b"),
        run_bucket_digest("a", recent_only=True),
    ] == [1, 1, 0]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "bucket_name", "report_count", "subject"
    ) == [
        ("a", 0, None),
        ("b", 1, "Retail Report Digest"),
    ]


def test_digest_overwrites_only_its_run_date(spark, tmp_path):
    listing = [
        (
            "b",
            "pdf-reports/monthly/Retail_Monthly_2024-05.pdf",
            1,
            datetime(2024, 6, 1),
        ),
        (
            "b",
            "pdf-reports/weekly/Retail_Weekly_2024-05-31.pdf",
            1,
            datetime(2024, 6, 1),
        ),
        ("quiet", "pdf-reports/weekly/notes.txt", 1, NOW),
    ]
    objects_df = make_df(spark, "bucket_objects", listing)
    outbox_dir = str(tmp_path)
    run_digest(objects_df, outbox_dir, datetime(2024, 6, 14))
    assert run_digest(objects_df, outbox_dir, NOW, recent_only=True).document_count == 1
    result = run_digest(objects_df, outbox_dir, NOW)
    assert result.document_count == 2
    assert result.messages.first().body == (
        "Hi,\n\nHere are the latest Retail reports:\n\n"
        "📄 Weekly Report – 2024-05-31:\npdf-reports/weekly/Retail_Weekly_2024-05-31.pdf\n\n"
        "📄 Monthly Report – 2024-05:\npdf-reports/monthly/Retail_Monthly_2024-05.pdf\n\n"
        "Best,\nRetail Bot"
    )
    assert spark.read.parquet(outbox_dir).count() == 2
    assert collect_sorted_rows(
        run_digest(objects_df, outbox_dir, NOW, max_entries=1).messages,
        "part",
        "report_count",
    ) == [(1, 1), (2, 1)]


@pytest.mark.parametrize(
    ("owner", "stage"),
    [(SalesTable, "register"), (chain, "run_documents"), (chain, "run_digest")],
)
def test_pipeline_retry_after_failure_does_not_append_duplicates(
    spark, tmp_path, owner, stage
):
    history_df = make_df(
        spark,
        "sales_history",
        [make_sale("2024-04-04", 7, 5), make_sale("never", 7, 100)],
    )
    common_fields = {"source_file": "new.csv", "product_id": "7.0", "sale_amount": "2"}
    uploads_df = make_df(
        spark,
        "upload_rows",
        [
            common_fields | {"row_no": 1, "dt": "3/28/2024"},
            common_fields | {"row_no": 2, "dt": "4/4/2024"},
        ],
    )

    def run_pipeline(table_name):
        pipeline = Chain(spark, str(tmp_path), "b", table_name)
        pipeline.import_history(history_df)
        return pipeline, pipeline.run(uploads_df, now=NOW)

    with scratch_table_name(spark) as table_name:
        with stop_once(owner, stage):
            run_pipeline(table_name)
        pipeline, result = run_pipeline(table_name)
        assert spark.table(table_name).count() == 3

    assert collect_sorted_rows(
        pipeline.upload_share(result.reports.calendar),
        "report_date",
        "total_sales",
        "row_count",
        "new_rows",
    ) == [
        ("2024-03", 2, 1, 1),
        ("2024-04", 7, 2, 1),
        ("2024-04-03", 2, 1, 1),
        ("2024-04-04", 7, 2, 1),
    ]
    assert [
        len(read_visible_files(tmp_path / name))
        for name in ("actual-sales", "llm-insights")
    ] == [4, 4]
    assert result.documents.lines().filter("kind = 'subheading'").count() == 16
    assert (result.digest.document_count, result.digest.messages.count()) == (4, 1)


def test_pipeline_quarantines_out_of_range_amounts(spark, tmp_path):
    rows = [
        {"source_file": amount, "row_no": 1, "dt": "2024-04-04", "sale_amount": amount}
        for amount in ("1e16", "-1e30")
    ]
    pipeline = Chain(spark, str(tmp_path), "b")
    assert [
        pipeline.run(make_df(spark, "upload_rows", rows)).digest.document_count
        for _ in range(2)
    ] == [2, 2]
    assert collect_sorted_rows(pipeline.table.read(), "sale_amount") == [(10**16,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set-aside"), "sale_amount", "reason"
    ) == [(-1e30, "amount_too_large")]

"""Streaming tests covering late data, duplicate rows and micro-batch replay after an injected post-write failure.

All notifications, narratives and malformed files here are synthetic test data.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    make_arrow_table,
    read_visible_files,
    make_df,
    write_file,
    make_sale,
    stop_once,
    collect_sorted_rows,
    write_tables,
)
from tillroll.operators.periods import Calendar
from tillroll.operators.report import build_period_report
from tillroll.plans.catalog import PartitionCatalog
from tillroll.plans.documents import DocumentStore
from tillroll.plans.ingest import Ingestion, UploadLog
from tillroll.plans.reports import Publisher
from tillroll.runtime import MAX_UNSPLIT_GROUP_ROWS, session_settings
from tillroll.sources.sales_table import scratch_table_name
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import watch_table
from tillroll.sources.uploads import watch_insight_files, watch_uploads
from tillroll.streaming.actions import NotificationHandler, ObjectStore
from tillroll.streaming.chain import StreamingPipeline
from tillroll.streaming.notices import read_queues, start_registration, start_routing
from tillroll.streaming.publishing import (
    get_mailings_table,
    start_documents,
    start_mailings,
)
from tillroll.streaming.sales import (
    LiveReports,
    get_city_daily_totals_table,
    start_city_days,
    start_period_reports,
)
from tillroll.streaming.uploads import start_ingest

ANCHOR_DATE = date(2024, 4, 4)


def day(day_of_month, *time_parts):
    return datetime(2024, 4, day_of_month, *time_parts)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feeder(spark, tmp_path):
    """Return a factory for functions that write rows to a job's input directory and run the job to completion.

    Each file's mtime is a year earlier than the previous one, simulating a backfill copied with timestamps preserved.
    """

    def make_feed(table, start_query, sink):
        def feed(rows):
            (tmp_path / "inbox").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows),
                path := tmp_path / "inbox" / f"{uuid.uuid4().hex}.parquet",
            )
            os.utime(
                path, (time.time() - 365 * 86_400 * len(os.listdir(path.parent)),) * 2
            )
            stream_df = watch_table(spark, str(tmp_path / "inbox"), table)
            start_query(stream_df, sink, str(tmp_path / "state")).awaitTermination()

        return feed

    return make_feed


def test_uploads_are_appended_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with scratch_table_name(spark) as table_name:
        ingestion = Ingestion(spark, output, table_name)

        def feed(**csv_files):
            for name, content in csv_files.items():
                (input_dir / f"{name}.csv").write_text(content)
            start_ingest(
                watch_uploads(spark, str(input_dir)), ingestion, str(tmp_path / "state")
            ).awaitTermination()

        feed(first="dt,sale_amount\n2024-04-04,1\n", bad='dt\n"open')
        assert spark.table(table_name).count() == 1
        with stop_once(UploadLog, "record"):
            feed(second="sale_amount,date\n2,2024-04-04\n4,2024-04-01\n")
        feed(third="dt\n2024-04-04\n")
        assert spark.table(table_name).count() == 4
    assert collect_sorted_rows(ingestion.day_totals()) == [
        (date(2024, 4, 1), 1, 1, 4.0, None),
        (date(2024, 4, 4), 3, 3, 3.0, None),
    ]
    assert collect_sorted_rows(ingestion.log.statuses(), "status") == [
        ("ok",),
        ("ok",),
        ("ok",),
        ("unreadable",),
    ]


def test_old_overwritten_empty_and_hidden_uploads_are_ingested_once(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    ingestion = Ingestion(spark, output)

    def run_stream():
        start_ingest(
            watch_uploads(spark, str(input_dir)), ingestion, str(tmp_path / "state")
        ).awaitTermination()

    write_file(input_dir, "a.csv", b"dt,sale_amount\n2024-04-04,1\n", day(9))
    run_stream()
    write_file(input_dir, "a.csv", b"dt,sale_amount\n2024-04-04,2\n", day(10))
    write_file(input_dir, "empty.csv", b"")
    write_file(
        input_dir, "old.csv", b"dt,sale_amount\n2024-04-04,3\n", datetime(2023, 12, 1)
    )
    for key in ("_x.csv", ".y.csv", "_east/z.csv"):
        write_file(input_dir, key, b"dt,sale_amount\n2024-04-04,4\n")
    run_stream(), run_stream()
    expected_rows = [
        (".y.csv", 4),
        ("_east/z.csv", 4),
        ("_x.csv", 4),
        ("a.csv", 1),
        ("a.csv", 2),
        ("old.csv", 3),
    ]
    assert (
        collect_sorted_rows(ingestion.table.read(), "source_file", "sale_amount")
        == expected_rows
    )
    expected_statuses = sorted(
        [("empty.csv", "empty"), *((key, "ok") for key, _ in expected_rows)]
    )
    assert (
        collect_sorted_rows(ingestion.log.statuses(), "object_key", "status")
        == expected_statuses
    )


def test_overwritten_insight_file_replaces_document_lines(spark, tmp_path, output):
    document_store = DocumentStore(spark, output)
    for modified_day, text in ((9, "old\\nlines"), (1, "new")):
        write_file(
            tmp_path,
            "llm-insights/weekly/report_1.json",
            f'{{"llm_summary": "{text}"}}'.encode(),
            day(modified_day),
        )
        insights_df = watch_insight_files(spark, str(tmp_path), "b")
        start_documents(
            insights_df, document_store, f"{tmp_path}/state"
        ).awaitTermination()
    assert collect_sorted_rows(document_store.lines(), "text") == [("new",)]


def test_streaming_pipeline_builds_documents_from_csv_end_to_end(spark, tmp_path):
    pipeline = StreamingPipeline(spark, str(tmp_path), "b", ANCHOR_DATE)

    def upload_and_run(csv_rows, modified_day):
        write_file(
            tmp_path,
            "raw/a.csv",
            f"dt,product_id,sale_amount\n{csv_rows}".encode(),
            day(modified_day),
        )
        pipeline.start(f"{tmp_path}/raw", f"{tmp_path}/state")

    upload_and_run("2024-03-01,7,1\n2024-04-04,7,2", 5)
    march_insight = (tmp_path / "llm-insights/monthly/report_2024-03.json").read_bytes()
    with stop_once(Publisher, "publish", after=True):
        upload_and_run("2024-04-06,8,3", 7)
    upload_and_run("2024-04-06,8,3", 7)

    periods = pipeline.periods().toArrow()
    march_csv = "product_id,total_sales\n7,1.00"
    april_csv = "product_id,total_sales\n8,3.00\n7,2.00"
    assert collect_sorted_rows(
        periods, "report_date", "row_count", "csv_content", "document_key"
    ) == [
        ("2024-03", 1, march_csv, "pdf-reports/monthly/Retail_Monthly_2024-03.pdf"),
        ("2024-03-06", 1, march_csv, "pdf-reports/weekly/Retail_Weekly_2024-03-06.pdf"),
        ("2024-04", 2, april_csv, "pdf-reports/monthly/Retail_Monthly_2024-04.pdf"),
        ("2024-04-06", 2, april_csv, "pdf-reports/weekly/Retail_Weekly_2024-04-06.pdf"),
    ]
    for row_count, summary, content in collect_sorted_rows(
        periods, "row_count", "llm_summary", "content"
    ):
        assert (
            f"Product {6 + row_count} led" in summary
            and f"Product {6 + row_count} led" in content
        )
    assert (
        tmp_path / "llm-insights/monthly/report_2024-03.json"
    ).read_bytes() == march_insight
    assert pipeline.ingestion.table.day_names() == [
        "2024-03-01",
        "2024-04-04",
        "2024-04-06",
    ]


@pytest.mark.parametrize("whole_rows", [1000, 2])
def test_object_version_as_of_notification_time_is_processed_once(
    spark, tmp_path, output, whole_rows
):
    insight_key = "llm-insights/weekly/report_1.json"
    upload_specs = [(1, 2, 1), (2, 4, 10), (3, 4, 100), (4, 9, 1000)]
    uploads = [
        (
            upload_id,
            "raw/a b.csv",
            day(upload_day),
            f"dt,sale_amount\n2024-04-01,{amount}",
        )
        for upload_id, upload_day, amount in upload_specs
    ]
    insight_versions = [
        (1, "b", insight_key, day(2), "{cut"),
        (2, "b", insight_key, day(5), '{"llm_summary": "a\\nb"}'),
    ]
    objects_dir = write_tables(
        tmp_path / "objects", upload_files=uploads, insight_files=insight_versions
    )
    handler = NotificationHandler(ObjectStore(spark, objects_dir, "b"), output)

    def send_notifications(**days_by_source):
        for source, event_days in days_by_source.items():
            payload = awkward.build_s3_notification(
                ("b", "raw/a+b.csv"), ("b", insight_key), ("c", "raw/a+b.csv")
            )
            rows = [(event_day, day(event_day), payload) for event_day in event_days]
            make_df(spark, "storage_events", rows).write.mode("append").parquet(
                f"{tmp_path}/{source}"
            )
        streams = {
            source: watch_table(spark, f"{tmp_path}/{source}", "storage_events")
            for source in days_by_source
        }
        with session_settings(spark, {MAX_UNSPLIT_GROUP_ROWS.key: whole_rows}):
            handler.start(streams, f"{tmp_path}/state")[-1].awaitTermination()

    with stop_once(DocumentStore, "keep_newest", after=True):
        send_notifications(north=[6, 6], south=[])
    send_notifications(north=[6, 1], south=[3, 4])
    assert collect_sorted_rows(handler.read().drop("object_key")) == [
        ("b", 1, "clean", day(3), "ok", 1, 1.0, None),
        ("b", 1, "document", day(3), "bad_json", 0, None, None),
        (
            "b",
            2,
            "document",
            day(6),
            "ok",
            2,
            None,
            "pdf-reports/weekly/Retail_Weekly_1.pdf",
        ),
        ("b", 3, "clean", day(4), "ok", 1, 100.0, None),
        ("b", None, "clean", day(1), "missing", 0, None, None),
        ("b", None, "document", day(1), "missing", 0, None, None),
        ("c", None, "clean", day(1), "missing", 0, None, None),
    ]
    assert collect_sorted_rows(handler.ingestion.table.read(), "sale_amount") == [
        (1,),
        (100,),
    ]
    assert collect_sorted_rows(handler.documents.lines(), "text") == [("a",), ("b",)]


def test_notifications_are_routed_exactly_once(spark, tmp_path, output, feeder):
    feed = feeder("storage_events", start_routing, output)
    first_event = (
        1,
        day(1),
        awkward.build_s3_notification(
            ("b", "raw/a+b.csv"), ("b", "llm-insights%2Fx"), ("b", None)
        ),
    )
    feed([first_event, first_event, (2, day(2), "{cut")])
    feed(
        [
            first_event,
            (
                3,
                day(20),
                awkward.build_s3_notification(
                    ("b", "retail-cleaned-data/x"), ("b", "RAW/x")
                ),
            ),
        ]
    )
    for commit_file in (tmp_path / "state/commits").glob("*1*"):
        commit_file.unlink()
    feed([first_event])
    assert collect_sorted_rows(
        read_queues(spark, output),
        "event_id",
        "record_no",
        "object_key",
        "route",
        "payload",
    ) == [
        (1, 1, "raw/a b.csv", "clean", None),
        (1, 2, "llm-insights/x", "document", None),
        (1, 3, None, "invalid", first_event[2]),
        (2, 0, None, "invalid", "{cut"),
        (3, 1, "retail-cleaned-data/x", "register", None),
        (3, 2, "RAW/x", "ignore", None),
    ]


def test_partition_registration_counts_each_file_once(spark, output, feeder):
    def make_event(event_id, event_day, *keys):
        return (
            event_id,
            day(event_day),
            awkward.build_s3_notification(
                *(("b", f"retail-cleaned-data/{key}") for key in keys)
            ),
        )

    catalog = PartitionCatalog(spark, output)
    catalog.import_known(
        make_df(
            spark,
            "catalog_partitions",
            [("b", "known", day(1)), ("b", "quiet", day(1))],
        )
    )
    feed = feeder("storage_events", start_registration, catalog)
    feed([make_event(1, 9, "dt=known/a", "dt=new/a")])
    with stop_once(PartitionCatalog, "announce", after=True):
        feed(
            [
                make_event(1, 9, "dt=known/a", "dt=new/a"),
                make_event(2, 5, "dt%3Dnew/a", "dt=new/b", "dt=marker/"),
            ]
        )
    feed([make_event(3, 7, "dt=known/b")])
    assert collect_sorted_rows(
        catalog.read(), "dt", "is_new", "announced_files", "first_announced_at"
    ) == [
        ("known", False, 2, day(7)),
        ("new", True, 2, day(5)),
        ("quiet", False, 0, None),
    ]


def test_incremental_reports_match_full_recomputation(spark, output, feeder):
    rows = awkward.generate_tables()["sales_history"]
    reports = LiveReports(spark, output, ANCHOR_DATE)
    feed = feeder("sales_history", start_period_reports, reports)
    feed([make_sale("no date")])
    feed(rows[:300])
    with stop_once(LiveReports, "add_batch", after=True):
        feed(rows[300:600])
    feed(rows[600:])
    sales_df = make_df(spark, "sales_history", rows)
    assert collect_sorted_rows(
        reports.read().drop("period_start")
    ) == collect_sorted_rows(
        build_period_report(sales_df, Calendar.spanning(sales_df, anchor=ANCHOR_DATE))
    )


def test_batch_rewrites_only_affected_periods_and_previously_open_week(
    spark, output, feeder
):
    reports = LiveReports(spark, output, ANCHOR_DATE)
    feed = feeder("sales_history", start_period_reports, reports)
    feed([make_sale("2024-02-15"), make_sale("2024-04-05")])
    february_files = {
        key: content
        for key, content in read_visible_files(f"{output}/results").items()
        if "2024-02" in key
    }
    feed([make_sale("2024-05-31")])
    report_dates = collect_sorted_rows(
        reports.read().filter("report_type = 'weekly'").select("report_date").distinct()
    )
    assert report_dates == [("2024-02-21",), ("2024-04-10",), ("2024-05-31",)]
    assert (
        len(february_files) == 2
        and february_files.items() <= read_visible_files(f"{output}/results").items()
    )


def test_city_totals_count_late_rows_and_distinct_stores(spark, output, feeder):
    totals_table = get_city_daily_totals_table(spark, output)
    feed = feeder("sales_history", start_city_days, totals_table)
    feed(
        [
            make_sale("2024-04-04", loaded_at=day(11, 23, 59)),
            make_sale("2024-04-05", 1, None, city_id=None, loaded_at=day(5)),
        ]
    )
    with stop_once(PartitionedTable, "upsert", after=True):
        feed(
            [
                make_sale("2024-4-4", store_id=store_id, loaded_at=day(12))
                for store_id in (1, 2, None)
            ]
        )
    feed([make_sale("2024-04-04", store_id=2, loaded_at=day(4))])
    assert collect_sorted_rows(totals_table.read()) == [
        (date(2024, 4, 4), 1, 5, 5, 2, 3, day(12)),
        (date(2024, 4, 5), None, 1, None, 1, 0, day(5)),
    ]


def test_only_latest_insight_version_has_document_lines(spark, output, feeder):
    def make_insight_version(version_id, name, modified_day, text):
        body = text and json.dumps({"llm_summary": text})
        return (
            version_id,
            "b",
            f"llm-insights/weekly/report_{name}.json",
            day(modified_day),
            body,
        )

    document_store = DocumentStore(spark, output)
    feed = feeder("insight_files", start_documents, document_store)
    feed(
        [
            make_insight_version(1, "shrinks", 1, "a\nb\nc"),
            make_insight_version(2, "early", 9, "newest"),
            make_insight_version(3, "breaks", 1, "fine"),
        ]
    )
    with stop_once(DocumentStore, "publish", after=True):
        feed(
            [
                make_insight_version(4, "shrinks", 1, "short"),
                make_insight_version(5, "early", 2, "stale\nstale"),
            ]
        )
    feed([make_insight_version(6, "breaks", 2, None)])
    assert collect_sorted_rows(
        document_store.lines(), "report_date", "version_id", "text"
    ) == [
        ("early", 2, "newest"),
        ("shrinks", 4, "short"),
    ]
    assert collect_sorted_rows(document_store.errors(), "version_id", "status") == [
        (6, "bad_json")
    ]


def test_late_document_is_added_to_its_scheduled_mailing(spark, output, feeder):
    def make_document(key, *timestamp_parts):
        return "b", f"pdf-reports/{key}.pdf", 1, day(*timestamp_parts)

    mailings_table = get_mailings_table(spark, output)
    feed = feeder("bucket_objects", start_mailings, mailings_table)
    feed(
        [
            make_document("monthly/a", 5, 10),
            make_document("weekly/next", 5, 10, 0, 0, 1),
        ]
    )
    with stop_once(PartitionedTable, "upsert", after=True):
        feed([make_document("weekly/z", 1)])
    feed([make_document("weekly/b", 2)])
    assert collect_sorted_rows(mailings_table.read().drop("bucket_name")) == [
        (
            day(5, 10),
            2,
            1,
            "pdf-reports/weekly/b.pdf\npdf-reports/weekly/z.pdf\npdf-reports/monthly/a.pdf",
        ),
        (day(12, 10), 1, 0, "pdf-reports/weekly/next.pdf"),
    ]

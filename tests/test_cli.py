"""Tests that run every CLI command on small input directories."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.support import read_visible_files, write_file, collect_sorted_rows
from tillroll import cli

UPLOAD_CSV = "dt,product_id,store_id,city_id,sale_amount\n2024-04-04,7,1,1,2.50\n2024-04-12,8,1,1,4\n"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        assert cli.main(list(map(str, args))) == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/sales.csv").write_text(UPLOAD_CSV)
    return tmp_path / "raw"


@pytest.mark.parametrize(("flags", "leader"), [(["--keep-ids"], b"7"), ([], b"7.0")])
def test_jobs_consume_upstream_output(run, inbox, tmp_path, flags, leader):
    assert run("ingest", "--input", inbox, "--output", tmp_path, *flags) == {"ok": 1}
    sales_dir = tmp_path / "retail-cleaned-data"
    assert run(
        "report",
        "--sales",
        sales_dir,
        "--output",
        tmp_path,
        "--mode",
        "weekly",
        "monthly",
    ) == {
        "periods": 3,
        "narrated": 3,
    }
    assert read_visible_files(tmp_path / "actual-sales")[
        "weekly/actual_2024-04-10.csv"
    ].endswith(b"\n" + leader + b",2.50")
    assert run("documents", "--input", tmp_path, "--output", tmp_path) == {"ok": 3}
    digest_args = [
        "digest",
        "--input",
        tmp_path,
        "--from-documents",
        "--output",
        tmp_path / "outbox",
    ]
    assert run(*digest_args) == {"messages": 1, "documents": 3}
    assert run(*digest_args, "--recent-only", "--as-of", "2001-01-01T10:00+02:00") == {
        "messages": 0,
        "documents": 0,
    }
    document_stream_args = [
        "--output",
        tmp_path / "streamed",
        "--checkpoint",
        tmp_path / "state",
    ]
    assert run(
        "stream-documents", "--input", tmp_path, "--from-files", *document_stream_args
    ) == {"batches": 1}
    report_stream_args = [
        "--output",
        tmp_path / "live",
        "--checkpoint",
        tmp_path / "live-state",
        "--anchor",
        "2024-04-04",
    ]
    assert run("stream-reports", "--input", sales_dir, *report_stream_args) == {
        "batches": 1
    }
    assert read_visible_files(tmp_path / "live/actual-sales") == read_visible_files(
        tmp_path / "actual-sales"
    )
    assert run("compact", "--input", sales_dir) == {"files_before": 2, "files_after": 2}


def test_chain_validates_and_reads_whole_files(spark, run, inbox, tmp_path):
    (inbox / "notes.csv").write_text(
        'note,dt,sale_amount\n"a\nb",4/4/24,7\nc,4/4/24,7\n'
    )
    (inbox / "too wide.csv").write_text("dt,sale_amount\n2024-04-04,100,0\n")
    summary = run(
        "chain",
        "--input",
        inbox,
        "--output",
        tmp_path / "bucket",
        "--date-pattern",
        "M/d/yy",
    )
    assert summary == {"periods": 3, "narrated": 3, "documents": 3}
    sales_df = spark.read.parquet(f"{tmp_path}/bucket/retail-cleaned-data")
    assert collect_sorted_rows(sales_df, "sale_amount") == [(2.5,), (4,), (7,), (7,)]
    assert len(read_visible_files(tmp_path / "bucket/rejected/unreadable")) == 1


def test_export_and_digest_from_pdf_files(run, inbox, tmp_path):
    assert run("export", "--input", inbox, "--output", tmp_path) == {"ok": 1}
    write_file(tmp_path, "pdf-reports/weekly/a.pdf", b"")
    assert (
        run(
            "digest",
            "--input",
            tmp_path,
            "--from-files",
            "--output",
            tmp_path / "outbox",
        )["documents"]
        == 1
    )


def test_catalog_publish_and_query(spark, run, awkward_dir, tmp_path):
    listing_path = f"{awkward_dir}/bucket_objects.parquet"
    partitions_path = f"{awkward_dir}/catalog_partitions.parquet"
    assert {"added", "empty"} <= run(
        "catalog",
        "--input",
        listing_path,
        "--known",
        partitions_path,
        "--output",
        tmp_path / "a",
    ).keys()
    assert list(
        run(
            "publish",
            "--input",
            f"{awkward_dir}/model_calls.parquet",
            "--output",
            tmp_path / "b",
        )
    ) == ["inserted"]
    summary = run(
        "query", "sales_date_bounds", "--input", awkward_dir, "--save", tmp_path / "c"
    )
    assert summary == {"columns": spark.read.parquet(str(tmp_path / "c")).columns}


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["stream-ingest"], None),
        (["stream-routes"], "storage_events"),
        (["stream-catalog"], "storage_events"),
        (["stream-reports", "--anchor", "2024-01-01"], "sales_history"),
        (["stream-city-days"], "sales_history"),
        (["stream-documents"], "insight_files"),
        (["stream-digests"], "bucket_objects"),
    ],
)
def test_scheduled_stream_processes_new_data_and_stops(
    run, awkward_dir, inbox, tmp_path, command, table
):
    if table:
        inbox = tmp_path / "rows"
        inbox.mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", inbox)
    args = [
        *command,
        "--input",
        inbox,
        "--output",
        tmp_path / "output",
        "--checkpoint",
        tmp_path / "state",
    ]
    assert run(*args) == ({"batches": 1} if table else {"ok": 1})
    first_run_files = read_visible_files(tmp_path / "output")
    assert run(*args) == ({"batches": 0} if table else {"ok": 1})
    assert (
        first_run_files and read_visible_files(tmp_path / "output") == first_run_files
    )


def test_failed_run_prints_reason_to_stderr(run, empty_dir, capsys):
    assert cli.main(["query", "sales_date_bounds", "--input", empty_dir]) == 1
    assert "no valid date" in capsys.readouterr().err

"""Tests for the ingest job using files on disk. All malformed CSV is synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

import pytest

from tests import awkward, brute_force
from tests.support import (
    read_visible_files,
    make_df,
    write_file,
    stop_once,
    collect_sorted_rows,
)
from tillroll.operators.cleaning import (
    HOURLY_COLUMNS,
    ID_AND_FLAG_COLUMNS,
    STANDARD_LAYOUT,
)
from tillroll.operators.csv_parsing import parse_files, align_blocks_to_records
from tillroll.operators.csv_uploads import (
    clean_files,
    build_cleaned_schema,
    infer_column_roles,
    select_records_by_name,
)
from tillroll.operators.listings import reconcile_uploads
from tillroll.plans.export import CsvExport
from tillroll.plans.ingest import Ingestion, UploadLog, run_ingest
from tillroll.runtime import CSV_BLOCK_BYTES, session_settings
from tillroll.sources.files import list_files
from tillroll.sources.sales_table import scratch_table_name
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.uploads import watch_uploads
from tillroll.streaming.uploads import start_ingest

UPLOADED_AT = datetime(2024, 4, 9, 8, 7, 6)
MANIFEST_SCHEMA = (
    "path string, file_id bigint, object_key string, uploaded_at timestamp_ntz"
)


def parse_csv_bodies(spark, bodies):
    return parse_files(
        make_df(
            spark,
            "upload_files",
            [(n, "a.csv", UPLOADED_AT, body) for n, body in enumerate(bodies)],
        )
    )


def random_csv(rng):
    numbers = [
        cell
        for cell in awkward.NUMBERS
        if cell is None or brute_force.number(cell) is not None
    ]
    choices = {
        "DT": awkward.DATES,
        "Sale Amount": awkward.NUMBERS,
        "city": awkward.TEXTS,
        "Note": awkward.TEXTS,
    }
    choices |= {
        "shelf life": numbers,
        "discount": rng.choice((numbers, awkward.NUMBERS)),
        "hours_sale": ("[0]", None),
    }
    columns = ["DT", *rng.sample(list(choices)[1:], rng.randint(0, 6))]
    rng.shuffle(columns)
    records = [
        ",".join(f'"{rng.choice(choices[name]) or ""}"' for name in columns)
        for _ in range(rng.randint(1, 9))
    ]
    return rng.choice(("\n", "\r\n")).join(
        [",".join(columns), *rng.choices(records, k=12)]
    )


def test_columns_are_resolved_by_name(spark):
    bodies = ["dt,a,b\n1,2,NA\n\n4\n", 'B, Date \n" x\n",6', "a,b\n7,8"]
    assert collect_sorted_rows(
        select_records_by_name(
            parse_csv_bodies(spark, bodies).pieces, ["date", "a", "b"]
        )
    ) == [
        (0, 1, "1", "2", None),
        (0, 2, "4", None, None),
        (1, 1, "6", None, " x\n"),
    ]


@pytest.mark.parametrize("block_bytes", [10**6, 12, 1])
def test_parsing_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(6)
    headers = ("dt,a,b\n", '\ufeff\n \n"DT\n",a,b\r\n', "dt,a\n", "")
    tokens = (
        "1",
        "2",
        "x",
        "NA",
        ",",
        '"',
        '"a\n\n"',
        '""',
        "\n",
        "\n",
        "\r\n",
        " ",
        "\ufeff",
    )
    bodies = [
        *awkward.CSV_BODIES,
        *(rng.choice(headers) + "".join(rng.choices(tokens, k=25)) for _ in range(400)),
    ]
    with session_settings(spark, {CSV_BLOCK_BYTES.key: block_bytes}):
        parsed = parse_csv_bodies(spark, bodies)

    expected_statuses = []
    expected_rows = []
    expected_roles = []
    for file_id, (status, columns, records) in enumerate(
        map(brute_force.read_csv, bodies)
    ):
        expected_statuses.append(
            (file_id, status, len(records) if status == "ok" else None)
        )
        expected_rows += [
            (file_id, row["row_no"], row["date"], row.get("a"), row.get("b"))
            for row in records
        ]
        if "a" in columns:
            is_numeric = [
                brute_force.number(row["a"]) is not None for row in records if row["a"]
            ]
            expected_roles.append(
                (
                    file_id,
                    "numeric" if all(is_numeric) else "text",
                    len(records) - len(is_numeric),
                    sum(is_numeric),
                )
            )
    assert (
        collect_sorted_rows(parsed.statuses, "file_id", "status", "row_count")
        == expected_statuses
    )
    assert (
        collect_sorted_rows(select_records_by_name(parsed.pieces, ["date", "a", "b"]))
        == expected_rows
    )
    roles_df = infer_column_roles(parsed.pieces).filter("column_name = 'a'")
    assert (
        collect_sorted_rows(
            roles_df, "file_id", "role", "missing_count", "number_count"
        )
        == expected_roles
    )


def test_aligned_blocks_stay_small_when_most_newlines_are_quoted(spark):
    record = '2024-04-04,"' + "line\n" * 39 + 'end"\n'
    lines = ("dt,note\n" + record * 50).splitlines(keepends=True)
    blocks = ["".join(lines[start : start + 10]) for start in range(0, len(lines), 10)]
    rows = [
        (1, "a.csv", UPLOADED_AT, body, block_no)
        for block_no, body in enumerate(blocks)
    ]
    aligned_blocks = collect_sorted_rows(
        align_blocks_to_records(
            make_df(spark, f"{SCHEMAS['upload_files']}, block_no int", rows)
        ),
        "piece_no",
        "text",
    )
    assert "".join(text for _, text in aligned_blocks) == "".join(lines)
    assert max(len(text) for _, text in aligned_blocks) <= max(map(len, blocks)) + len(
        record
    )


@pytest.mark.parametrize("block_bytes", [10**6, 12])
def test_validation_only_parsing_stores_no_records(spark, block_bytes):
    files_df = make_df(
        spark,
        "upload_files",
        [(n, "a.csv", UPLOADED_AT, body) for n, body in enumerate(awkward.CSV_BODIES)],
    )
    with session_settings(spark, {CSV_BLOCK_BYTES.key: block_bytes}):
        validated = parse_files(files_df, with_records=False)
    assert collect_sorted_rows(validated.statuses) == collect_sorted_rows(
        parse_files(files_df).statuses
    )
    assert validated.pieces.filter("size(records) > 0").isEmpty()


@pytest.mark.parametrize("source", ["folder", "stream", "manifest"])
def test_large_files_are_read_in_blocks(spark, tmp_path, source):
    valid_csv = "dt,sale_amount,note\r\n" + "".join(
        f'2024-04-04,1,"é {n}\n{"x" * 9 * n}"\r\n' for n in range(40)
    )
    truncated_csv = valid_csv.encode()[:-9]
    for name, body in {
        "good": valid_csv.encode(),
        "cut": truncated_csv,
        "small": b"dt\n2024-04-04",
    }.items():
        write_file(tmp_path / "in", f"{name}.csv", body)
    input_dir = str(tmp_path / "in")
    ingestion = Ingestion(spark, str(tmp_path / "out"))
    with session_settings(spark, {CSV_BLOCK_BYTES.key: 100}):
        if source == "stream":
            start_ingest(
                watch_uploads(spark, input_dir), ingestion, str(tmp_path / "state")
            ).awaitTermination()
        else:
            manifest_rows = [
                (f"{name}.csv", file_id, name, UPLOADED_AT)
                for file_id, name in enumerate(("good", "cut", "small"))
            ]
            manifest_df = (
                make_df(spark, MANIFEST_SCHEMA, manifest_rows)
                if source == "manifest"
                else None
            )
            run_ingest(spark, input_dir, str(tmp_path / "out"), manifest=manifest_df)

    assert collect_sorted_rows(ingestion.day_totals()) == [
        (date(2024, 4, 4), 2, 41, 40.0, None)
    ]
    rejected_blocks = read_visible_files(tmp_path / "out/rejected/unreadable")
    assert (
        len(rejected_blocks) > 50
        and b"".join(rejected_blocks[key] for key in sorted(rejected_blocks))
        == truncated_csv
    )


def test_cleaning_matches_brute_force_for_any_schema(spark, any_group_size):
    rng = random.Random(4)
    bodies = [*awkward.CSV_BODIES, *(random_csv(rng) for _ in range(25))]
    expected = {}
    for file_id, body in enumerate(bodies):
        _, columns, records = brute_force.read_csv(body)
        non_numeric_columns = {
            name
            for name in columns
            for row in records
            if row[name] and brute_force.number(row[name]) is None
        }
        text_columns = list(non_numeric_columns - {"date", "sale_amount", "quantity"})
        numeric_columns = [
            name for name in columns if name not in ("date", *text_columns)
        ]
        for row in brute_force.clean(records, "date", numeric_columns, text_columns):
            expected[file_id, row["row_no"]] = {
                name: value for name, value in row.items() if name not in HOURLY_COLUMNS
            }

    cleaned_df = clean_files(parse_csv_bodies(spark, bodies).pieces)
    assert cleaned_df.schema.simpleString() == build_cleaned_schema().simpleString()
    actual = {
        (row.file_id, row.row_no): row.asDict() | row.other_numbers | row.other_texts
        for row in cleaned_df.collect()
    }
    assert actual.keys() == expected.keys()
    assert {
        key: {name: actual[key][name] for name in row} for key, row in expected.items()
    } == expected
    assert not any(name in row for row in actual.values() for name in HOURLY_COLUMNS)


def test_ingests_directory_into_date_partitioned_table(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out put"
    malformed_csv = b'dt,note\n2024-04-04,"caf\xe9'
    write_file(
        input_dir,
        "north/raw_Région 1+%.CSV",
        b"Date,product_id,sale_amount\n2024-04-04 09:00,7.0,1\n2024-04-04 10:00,7,2",
    )
    write_file(input_dir, "broken.csv", malformed_csv)
    write_file(input_dir, "nothing é.csv", b"")
    with scratch_table_name(spark) as table_name:
        ingestion = run_ingest(
            spark,
            str(input_dir),
            str(output_dir),
            table_name,
            STANDARD_LAYOUT.shielding(ID_AND_FLAG_COLUMNS),
        )
        assert collect_sorted_rows(
            spark.table(table_name), "product_id", "sale_amount"
        ) == [(7, 1.0), (7, 2.0)]

    key = "retail-cleaned-data/dt=2024-04-04/cleaned_2024-04-09_08-07-06_2024-04-04_région 1+%.csv"
    assert collect_sorted_rows(ingestion.receipts().drop("file_id")) == [
        (date(2024, 4, 4), "ok", 2, 3.0, key),
        (None, "empty", 0, None, None),
        (None, "unreadable", 0, None, None),
    ]
    assert sorted(read_visible_files(output_dir / "rejected").values()) == [
        b"",
        malformed_csv,
    ]
    assert {
        path.split("/")[0]
        for path in read_visible_files(output_dir / "retail-cleaned-data")
    } == {"dt=2024-04-04"}


def test_rerun_appends_only_new_and_reuploaded_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_file(input_dir, "a.csv", b"dt,sale_amount\n2024-04-04,1\n")
    write_file(input_dir, "b.csv", b"dt,sale_amount\n2024-04-04,10\n")
    run_ingest(spark, str(input_dir), output_dir)
    assert collect_sorted_rows(
        run_ingest(spark, str(input_dir), output_dir).day_totals()
    ) == [(date(2024, 4, 4), 2, 2, 11.0, None)]

    write_file(
        input_dir, "a.csv", b"dt,sale_amount\n2024-04-04,1\n", datetime(2024, 4, 10)
    )
    write_file(input_dir, "c.csv", b"dt,quantity\n2024-04-04,3\n", datetime(2024, 4, 1))
    assert collect_sorted_rows(
        run_ingest(spark, str(input_dir), output_dir).day_totals()
    ) == [(date(2024, 4, 4), 4, 4, 12.0, 3.0)]


def test_restart_completes_partially_appended_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_file(input_dir, "a.csv", b"dt,sale_amount\n2024-04-04,1\n2024-04-05,2\n")
    with stop_once(UploadLog, "record"):
        run_ingest(spark, str(input_dir), str(output_dir))
    # A job killed mid-commit leaves its uncommitted files in Hadoop's staging directory.
    staging_dir = (
        output_dir / "retail-cleaned-data/_temporary/0/task_202404090000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    (output_dir / "retail-cleaned-data/dt=2024-04-05").rename(
        staging_dir / "dt=2024-04-05"
    )

    ingestion = run_ingest(spark, str(input_dir), str(output_dir))
    assert collect_sorted_rows(ingestion.table.read(), "row_no", "sale_amount") == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert ingestion.log.statuses().count() == 1


@pytest.mark.parametrize("body", [b"", b"dt\n2024-04-04\n"])
def test_manifest_provides_file_id_and_object_key(spark, tmp_path, body):
    write_file(tmp_path / "in", "blob-1", body)
    manifest_df = make_df(
        spark, MANIFEST_SCHEMA, [("blob-1", 42, "raw/a.csv", datetime(2020, 1, 1))]
    )
    ingestion = run_ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), manifest=manifest_df
    )
    assert collect_sorted_rows(
        ingestion.log.statuses(), "file_id", "object_key", "status"
    ) == [(42, "raw/a.csv", "ok" if body else "empty")]


def test_newly_ingested_upload_reconciles_as_cleaned(spark, tmp_path):
    for name in ("a", "resent"):
        write_file(tmp_path, f"raw/{name}.csv", b"dt\n2024-04-04\n2024-04-05\n")
    ingestion = run_ingest(spark, f"{tmp_path}/raw", str(tmp_path))
    write_file(tmp_path, "raw/resent.csv", b"dt\n2024-04-06\n", datetime(2024, 5, 1))
    objects_df = list_files(spark, str(tmp_path)).selectExpr(
        "'b' AS bucket_name", "object_key", "last_modified"
    )
    reconciled_df = reconcile_uploads(objects_df, objects_df, ingestion.lineage("b"))
    assert collect_sorted_rows(
        reconciled_df, "object_key", "cleaned_files", "status"
    ) == [
        ("raw/a.csv", 2, "cleaned"),
        ("raw/resent.csv", 2, "stale"),
    ]


def test_export_preserves_source_columns_and_survives_restart(spark, tmp_path):
    body = (
        'Sale Amount,hours_sale,DT,"Note, long",empty\n580,[1],4/5/24,"Say ""Hi""",\n'
    )
    body += "-0.001,,4/6/24, ,\n0.05,,2024-04-06 9:30"
    files = [
        (1, "raw/raw_A.csv", UPLOADED_AT, body),
        (2, "other/a.csv", UPLOADED_AT, "date,quantity\n2024-04-05,1e21"),
    ]
    files += [
        (3, "x" * 300, UPLOADED_AT, "dt\n2024-04-05"),
        (4, "bad.csv", UPLOADED_AT, "no date"),
    ]
    exporter = CsvExport(spark, str(tmp_path), ["M/d/yy"])
    with stop_once(UploadLog, "record"):
        exporter.export(make_df(spark, "upload_files", files[:1]))
    exporter.export(make_df(spark, "upload_files", files))

    header = 'sale_amount,date,"note,_long",empty\n'
    expected_contents = {
        "05_a.csv": f'{header}580.0,2024-04-05,"say ""hi""",\n',
        "06_a.csv": f"{header}0.0,2024-04-06 00:00:00,,\n0.05,2024-04-06 09:30:00,unknown,\n",
        "05_#2.csv": f"date,quantity\n2024-04-05,{10**21}.0\n",
        "05_#3.csv": "date\n2024-04-05\n",
    }
    assert read_visible_files(tmp_path / "retail-cleaned-data") == {
        f"dt=2024-04-{name[:2]}/cleaned_2024-04-09_08-07-06_2024-04-{name}": text.encode()
        for name, text in expected_contents.items()
    }
    assert [row[-1] for row in collect_sorted_rows(exporter.read())] == list(
        expected_contents.values()
    )
    assert collect_sorted_rows(exporter.log.statuses(), "status") == [
        ("no_date",),
        ("ok",),
        ("ok",),
        ("ok",),
    ]


def test_exported_rows_match_cleaned_table_rows(spark, tmp_path):
    rng = random.Random(9)
    files_df = make_df(
        spark,
        "upload_files",
        [(n, f"{n}.csv", UPLOADED_AT, random_csv(rng)) for n in range(30)],
    )
    exporter = CsvExport(spark, str(tmp_path))
    exported_rows = []
    exporter.export(files_df)
    for file_id, _, _, row_count, content in collect_sorted_rows(exporter.read()):
        records = list(csv.DictReader(io.StringIO(content, newline="")))
        assert len(records) == row_count
        for row in records:
            amount = float(row["sale_amount"]) if row.get("sale_amount") else None
            exported_rows.append(
                (file_id, datetime.fromisoformat(row["date"]), amount, row.get("city"))
            )
    table_rows = collect_sorted_rows(
        clean_files(parse_files(files_df).pieces),
        "file_id",
        "dt",
        "row_no",
        "sold_at",
        "sale_amount",
        "city",
    )
    assert exported_rows == [(row[0], *row[3:]) for row in table_rows]

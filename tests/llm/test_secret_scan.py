"""Test incremental secret scanning and redaction with BlobLedger. All credentials are fake."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_documents, sample_texts
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tillroll.runtime import MAX_BROADCAST_BYTES, session_settings

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP00" * 2
VERSIONS_SCHEMA = "path string, commit int, text string"


def collect_findings(scanned_df, *columns):
    return [
        (*row[:-1], list(map(tuple, row[-1])))
        for row in scanned_df.select(*columns, "secrets").collect()
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_spans_match_stdlib_regex(spark, tmp_path, broadcast_bytes):
    rng = random.Random(1)
    fragments = [
        *"=:'\" \né\U0001f600",
        "token",
        "SeCrEt=",
        "api_key: ",
        "paſsword=",
        "AKIA",
        "0A1B2C3",
        HEX[:8],
        HEX,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 30)))
        for doc_id in range(1500)
    ]
    rows += [
        (-1, "token=secret: abcdefghijklmnop"),
        (-2, f"é {HEX} " * 30_000),
        *edge_case_documents(),
    ]
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        scanned_df = BlobLedger(spark, str(tmp_path / "ledger"), BASE_RULES).scan(
            documents(spark, rows)
        )
        expected = [(doc_id, brute_force.base_secrets(text)) for doc_id, text in rows]
        assert_same_rows(collect_findings(scanned_df, "doc_id"), expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [("a", 1, HEX), ("a", 2, "clean"), ("copy", 2, HEX), ("gone", 3, None)]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.update(make_df(spark, VERSIONS_SCHEMA, history)) == 3 * 3
    assert (
        ledger.update(make_df(spark, VERSIONS_SCHEMA, [*history, ("renamed", 4, HEX)]))
        == 0
    )
    versions_df = make_df(
        spark, VERSIONS_SCHEMA, [*history, ("a", 5, f"{ACCESS} pin 1234")]
    )
    assert ledger.update(versions_df) == 3

    new_rules = [
        SecretRule("pin", r"pin \d+"),
        BASE_RULES[1],
        replace(BASE_RULES[2], min_length=17),
    ]
    new_rules_ledger = BlobLedger(spark, str(tmp_path), new_rules)
    assert new_rules_ledger.update(versions_df) == 4 * 2
    assert [
        row
        for row in collect_findings(
            new_rules_ledger.scan(versions_df), "path", "commit"
        )
        if row[2]
    ] == [("a", 5, [("access", 0, 20), ("pin", 21, 29)])]
    assert ledger.update(versions_df) == 0


@pytest.mark.parametrize("broadcast_bytes", [10**7, 500, 0])
def test_deduplicates_blobs_regardless_of_broadcast_limit(
    spark, tmp_path, broadcast_bytes
):
    old_rows = [(f"file{i}", 1, f"text {i}") for i in range(20)]
    new_rows = [("single", 2, ACCESS), ("twin", 2, HEX), ("other twin", 2, HEX)]
    ledger = BlobLedger(spark, str(tmp_path), BASE_RULES)
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        assert (
            ledger.update(make_df(spark, VERSIONS_SCHEMA, [*old_rows, old_rows[0]]))
            == 20 * 3
        )
        assert (
            ledger.update(make_df(spark, VERSIONS_SCHEMA, old_rows + new_rows)) == 2 * 3
        )
    assert collect_sorted_rows(
        ledger.read().selectExpr("count(*)", "count(DISTINCT blob)", "sum(size(found))")
    ) == [(22, 22, 2)]


def test_duplicate_ledger_rows_do_not_duplicate_findings(spark, tmp_path):
    versions_df = make_df(spark, VERSIONS_SCHEMA, [("a", 1, HEX), ("b", 9, HEX)])
    ledger = BlobLedger(spark, str(tmp_path))
    ledger.update(versions_df)
    ledger.read().write.mode("append").parquet(str(tmp_path))
    assert sorted(collect_findings(ledger.scan(versions_df), "path")) == [
        ("a", [("hex", 0, 16)]),
        ("b", [("hex", 0, 16)]),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tmp_path):
    private_key = "-----BEGIN PRIVATE KEY-----\nmade up\n-----END PRIVATE KEY-----"
    cases = {
        f"\ufeff\U0001f600 token='x{HEX}y'\ufeff {ACCESS}": "\ufeff\U0001f600 #'\ufeff #",
        f"{private_key} postgres://me:madeup@host": "# postgres#host",
        f"ghp_{'Z' * 36}, xoxb-{'Z' * 12}, eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}.": "#, #, #.",
        "a token: short, https://host:80/path": "a token: short, https://host:80/path",
        None: None,
    }
    input_df = documents(spark, enumerate(cases))
    redacted_df = BlobLedger(spark, str(tmp_path)).redact(input_df, "#")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        input_df.drop("text")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        BlobLedger(spark, str(tmp_path / "new")).scan(documents(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data_without_python_udfs(
    spark, stored_plans
):
    expected = []
    for doc_id, text in sample_texts():
        spans = brute_force.base_secrets(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES)
        expected.append(
            (doc_id, *counts, brute_force.sha256(serialized_spans), serialized_spans)
        )
    assert_same_rows(
        collect_sorted_rows(queries.secret_findings(spark, data_dir("sf0.001"))),
        expected,
    )
    assert stored_plans and not re.search("Python|Arrow|Pandas", "".join(stored_plans))

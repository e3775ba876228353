"""Test suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    mutate_words,
    edge_case_documents,
    generate_text,
    sample_texts,
)
from tests.support import assert_same_rows, data_dir, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.suffix_array import suffix_array


def collect_digests(result):
    return collect_sorted_rows(
        result.selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept)",
            "size(spans)",
            "sha2(kept, 256)",
        )
    )


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\xff", b"\x00\x01abc\xfe\xff", bytes(range(256))]
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = random.Random(1)
    for _ in range(40):
        depth, data = rng.randint(1, 12), bytes(
            rng.choices(alphabet, k=rng.randint(0, 200))
        )
        starts = [start for start in range(len(data) - depth + 1) if rng.random() < 0.7]
        order, lcp = suffix_array(
            np.frombuffer(data, np.uint8), np.array(starts, int), depth
        )
        prefixes = [data[start : start + depth] for start in order]
        assert sorted(order) == starts and prefixes == sorted(prefixes)
        assert list(lcp) == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]


def test_duplicate_span_boundaries(spark):
    passage = "".join(map(chr, range(0x41, 0x41 + 50)))
    rows = [
        (1, f"1{passage}é"),
        (2, f"22{passage}è"),
        (3, passage[:49]),
        (4, passage[25:] + passage[:25]),
        (5, passage * 2 + "!" + passage),
        (6, "0123456789" * 20),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_substrings(documents(spark, rows)).collect()
    }
    assert {
        doc_id: list(map(tuple, row.spans))
        for doc_id, row in result.items()
        if row.spans
    } == {
        2: [(2, 53)],
        5: [(0, 100), (101, 151)],
    }
    assert (result[2].kept, result[5].kept) == (b"22\xa8", b"!")


@pytest.mark.parametrize(("length", "crowded_from"), [(50, 10_000), (50, 3), (17, 20)])
def test_matches_brute_force_with_and_without_skewed_anchors(
    spark, length, crowded_from
):
    base_text = generate_text(1, 150)
    shared_line = generate_text(2, 14)
    long_text = generate_text(3, 60_000)
    rows = [
        *edge_case_documents(),
        *(
            (doc_id, mutate_words(base_text, doc_id, doc_id % 9))
            for doc_id in range(40)
        ),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 20)} {shared_line} {generate_text(-doc_id - 1000, 9)}",
            )
            for doc_id in range(100, 200)
        ),
        *[
            (300, long_text),
            (301, f"{long_text[200_000:]} {base_text} {long_text[:99_999]}"),
            (302, "x" * 70_000),
            (303, "x" * 51),
        ],
    ]
    result = remove_repeated_substrings(
        documents(spark, rows).repartition(5), length, crowded_from
    )
    assert_same_rows(
        collect_digests(result), brute_force.repeated_substrings(rows, length)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert collect_digests(
        remove_repeated_substrings(documents(spark, rows))
    ) == brute_force.repeated_substrings(rows)


def test_query_matches_brute_force_on_sample_data(spark):
    result = queries.repeated_substrings(spark, data_dir("sf0.001"))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert collect_sorted_rows(result) == brute_force.repeated_substrings(
        sample_texts()
    )

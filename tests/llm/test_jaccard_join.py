"""Test the Jaccard join against a brute-force comparison of all overlapping sets."""

from __future__ import annotations

import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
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
from tillroll.llm import arrays, census, queries
from tillroll.llm.jaccard_join import JaccardJoin, _find_candidate_pairs
from tillroll.llm.shingles import fold_bitmaps, parity_bitmaps, shingle_sets
from tillroll.runtime import MAX_BROADCAST_BYTES, session_settings


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def make_near_duplicate_corpus():
    """Build near-duplicates above and below the threshold, a long transitive chain, and texts sharing one passage."""
    base_text = generate_text(1, 130)
    passage = generate_text(2, 60)
    return [
        *((i, mutate_words(base_text, i, 1 + i % 4)) for i in range(60)),
        *(
            (100 + i * 7 % 30, make_numbered_words(3 * i, 3 * i + 60))
            for i in range(30)
        ),
        *((i, f"{passage} {generate_text(i, i % 13)}") for i in range(200, 240)),
    ]


def test_shingle_counts_and_bitmap_lower_bounds():
    texts = [
        text or "" for _, text in edge_case_documents() + make_near_duplicate_corpus()
    ]
    sizes, hashes = shingle_sets(pa.array(texts), 4)
    sets = [brute_force.shingles(text, 4) for text in texts]
    assert list(sizes) == list(map(len, sets)) and len(set(hashes)) == len(
        frozenset().union(*sets)
    )
    bitmaps = fold_bitmaps(parity_bitmaps(sizes, hashes).to_pylist())
    lower_bounds = np.bitwise_count(bitmaps[:, None] ^ bitmaps).sum(axis=2)
    assert (
        lower_bounds <= [[len(left ^ right) for right in sets] for left in sets]
    ).all()


@pytest.mark.parametrize(
    ("width", "threshold", "fragments", "tile_size", "broadcast_bytes"),
    [(4, "0.85", 8, 1024, 10**6), (5, "0.8", 3, 7, 0)],
)
def test_components_match_brute_force(
    spark, width, threshold, fragments, tile_size, broadcast_bytes
):
    long_text = generate_text(3, 50_000)
    rows = [
        *edge_case_documents(),
        *make_near_duplicate_corpus(),
        (300, long_text),
        (301, mutate_words(long_text, 1, 900)),
        (302, long_text[:200_000]),
    ]
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        result_df = JaccardJoin(
            documents(spark, rows), width, float(threshold), fragments, tile_size
        ).components()
        assert_same_rows(
            collect_sorted_rows(result_df),
            brute_force.jaccard_components(rows, width, threshold),
        )


def test_links_include_all_pairs_at_or_above_threshold(spark):
    rows = [
        (-1, make_numbered_words(1000, 1023)),
        (-2, make_numbered_words(1000, 1020)),
        (-3, make_numbered_words(1004, 1023)),
        *make_near_duplicate_corpus()[:103],
    ]
    edges = collect_sorted_rows(
        JaccardJoin(documents(spark, rows), 4, 0.85, tile_size=16).links()
    )
    expected = brute_force.find_similar_pairs(
        [brute_force.shingles(text, 4) for _, text in rows], "0.85"
    )
    assert sorted(sorted(edge[:2]) for edge in edges) == sorted(
        sorted((rows[a][0], rows[b][0])) for a, b in expected
    )
    assert [edge for edge in edges if edge[0] < 0] == [(-2, -1, 0.85)]


def test_comparison_count_is_linear_for_large_duplicate_clusters(spark, monkeypatch):
    base_text = generate_text(1, 200)
    shared_text = generate_text(2, 30)
    pair_counts = []
    rows = [(i, mutate_words(base_text, i, 1)) for i in range(1500)]
    rows += [(i, shared_text) for i in range(2000, 3500)]
    rows += [(i, f"{shared_text} {generate_text(i, 30)}") for i in range(4000, 5500)]
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.select("a", "b").distinct().count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    deduped_df = JaccardJoin(documents(spark, rows)).representatives()
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (0,),
        (2000,),
        *((i,) for i in range(4000, 5500)),
    ]
    assert sum(pair_counts) < 4 * 1500


def test_representatives_preserve_columns_and_null_or_blank_texts(spark):
    input_df = documents(spark, edge_case_documents())
    deduped_df = JaccardJoin(input_df).representatives()
    assert deduped_df.columns == input_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        *[-908, 900, 901, 902, 903, 905, 906, 906, 909, 2**62, None, None]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_components_handle_input_without_shingles(spark, rows):
    assert collect_sorted_rows(JaccardJoin(documents(spark, rows)).components()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_query_matches_brute_force_on_sample_data(spark):
    result_df = queries.near_duplicate_components(spark, data_dir("sf0.001"))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert collect_sorted_rows(result_df) == brute_force.jaccard_components(
        sample_texts(), 4, "0.85"
    )


def test_delta_encoding_round_trips():
    sequences = [
        [0],
        [5, 5, 6, 70, 69, 2**40],
        [-(2**63), 2**63 - 1, -1, 0, -(2**63)],
        [2**bit for bit in range(63)],
    ]
    encoded = arrays.delta_encode(pa.array(sequences, pa.list_(pa.int64())))
    assert list(arrays.delta_decode(encoded)) == [
        value for sequence in sequences for value in sequence
    ]
    assert list(arrays.delta_decode(encoded[2:3])) == sequences[2]


def test_shuffle_bytes_per_word_are_bounded_with_many_buckets(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(census, "_BUCKET_OCCURRENCES", 8_000)
    words_expr = "transform(sequence(1, 150 + int(id % 3000 % 100)), place -> concat(id % 3000, '-', place))"
    input_df = spark.range(4000).selectExpr(
        "id AS doc_id", f"concat_ws(' ', {words_expr}, string(id)) AS text"
    )
    actual = collect_sorted_rows(
        JaccardJoin(input_df).components(), "doc_id", "component_id"
    )
    assert actual == [(i, i % 3000) for i in range(4000)]
    assert 0 < shuffled_bytes() < 17 * 4000 * 200


def test_peak_memory_per_pair_is_bounded_for_near_duplicate_tile():
    sizes, hashes = shingle_sets(
        pa.array([f"{make_numbered_words(0, 100)} {i}" for i in range(600)]), 5
    )
    keys = np.arange(600)
    columns = {
        "key": keys,
        "size": sizes,
        "component": keys,
        "in_main": keys < 0,
        "bitmap": parity_bitmaps(sizes, hashes),
    }
    tile = pa.concat_tables(
        pa.table(columns | {"asks": np.full(600, is_probe)})
        for is_probe in (False, True)
    )
    tracemalloc.start()
    pairs = _find_candidate_pairs(tile, Fraction(4, 5), likeliest=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert collect_sorted_rows(pairs) == [
        (a, b, False) for a in range(600) for b in range(a)
    ]
    assert peak_bytes < 50 * len(pairs)

"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, make_df, read_rows, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.neighbours import SearchConfig, measure_recall, nearest_neighbours
from tillroll.llm.projection_forest import ProjectionForest


def embeddings(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("shard", "block", "content", "distance", "rank"), F.lit("other")
    )
    return make_df(spark, "vec_id bigint, embedding array<float>", rows).withColumns(
        conflicting_columns
    )


def exact_neighbour_pairs(vectors, query_ids):
    rankings = {
        query_id: np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        for query_id in query_ids
    }
    return {
        (query_id, vec_id)
        for query_id, ranking in rankings.items()
        for vec_id in ranking[ranking != query_id][:10].tolist()
    }


def test_forest_finds_clustered_neighbours_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        scale=0.1, size=(4000, 32)
    )
    forest = ProjectionForest(vectors, 8, 32, rng)
    candidates = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 100)
        for vec_id in forest.candidates(vectors[query_id], 12)
    }
    assert (
        exact_neighbour_pairs(vectors, range(0, 4000, 100)) <= candidates
        and len(candidates) < 40 * 400
    )


def test_recall_and_distances_on_random_vectors_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(2)
        .normal(size=(3000, 24))
        .astype(np.float32)
        .astype(float)
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    query_df = embeddings_df.filter("vec_id % 2 = 0")
    result = nearest_neighbours(
        embeddings_df,
        query_df,
        search=SearchConfig(trees=6, leaf_size=24, tile_values=24_000),
    ).cache()
    rows = collect_sorted_rows(result)
    exact_pairs = exact_neighbour_pairs(vectors, range(0, 3000, 2))

    recall = len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
    ) / len(exact_pairs)
    assert (
        0.95 <= recall == pytest.approx(measure_recall(result, embeddings_df, query_df))
    )
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 3000, 2) for rank in range(1, 11)
    ]
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-14)
        for a, _, b, score in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rng = np.random.default_rng(3)
    embeddings_df = embeddings(
        spark,
        [
            (n, [1.0, 2.0] if n % 3 == 0 else rng.normal(size=2).tolist())
            for n in range(3000)
        ],
    )
    result = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 3"),
        k=4,
        search=SearchConfig(tile_values=2000),
    )
    assert collect_sorted_rows(result) == [
        (3, rank, vec_id, 0.0) for rank, vec_id in enumerate((0, 6, 9, 12), 1)
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 90.0]),
        (3, [1.0, 2.0, 3.0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [3.0, 0.0])]
    )
    assert collect_sorted_rows(nearest_neighbours(embeddings_df, embeddings_df)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert (
        collect_sorted_rows(
            nearest_neighbours(embeddings(spark, []), embeddings(spark, []))
        )
        == []
    )


def test_query_schema_and_recall_on_sample_data(spark):
    input_dir = data_dir("sf0.1")
    rows = sorted(read_rows(input_dir, "embeddings"), key=lambda row: row["vec_id"])
    exact_pairs = exact_neighbour_pairs(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 100)
    )
    result = queries.embedding_neighbours(spark, input_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(
        exact_pairs & set(collect_sorted_rows(result, "query_id", "vec_id"))
    ) >= 0.9 * len(exact_pairs)

"""Test text statistics against a brute-force reference, and robust estimates on data with injected outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_documents, generate_text
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    read_rows,
    collect_sorted_rows,
)
from tillroll.llm import queries
from tillroll.llm.quality import evaluate_quality, filter_by_quality
from tillroll.llm.robust_distances import chi_square_cutoff, fit_robust_covariance

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "#|",
        "\u00a0",
        "\U0001f600",
        "\u2028",
        "\x0b",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(400)
    ]
    repeated = " ".join(f"r{i}" for i in range(13))
    rows += [
        (500 + extra, f"{repeated} {generate_text(1, 25 + extra)} {repeated}")
        for extra in (0, 1)
    ]
    rows += [
        (510, generate_text(2, 49)),
        (511, generate_text(2, 50)),
        (512, f"{generate_text(3, 99_000)} {generate_text(3, 900)}"),
        *edge_case_documents(),
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_same_rows(
        collect_sorted_rows(quality_df, *BASE_COLUMNS),
        [(doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows],
    )
    assert collect_sorted_rows(
        quality_df.where("doc_id BETWEEN 500 AND 511"), "kept"
    ) == [(False,), (False,), (True,), (True,)]
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_chi_square_cutoffs_match_known_critical_values():
    cutoffs = [chi_square_cutoff(0.05, dof) for dof in (1, 2, 5)]
    assert cutoffs == pytest.approx([3.841, 5.991, 11.070], abs=1e-3)


def test_covariance_estimate_is_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[900, 600, 0], [600, 900, -200], [0, -200, 400]])
    inliers = rng.multivariate_normal([100, -50, 0], covariance, 4000)
    points = [(1, row) for row in inliers] + [
        (2, row) for row in (*inliers, *rng.normal(400, 3, (1100, 3)))
    ]
    points_df = make_df(
        spark,
        "cohort int, point array<int>",
        [(cohort, np.rint(row).tolist()) for cohort, row in points],
    )
    clean_fit, contaminated_fit = sorted(
        fit_robust_covariance(points_df, [0.1] * 3).collect()
    )

    subset = inliers
    for _ in range(4):
        centered = inliers - subset.mean(axis=0)
        subset = inliers[
            np.argsort(
                (centered @ np.linalg.inv(np.cov(subset.T)) * centered).sum(axis=1)
            )[:3000]
        ]
    # Correct for trimming: the central 75% of a 3D normal distribution has 0.6215 times the full covariance.
    assert np.linalg.inv(clean_fit.precision) == pytest.approx(
        np.cov(subset.T) / 0.6215, abs=45
    )
    assert clean_fit.log_determinant == pytest.approx(
        -np.linalg.slogdet(clean_fit.precision)[1]
    )
    assert contaminated_fit.center == pytest.approx([100, -50, 0], abs=3)
    assert contaminated_fit.log_determinant < clean_fit.log_determinant + 2
    assert sorted(
        fit_robust_covariance(points_df.repartition(7), [0.1] * 3).collect()
    ) == [clean_fit, contaminated_fit]


def test_detects_outliers_per_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 150).replace(" ", " | ")

    valid_rows = [
        (doc_id, generate_text(doc_id, 60 + 9 * doc_id), "en", "web")
        for doc_id in range(60)
    ]
    valid_rows += [
        (doc_id, generate_tabular_text(doc_id), "en", None)
        for doc_id in range(100, 130)
    ]
    valid_rows += [
        (doc_id, generate_text(doc_id, 150), None, f"blog{doc_id}")
        for doc_id in range(200, 230)
    ]
    valid_rows += [
        (300, generate_tabular_text(300), "xx", "alone"),
        (None, generate_text(301, 99), "en", "web"),
        valid_rows[0],
    ]
    rejected_rows = [
        (400, generate_tabular_text(400), "en", "web"),
        (401, generate_text(401, 150).upper(), "en", "web"),
        (402, None, "en", "web"),
    ]
    rejected_rows += [
        (403, generate_text(403, 150), "en", None),
        (404, generate_tabular_text(404), None, "blog"),
        (0, generate_tabular_text(405), "en", "web"),
    ]
    filtered_df = filter_by_quality(documents(spark, valid_rows + rejected_rows))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, valid_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_query_matches_sample_labels_without_python_udfs(spark, stored_plans):
    input_dir = data_dir("sf0.01")
    result = queries.quality_verdicts(spark, input_dir).toArrow()
    expected = [
        (row["doc_id"], *brute_force.base_statistics(row["text"]))
        for row in read_rows(input_dir, "documents")
    ]
    assert_same_rows(collect_sorted_rows(result, *BASE_COLUMNS), expected)
    assert stored_plans and not re.search("Python|Arrow|Pandas", "".join(stored_plans))

    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(input_dir, "labels")
    }
    predictions = collect_sorted_rows(result, "doc_id", "base_failed", "kept")
    confusion_matrix = Counter(
        (quality_labels.get(doc_id), passed)
        for doc_id, base_failed, passed in predictions
        if not base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )

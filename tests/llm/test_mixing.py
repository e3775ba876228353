"""Test the knapsack solver against exhaustive search, and source mixing against its per-source targets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import documents, edge_case_documents, generate_text
from tests.support import (
    assert_same_rows,
    data_dir,
    get_executed_plan,
    read_rows,
    collect_sorted_rows,
)
from tillroll.llm import queries
from tillroll.llm.knapsack import fit_budget
from tillroll.llm.mixing import MixConfig, mix_documents, plan_mix
from tillroll.llm.steps import materialize
from tillroll.runtime import MAX_BROADCAST_BYTES, session_settings


def test_fit_budget_is_optimal_for_small_budgets():
    rng = np.random.default_rng(1)
    for _ in range(300):
        lengths, counts = np.sort(rng.choice(60, 4, replace=False)), rng.integers(
            1, 6, 4
        )
        budget = int(rng.integers(lengths @ counts))
        selected = fit_budget(lengths, counts, budget, rng)
        totals = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
        )
        assert ((0 <= selected) & (selected <= counts)).all() and abs(
            lengths @ selected - budget
        ) == abs(totals - budget).min()


@pytest.mark.parametrize("giant", [3000, 40_000_000])
def test_fit_budget_meets_large_budgets_exactly_without_length_bias(giant):
    lengths = np.append(np.arange(2000), giant)
    counts = np.append(np.full(2000, 50), 1)
    for seed in range(5):
        budget = int(0.3 * (lengths @ counts)) + seed
        selected = fit_budget(lengths, counts, budget, np.random.default_rng(seed))
        assert (
            lengths @ selected == budget
            and ((0 <= selected) & (selected <= counts)).all()
        )
        assert giant > 3000 or selected[:1000].mean() == pytest.approx(
            selected[1000:-1].mean(), rel=0.02
        )


def corpus():
    sources = ["B", "a", "a", "a", "é", "\U0001f600", "～", None]
    rows = [(i, generate_text(i, 1 + i % 37), "en", sources[i % 8]) for i in range(400)]
    rows += [(1, "same old row", "en", "a")] * 200
    return [
        *rows,
        (2, "", "en", "void"),
        (3, generate_text(3, 50_000)),
        *edge_case_documents(),
    ]


def test_plan_meets_targets_and_is_independent_of_partitioning(spark):
    input_df = documents(spark, corpus())
    config = MixConfig((5, 2, 1), share=0.2)
    plan = collect_sorted_rows(plan_mix(input_df, config))
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, size, _, _, copies in plan:
        sizes[source] += size
        sampled_sizes[source] += size * copies
    targets = brute_force.mix_targets(sizes, (5, 2, 1), 0.2, 2)

    expected = [
        (row.doc_id, row.source, len(brute_force.words(row.text)))
        for row in input_df.collect()
    ]
    assert_same_rows(
        [row[:5] for row in plan],
        [(*row, sizes[row[1]], float(targets[row[1]])) for row in expected],
    )
    assert {row[5] for row in plan} == {0, 1, 2}
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5
        for source, target in targets.items()
        if source != "web"
    )
    assert sampled_sizes["web"] == sizes["web"] - 50_000
    assert (
        collect_sorted_rows(
            plan_mix(documents(spark, corpus()[::-1]).repartition(3), config)
        )
        == plan
    )


def test_mix_resamples_whole_rows_with_named_weights_and_custom_size_column(spark):
    rows = [
        (i, "0123456789", "en", ("big", "big", "big", None, "unnamed")[i % 5])
        for i in range(100)
    ]
    input_df = documents(spark, rows)
    mixes = [
        collect_sorted_rows(
            mix_documents(
                input_df,
                MixConfig({"big": 1, None: 9}, share=0.9, max_epochs=3, seed=seed),
                F.col("n_chars"),
            )
        )
        for seed in (1, 2)
    ]
    assert mixes[0] != mixes[1] and set(mixes[0]) < set(collect_sorted_rows(input_df))
    assert Counter((row[3], copies) for row, copies in Counter(mixes[0]).items()) == {
        (None, 3): 20,
        ("big", 1): 30,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_mix_returns_no_rows_for_input_without_text(spark, rows):
    assert mix_documents(documents(spark, rows), queries.TRAINING_MIX).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    sf_dir, sizes = data_dir("sf0.01"), Counter()
    for row in read_rows(sf_dir, "documents"):
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    mix_df = queries.source_mix(spark, sf_dir)
    sampled_sizes = dict(collect_sorted_rows(mix_df.groupBy("source").sum("taken")))
    assert sampled_sizes == pytest.approx(
        brute_force.mix_targets(sizes, (5, 2, 1), 1.5, 2), abs=0.5
    )
    assert mix_df.filter("taken > 2 * size").isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [10**7, 0])
def test_cutoff_within_duplicate_rows_yields_planned_counts(spark, broadcast_bytes):
    rows = [(1, "one two three", "en", "twins")] * 10 + [(None, "four", "en", None)] * 8
    input_df = documents(
        spark, [*rows, *((i, "five six") for i in range(10, 30)), (30, None)]
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        mix_df = mix_documents(
            input_df, MixConfig({"twins": 30, None: 8, "web": 40}, share=0.5)
        )
        assert mix_df.dtypes == input_df.dtypes
        assert dict(collect_sorted_rows(mix_df.groupBy("source").count())) == {
            "twins": 5,
            None: 4,
            "web": 10,
        }


def test_mix_does_not_shuffle_document_text(spark):
    input_df = materialize(
        documents(spark, [(i, "word " * (i % 7)) for i in range(50)])
    )
    assert not re.search(
        r"\bExchange\b",
        get_executed_plan(mix_documents(input_df, MixConfig((1,), share=1.5))),
    )

"""Test the string kernel against its definition, and the classifier on held-out texts. The insults are test data."""

from __future__ import annotations

import random
import shutil
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import documents, edge_case_documents, generate_text
from tests.support import data_dir, make_df, read_rows, collect_sorted_rows
from tillroll.llm import queries
from tillroll.llm.string_kernel import KernelMachine, compute_kernel
from tillroll.llm.toxicity import TrainingConfig, fit_toxicity

INSULTS = ("blockhead", "nitwit", "buffoon", "numbskull")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def subsequences(word):
    padded_word, weights, sum_of_squares = f"^{word}$", Counter(), 0
    for length in (3, 4, 5):
        for indices in combinations(range(len(padded_word)), length):
            if (skips := indices[-1] - indices[0] + 1 - length) <= 2:
                weights["".join(padded_word[index] for index in indices)] += 0.7**skips
                sum_of_squares += 0.49**skips
    return Counter(
        {
            text: weight / max(sum_of_squares, 1) ** 0.5
            for text, weight in weights.items()
        }
    )


def test_kernel_and_margins_match_definition():
    words = ["", "a", "nitwit", "nittwit", "twin", "banana", "ananas", "été"]
    vectors = list(map(subsequences, words))
    expected = np.array(
        [
            [sum(left[text] * right[text] for text in left) for right in vectors]
            for left in vectors
        ]
    )
    assert compute_kernel(pa.array(words), pa.array(words)) == pytest.approx(expected)
    coefficients = np.linspace(-1, 2, len(words))
    margins = KernelMachine(words, coefficients, 0.5).margins(pa.array(words))
    assert margins == pytest.approx(expected @ coefficients + 0.5, abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    sentences = [
        (
            n,
            f"{generate_text(n, 5)} {rng.choice(INSULTS) * (n % 5 == 0)} {generate_text(n + 999, 4)}.",
        )
        for n in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (0, 1),
        (5, 0),
        (None, 1),
        (7, None),
        (900, 0),
        (906, 0),
        (12345, 1),
    ]
    train_df = documents(spark, sentences + sentences[:9] + edge_case_documents())
    return fit_toxicity(
        train_df,
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
        TrainingConfig(landmarks=128),
    )


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated_insults = [
        "Nitwit!",
        "n.i.t.w.i.t",
        "b u f f o o n",
        "blockkhead",
        "numb-skull",
        "buffooon",
        "numbzskull",
    ]
    toxic_texts = [
        f"{generate_text(5000, 9)} {word} {generate_text(5001, 9)}"
        for word in obfuscated_insults
    ] + [f"{generate_text(5002, 99_000)} nitwit"]
    clean_texts = [
        *(generate_text(seed, 80) for seed in range(6000, 6050)),
        *(text for _, text in edge_case_documents()),
        "a block",
    ]
    scored_df = documents(spark, enumerate(toxic_texts + clean_texts)).select(
        "doc_id", model.score("text")
    )
    scores = [score for _, score in collect_sorted_rows(scored_df)]
    assert all(0.5 < score <= 1 for score in scores[: len(toxic_texts)]), scores
    assert all(0 <= score < 0.5 for score in scores[len(toxic_texts) :]), scores
    assert documents(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize("labels", [[], [(903, 0), (906, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    input_df = documents(spark, edge_case_documents())
    ((score,),) = set(
        collect_sorted_rows(
            input_df.select(
                fit_toxicity(input_df, make_df(spark, LABELS_SCHEMA, labels)).score(
                    "text"
                )
            )
        )
    )
    assert 0 <= score < 0.5


def test_meets_held_out_accuracy_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    labels = read_rows(input_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    corrupted_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{input_dir}/documents.parquet", tmp_path)

    predictions = collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    confusion_matrix = Counter(
        (held_out_labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in held_out_labels
    )
    assert confusion_matrix.total() == len(held_out_labels)
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    )

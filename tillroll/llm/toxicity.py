"""Toxicity scoring with a string-kernel support vector machine (SVM).

A sentence's toxicity is determined by its most toxic word, so the SVM is trained on labelled sentences using
multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every word of a clean sentence must have a
negative margin, and one word of a toxic sentence, its *witness*, must have a positive margin. A text is scored on its
top three margins, so that a few insults in a long text aren't diluted.

Normalisation strips punctuation inside words and joins space-separated letters. The kernel handles other variants.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    split_words,
    iter_text_slices,
)
from tillroll.llm.corpus import null_to_empty
from tillroll.llm.steps import materialize
from tillroll.llm.string_kernel import KernelMachine, train_machine
from tillroll.runtime import ensure_min_partitions

_SLICE_BYTES = 8 * 2**20
_TOP_MARGINS = 3
_SENTENCE_END = r"(?<=\S\S[.!?])\s+|\n"
# A word qualifies as a witness only if at least this fraction of the texts containing it are toxic.
_MIN_PRECISION = 0.75


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Only ``max_words`` words and three margins per labelled text are collected to the driver.

    Attributes:
        max_toxic: maximum number of toxic documents in the sample, which is drawn by a seeded hash of the id.
        max_clean: maximum number of clean documents in the sample.
        max_words: maximum number of distinct training words, prioritising witnesses and frequent words.
        landmarks: maximum number of landmark words for the Nystroem approximation.
        cost: penalty for a margin violation (the SVM's C parameter).
    """

    max_toxic: int = 4_000
    max_clean: int = 12_000
    max_words: int = 200_000
    landmarks: int = 640
    cost: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM and logistic calibration weights for a text's top margins, with the intercept last."""

    machine: KernelMachine
    calibration: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null texts and texts without words score as clean."""
        *weights, intercept = self.calibration
        terms = F.zip_with(
            _top_word_margins(self.machine, text),
            F.lit(weights),
            lambda margin, weight: margin * weight,
        )
        return 1 / (
            1
            + F.exp(-F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term))
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the ``documents`` that ``labels`` marks as ``toxic`` (1) or clean (0).

    Documents may be single sentences or long texts. Rows with a null id or label are dropped, an id with both labels
    is treated as toxic, and duplicate rows count once. Only ``doc_id``, ``text`` and ``toxic`` are read. If there is
    no training signal, as with an empty table or a single class, every text gets the same score.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") > 0).alias("toxic"))
    )
    sort_keys = (F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
    sampled_labels = (
        doc_labels.filter("toxic").orderBy(*sort_keys).limit(config.max_toxic)
    )
    sampled_labels = sampled_labels.union(
        doc_labels.filter("NOT toxic").orderBy(*sort_keys).limit(config.max_clean)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = ensure_min_partitions(
        materialize(texts.select("text", "toxic").distinct())
    )

    examples = (
        label_sentences(sample)
        .select(
            F.explode(
                F.when(F.col("toxic"), F.array("witness")).otherwise(F.col("words"))
            ).alias("word"),
            "toxic",
        )
        .filter(F.length("word").between(1, 40))
        .groupBy("word", "toxic")
        .count()
        .orderBy(F.desc("toxic"), F.desc("count"), F.xxhash64("word"))
        .limit(config.max_words)
    )
    svm = _fit_machine(examples.toArrow(), config)
    margins = sample.select(
        _top_word_margins(svm, "text").alias("margins"), "toxic"
    ).toArrow()
    return ToxicityModel(svm, _fit_logistic_regression(margins))


def label_sentences(texts: DataFrame, max_witnesses: int = 20_000) -> DataFrame:
    """Split labelled texts into labelled sentences with columns ``words``, ``toxic`` and ``witness``.

    All sentences of a clean text are clean. A sentence of a toxic text is toxic if it contains a word significantly
    associated with toxic texts. That text's other sentences are dropped because their labels are unknown.
    """
    n_texts, n_toxic = texts.select(F.count("*"), F.count_if("toxic")).first()
    prior = (n_toxic + 1) / (n_texts + 2)
    # Compare the toxic rate among texts containing the word against the overall rate.
    log_likelihood_ratio = f"hits * ln(hits / n / {prior}) + (n - hits) * ln(greatest(n - hits, 1) / n / {1 - prior})"
    witnesses = (
        texts.select(
            "toxic", F.explode(F.array_distinct(_tokenize_words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.count_if("toxic").alias("hits"))
        .filter(
            f"hits >= n * {max(_MIN_PRECISION, prior)} AND length(word) BETWEEN 1 AND 40"
        )
        .selectExpr("word", f"{log_likelihood_ratio} AS evidence")
        .filter(F.col("evidence") > math.log(n_toxic + 1) + math.log(1 / prior - 1) / 2)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_witnesses)
    )

    def tokenize_sentences(df: DataFrame) -> DataFrame:
        sentences = df.select(
            "toxic", F.explode(F.split("text", _SENTENCE_END)).alias("sentence")
        )
        return sentences.select("toxic", _tokenize_words("sentence").alias("words"))

    toxic_sentences = (
        tokenize_sentences(texts.filter("toxic"))
        .withColumn("word", F.explode(F.array_distinct("words")))
        .join(F.broadcast(witnesses), "word")
        .groupBy("toxic", "words")
        .agg(F.max(F.struct("evidence", "word"))["word"].alias("witness"))
    )
    return tokenize_sentences(texts.filter("NOT toxic")).unionByName(
        toxic_sentences, allowMissingColumns=True
    )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts like ``split_words``, lowercasing words and stripping non-alphanumeric characters.

    In a run of three or more single-character words, the first is replaced by the concatenation of the run.
    """
    raw_words, codes, offsets = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"[^\pL\pN]+", ""
    ).dictionary_encode()
    words, codes = normalized.dictionary, normalized.indices.to_numpy()[codes]
    single_char_idx = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[codes])
    starts, lengths = find_runs(
        single_char_idx - np.arange(len(single_char_idx)),
        np.searchsorted(offsets, single_char_idx, "right"),
    )
    starts, lengths = single_char_idx[starts[lengths >= 3]], lengths[lengths >= 3]
    joined = [
        "".join(words.take(codes[start : start + length]).to_pylist())
        for start, length in zip(starts, lengths)
    ]
    codes[starts] = len(words) + np.arange(len(starts))
    return pa.concat_arrays([words, pa.array(joined, words.type)]), codes, offsets


def _tokenize_words(text: Column | str) -> Column:
    @F.arrow_udf("array<string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            words, codes, offsets = _split_normalized_words(texts)
            yield to_list_array(words.take(codes), offsets)

    return tokenize(text)


def _top_word_margins(svm: KernelMachine, text: Column | str) -> Column:
    """Return the text's top word margins in descending order, clipped to [-1, 1]."""

    @F.arrow_udf("array<double>")
    def highest_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            words, codes, offsets = _split_normalized_words(texts)
            margins = np.where(
                pc.binary_length(words).to_numpy() > 0,
                np.minimum(svm.margins(words), 1),
                -1,
            )
            positions = np.flatnonzero((margins > -1)[codes])
            rows = np.searchsorted(offsets, positions, "right") - 1
            values = margins[codes[positions]]
            values = values[np.lexsort((-values, rows))]
            ranks = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
            top_margins = np.full((len(texts), _TOP_MARGINS), -1.0)
            top_margins[rows[ranks < _TOP_MARGINS], ranks[ranks < _TOP_MARGINS]] = (
                values[ranks < _TOP_MARGINS]
            )
            yield to_list_array(
                top_margins.ravel(), np.arange(len(texts) + 1) * _TOP_MARGINS
            )

    return highest_margins(text)


def _fit_machine(examples: pa.Table, config: TrainingConfig) -> KernelMachine:
    """Train the SVM, augmenting witnesses with random letter insertions so that it relies on gapped subsequences."""
    rng = np.random.default_rng(config.seed)
    words = examples["word"].combine_chunks()
    is_toxic = examples["toxic"].to_numpy()
    costs = config.cost * np.sqrt(examples["count"].to_numpy())
    augmented = []
    for word in words.filter(is_toxic).to_pylist():
        for position in rng.integers(1, max(len(word), 2), size=4):
            augmented.append(
                word[:position]
                + chr(rng.integers(ord("a"), ord("z") + 1))
                + word[position:]
            )
    return train_machine(
        pa.concat_arrays([words, pa.array(augmented, words.type)]),
        np.append(np.where(is_toxic, 1.0, -1.0), np.ones(len(augmented))),
        np.append(costs, np.repeat(costs[is_toxic], 4) / 16),
        config.landmarks,
    )


def _fit_logistic_regression(sample: pa.Table) -> tuple[float, ...]:
    """Fit logistic regression with Newton's method. L2 regularisation keeps the weights finite on separable data."""
    margins = pc.list_flatten(sample["margins"]).to_numpy().reshape(-1, _TOP_MARGINS)
    order = np.lexsort((*margins.T, sample["toxic"].to_numpy()))
    features = np.column_stack([margins, np.ones(len(margins))])[order]
    labels = sample["toxic"].to_numpy()[order]
    # Add a synthetic clean example with no words to handle an empty training set.
    features = np.vstack([features, [-1] * _TOP_MARGINS + [1]])
    labels = np.append(labels, False)
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.1
    for _ in range(30):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, (labels - probabilities) @ features - l2_penalty * weights
        )
    return tuple(weights.tolist())

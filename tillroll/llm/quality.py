"""Filter out documents whose text statistics are outliers for their language and source.

Rule-based filters remove documents that are too short or too repetitive to score. Each remaining document is mapped to
a feature vector and rejected if its robust Mahalanobis distance from its cohort exceeds a threshold. Only built-in
DataFrame operations are used, and the texts are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import anti_join_keys
from tillroll.llm.robust_distances import (
    chi_square_cutoff,
    fit_robust_covariance,
    squared_mahalanobis,
)
from tillroll.llm.steps import materialize_lookup, materialize
from tillroll.llm.text_statistics import text_statistics
from tillroll.runtime import ensure_min_partitions

# Maps each feature expression, transformed to be roughly normal, to its minimum standard deviation. Without this floor,
# one symbol would give an infinite distance in a cohort whose other texts have none. The repetition ratios are smoothed
# with pseudocounts of lines and words, since one repeated heading says little about a short text.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.025,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / (n_lines + 10)))": 0.1,
    "asin(sqrt(n_repeat_words / (n_words + 100)))": 0.1,
}
_FEATURE_SCALE = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: texts with fewer words fail.
        max_repeat_percent: texts with a higher percentage of words in repeated trigrams fail.
        support: the fraction of a cohort assumed to be inliers.
        false_alarms: the false positive rate for a normally distributed cohort. Text has heavier tails, so the default
            is very small.
        min_cohort: sources with fewer eligible texts in a language are pooled. If the pool is also below this size,
            there is no baseline to compare with and its texts are kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    false_alarms: float = 1e-8
    min_cohort: int = 20


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``text_statistics`` and the filter result for each input row.

    The result columns are ``base_failed`` (failed a rule-based filter), the robust ``distance`` (null if not scored)
    and ``kept``. Null or empty text fails. A null language or source is treated as a regular value, and ids may be null
    or duplicated. Duplicate rows are each counted and get the same result. Other input columns are ignored.
    """
    return _compute_verdicts(documents, rules).drop("content")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return anti_join_keys(
        documents,
        _content(),
        _compute_verdicts(documents, rules).filter("NOT kept").select("content"),
    )


def _content() -> Column:
    """Hash the columns that determine a row's filter result."""
    return F.unhex(F.md5(F.to_json(F.array("lang", "source", F.md5("text")))))


def _compute_verdicts(documents: DataFrame, rules: QualityRules) -> DataFrame:
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(
        ensure_min_partitions(documents.select("doc_id", "lang", "source", "text"))
        .select(
            "doc_id",
            "lang",
            "source",
            _content().alias("content"),
            F.inline(F.array(text_statistics("text"))),
        )
        .withColumns(
            {
                "base_failed": too_short | too_repetitive,
                "origin": F.to_json(F.array("lang", "source")),
            }
        )
    )
    feature_vector = F.array(
        *(F.expr(f"int(rint({_FEATURE_SCALE} * {feature}))") for feature in _FEATURES)
    )
    features = materialize(
        stats.join(
            materialize_lookup(
                _assign_cohorts(stats.filter("NOT base_failed"), rules.min_cohort)
            ),
            "origin",
            "left",
        )
        .withColumn("point", F.when(~F.col("base_failed"), feature_vector))
        .drop("origin")
    )
    points = features.filter("NOT base_failed AND cohort IS NOT NULL").select(
        "cohort", "point"
    )
    estimates = fit_robust_covariance(
        points,
        [_FEATURE_SCALE * min_std for min_std in _FEATURES.values()],
        rules.support,
    )

    cutoff = chi_square_cutoff(rules.false_alarms, len(_FEATURES)) ** 0.5
    return (
        features.join(materialize_lookup(estimates), "cohort", "left")
        .withColumn("distance", F.sqrt(F.abs(squared_mahalanobis(len(_FEATURES)))))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= cutoff, F.lit(True)),
        )
        .drop("point", *estimates.columns)
    )


def _assign_cohorts(eligible_docs: DataFrame, min_size: int) -> DataFrame:
    """Map each ``origin`` to a ``cohort``, pooling small sources by language and dropping pools below ``min_size``."""
    origin_counts = eligible_docs.groupBy("origin", "lang").count()
    cohort_key = F.when(F.col("count") >= min_size, F.col("origin")).otherwise(
        F.to_json(F.array("lang"))
    )
    assignments = origin_counts.select(
        "origin", F.xxhash64(cohort_key).alias("cohort"), "count"
    )
    valid_cohorts = (
        assignments.groupBy("cohort")
        .agg(F.sum("count").alias("total"))
        .filter(F.col("total") >= min_size)
    )
    return assignments.join(valid_cohorts, "cohort").select("origin", "cohort")

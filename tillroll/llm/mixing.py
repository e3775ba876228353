"""Mix data sources to target weights by sampling whole documents.

Each source is repeated for as many full epochs as fit in its target. For the remainder, documents are counted by exact
length, a knapsack solver sets a quota per length, and a seeded ordering selects the documents. Only the length
histogram is processed in a single task, and a source of n tokens has at most sqrt(2n) distinct lengths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import word_count
from tillroll.llm.knapsack import fit_budget
from tillroll.llm.steps import materialize_lookup, materialize
from tillroll.operators.frames import join_null_safe
from tillroll.operators.ranking import with_row_number, with_running_total
from tillroll.runtime import ensure_min_partitions


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: a mapping from source to weight, where unlisted sources get 0; or a sequence of positive weights
            assigned round-robin to the sources sorted by name, nulls last.
        share: the size of the mix as a multiple of the corpus size.
        max_epochs: the maximum copies per document. A source's shortfall is redistributed to the others by weight.
        seed: the random seed for selecting which documents get one more copy than the rest of their source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies`` per input row.

    ``size`` is a document's token count and defaults to its word count. Null or empty texts have no tokens and get one
    copy per full epoch of their source. Null is treated as a regular source, and ids may be null or duplicated.
    Duplicate rows count as separate documents. The plan is independent of row order and partitioning. Other input
    columns are ignored.
    """
    return _build_mix_plan(documents, config, size).drop("draw")


def mix_documents(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row, with all its columns, by the number of copies that ``plan_mix`` assigns it.

    The plan reduces to one sampling key cutoff per source and length, so texts are selected without a shuffle. If a
    cutoff falls among rows with the same id, source and text, one of them supplies all of their extra copies.
    """
    cutoffs = materialize_lookup(
        _compute_cutoffs(_build_mix_plan(documents, config, size))
    )
    keyed_rows = documents.select(
        "source", _size(size), _sampling_key(config, size), F.struct("*").alias("row")
    )
    with_cutoffs = join_null_safe(keyed_rows, cutoffs, ["source", "size"])
    with_copies = with_cutoffs.selectExpr(
        "row",
        "CASE WHEN draw < cut.draw THEN cut.most WHEN draw = cut.draw THEN cut.least ELSE beyond END AS copies",
    )
    if not cutoffs.filter("cut.surplus > 0").isEmpty():
        tied_rows = with_cutoffs.filter("cut.surplus > 0 AND draw = cut.draw").select(
            "draw", "row", "cut.surplus"
        )
        with_copies = with_copies.union(tied_rows.dropDuplicates(["draw"]).drop("draw"))
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute a ``target`` per ``source``: its weight times a common scale, capped at ``source_size * max_epochs``.

    Uses water-filling. Sources are sorted by when they would hit their cap, and each yields a candidate scale: the
    budget left after the earlier sources, divided by the remaining weight. The largest candidate uses up the budget.
    """
    capacity = F.col("source_size") * config.max_epochs
    weighted = materialize(
        _with_weights(sources, config.weights).withColumn("most", capacity)
    )
    total_size, total_weight = weighted.select(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sort_keys = [F.col("most") / F.col("weight"), "source"]
    running_totals = with_running_total(
        weighted.filter("weight > 0"), [], sort_keys, F.col("most"), "most_so_far"
    )
    running_totals = with_running_total(
        running_totals, [], sort_keys, F.col("weight"), "weight_so_far"
    )
    remaining_budget = F.lit(config.share * (total_size or 0)) - (
        F.col("most_so_far") - F.col("most")
    )
    remaining_weight = F.lit(total_weight) - (F.col("weight_so_far") - F.col("weight"))
    (scale,) = running_totals.select(
        F.max(F.try_divide(remaining_budget, remaining_weight))
    ).first()
    return weighted.select(
        "source",
        "source_size",
        F.least("most", F.col("weight") * (scale or 0.0)).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    return numbered.withColumn(
        "weight", F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)]
    )


def _sampling_key(config: MixConfig, size: Column | None) -> Column:
    """Return a seeded hash that identifies a row and determines its sampling order."""
    fields = (
        F.lit(config.seed),
        F.col("doc_id"),
        F.col("source"),
        F.lit(size),
        F.md5("text"),
    )
    return F.unhex(
        F.md5(F.to_json(F.array(*(field.cast("string") for field in fields))))
    ).alias("draw")


def _size(size: Column | None) -> Column:
    return (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    ).alias("size")


def _compute_cutoffs(plan: DataFrame) -> DataFrame:
    """Compute the sampling cutoff for each source and length.

    ``cut`` holds the last sampling key with the maximum copy count, and ``beyond`` is the copy count for later keys.
    Rows tied at the cutoff get ``least`` copies each, plus ``surplus`` extra copies in total.
    """
    copies_by_key = plan.groupBy("source", "size", "draw").agg(
        F.max("copies").alias("most"),
        F.min("copies").alias("least"),
        F.expr("sum(copies) - count(*) * min(copies) AS surplus"),
    )
    cutoff = F.max(F.struct("most", "draw", "least", "surplus"))
    return copies_by_key.groupBy("source", "size").agg(
        cutoff.alias("cut"), F.min("least").alias("beyond")
    )


def _build_mix_plan(
    documents: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    doc_sizes = materialize(
        ensure_min_partitions(documents).select(
            "doc_id", "source", _sampling_key(config, size), _size(size)
        )
    )
    histogram = materialize(doc_sizes.groupBy("source", "size").count())
    sources = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    with_targets = join_null_safe(
        histogram, compute_source_targets(sources, config), ["source"]
    )
    quotas = with_targets.groupBy("source").applyInArrow(
        lambda table: _with_quotas(table, config.seed),
        f"{with_targets.schema.toDDL()}, epochs bigint, extra bigint",
    )
    ranked = with_row_number(doc_sizes, ["source", "size"], ["draw"], "rank")
    copies = F.col("epochs") + (F.col("rank") <= F.col("extra")).cast("bigint")
    return join_null_safe(
        ranked, materialize_lookup(quotas), ["source", "size"]
    ).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "draw",
    )


def _with_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Add a source's number of full ``epochs`` and, per length, the number of documents that get an ``extra`` copy."""
    histogram = histogram.sort_by("size")
    source_size = histogram["source_size"][0].as_py()
    target = histogram["target"][0].as_py()
    epochs, remainder = divmod(round(target), source_size or 1)
    rng = np.random.default_rng([seed % 2**64, source_size])
    extra = fit_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder, rng
    )
    return histogram.append_column(
        "epochs", [np.full(len(extra), epochs)]
    ).append_column("extra", [extra])

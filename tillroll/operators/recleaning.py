"""Iterative outlier repair, run until convergence.

Each pass narrows the interquartile range, so recleaning an upload can reveal new outliers. Every pass removes the
minimum or maximum value and adds none outside the range of the rest. The iteration therefore terminates, and a value
has been replaced if and only if it lies outside the final range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import (
    parse_exact_numbers,
    to_unscaled_decimal,
    interpolate,
    let,
    to_scientific_notation,
    round_to_cents,
    exponent_for_sum,
)
from tillroll.operators.cleaning import UPLOAD_COLUMN
from tillroll.operators.groups import GroupPartitioning, apply_per_group
from tillroll.operators.outliers import (
    RankedCounts,
    fences_sql,
    quantile_position_sql,
    compute_repair_stats,
)
from tillroll.runtime import checkpoint_iteration, materialize

# Number of repair passes a task runs between convergence checks on the driver.
_PASSES_PER_JOB = 50


def repair_until_stable(uploads: DataFrame, column: str = "sale_amount") -> DataFrame:
    """Return, per upload, the number of passes that made changes, the values replaced, and totals before and after.

    Equal values are repaired identically, so this operates on each upload's distinct values and their counts.
    """
    value_counts = (
        uploads.groupBy(UPLOAD_COLUMN, column)
        .count()
        .selectExpr(
            UPLOAD_COLUMN,
            "count",
            f"explode_outer({parse_exact_numbers(f'array({column})')}) AS number",
        )
        .selectExpr(UPLOAD_COLUMN, "count", f"{round_to_cents('number')} AS value")
        .groupBy(UPLOAD_COLUMN, "value")
        .agg(F.sum("count").alias("weight"))
    )
    return apply_per_group(materialize(value_counts), UPLOAD_COLUMN, _summarize_repairs)


def _summarize_repairs(start: DataFrame, groups: GroupPartitioning) -> DataFrame:
    active_df = start.withColumn("round_count", F.lit(0))
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        repaired_df = checkpoint_iteration(
            _repair_distributed(active_df, groups)
            if groups.split
            else _repair_in_arrays(active_df)
        )
        converged_dfs.append(repaired_df.filter("is_stable"))
        active_df = repaired_df.filter("NOT is_stable").drop("is_stable")

    combined_df = groups.arrange(
        reduce(DataFrame.unionByName, converged_dfs).unionByName(
            start, allowMissingColumns=True
        )
    )
    bounds = combined_df.groupBy(UPLOAD_COLUMN).agg(
        F.expr("min(value) FILTER (WHERE is_stable) AS lowest"),
        F.expr("max(value) FILTER (WHERE is_stable) AS highest"),
        F.expr(
            f"{exponent_for_sum('max(abs(value.value))', 'sum(weight)')} AS start_unit"
        ),
        F.expr(
            f"{exponent_for_sum('max(if(is_stable, abs(value.value), 0))', 'sum(weight)')} AS final_unit"
        ),
    )

    def build_total_sql(condition: str, exponent: str) -> str:
        unscaled_sum = f"sum(if({condition}, {to_unscaled_decimal('value', exponent)} * weight, NULL))"
        return f"double({to_scientific_notation(unscaled_sum, f'max({exponent})')})"

    return (
        groups.attach(combined_df, bounds)
        .groupBy(UPLOAD_COLUMN)
        .agg(
            F.expr(
                "sum(if(is_stable AND value IS NOT NULL, weight, 0)) AS value_count"
            ),
            F.max("round_count").alias("round_count"),
            F.expr(
                "sum(if(value < lowest OR value > highest, weight, 0)) AS changed_count"
            ),
            F.expr(build_total_sql("is_stable IS NULL", "start_unit")).alias(
                "start_total"
            ),
            F.expr(build_total_sql("is_stable", "final_unit")).alias("final_total"),
        )
    )


def _repair_distributed(
    value_counts: DataFrame, groups: GroupPartitioning
) -> DataFrame:
    """Run one repair pass on uploads with too many distinct values for a single task."""
    repair_stats = compute_repair_stats(
        RankedCounts(
            value_counts.drop("round_count").withColumn("position", F.lit(0)), groups
        )
    ).selectExpr(
        UPLOAD_COLUMN,
        "lower_fence",
        "upper_fence",
        "replacement",
        "outlier_count = 0 AS is_stable",
    )
    return (
        groups.attach(value_counts, materialize(repair_stats))
        .groupBy(
            UPLOAD_COLUMN,
            F.expr(
                "if(value < lower_fence OR value > upper_fence, replacement, value) AS value"
            ),
            F.expr("round_count + int(NOT is_stable) AS round_count"),
            "is_stable",
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _repair_in_arrays(value_counts: DataFrame) -> DataFrame:
    """Run multiple repair passes on uploads that fit in one task, each as a sorted array of values and weights."""

    def build_state_sql(entries: str, round_count: str, is_stable: str) -> str:
        return f"named_struct('cells', {entries}, 'round_count', {round_count}, 'is_stable', {is_stable})"

    quartiles = (
        f"array({_quantile_sql('was.cells', 1)}, {_quantile_sql('was.cells', 3)})"
    )
    fences = let(
        "quartiles",
        quartiles,
        f"array({', '.join(fences_sql('quartiles[0]', 'quartiles[1]').values())})",
    )
    inliers = let(
        "limits",
        fences,
        "filter(was.cells, cell -> cell.value >= limits[0] AND cell.value <= limits[1])",
    )
    median = let("median", _quantile_sql("inliers", 2), round_to_cents("median"))
    replacement = f"named_struct('value', {median}, 'weight', {_weight('was.cells')} - {_weight('inliers')})"
    repaired_state = build_state_sql(
        f"sort_array(array_append(inliers, {replacement}))",
        "was.round_count + 1",
        "false",
    )
    converged_state = build_state_sql("inliers", "was.round_count", "true")
    single_pass = let(
        "inliers",
        inliers,
        f"if(size(inliers) < size(was.cells), {repaired_state}, {converged_state})",
    )
    all_passes = f"""aggregate(sequence(1, {_PASSES_PER_JOB}), {build_state_sql("cells", "round_count", "size(cells) = 0")},
                           (was, ignored) -> if(was.is_stable, was, {single_pass}))"""
    return (
        value_counts.groupBy(UPLOAD_COLUMN, "round_count")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(value, weight)) FILTER (WHERE value IS NOT NULL)) AS cells"
            )
        )
        .selectExpr(UPLOAD_COLUMN, f"inline_outer(array({all_passes}))")
        .selectExpr(UPLOAD_COLUMN, "round_count", "is_stable", "inline_outer(cells)")
    )


def _weight(entries: str) -> str:
    return f"aggregate({entries}.weight, 0L, (so_far, more) -> so_far + more)"


def _quantile_sql(entries: str, quartile: int) -> str:
    def get_value_at_rank(rank: str) -> str:
        next_state = "if(state[0] < more, array(-1L, state[1]), array(state[0] - more, state[1] + 1))"
        return f"{entries}[aggregate({entries}.weight, array({rank}, 0L), (state, more) -> {next_state})[1]].value"

    lower_rank, upper_rank, fraction = quantile_position_sql("held", quartile)
    return let(
        "held",
        _weight(entries),
        interpolate(
            get_value_at_rank(lower_rank), get_value_at_rank(upper_rank), fraction
        ),
    )

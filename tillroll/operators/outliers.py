"""IQR fences, outlier replacement and mean imputation, per upload and column.

The operators read an array column ``numbers`` with one exact number, or null, per numeric column, so that uploads with
different schemas can be repaired together. A column is identified by its ``position`` in that array.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import (
    from_double,
    to_unscaled_decimal,
    interpolate,
    quotient_to_cents,
    round_to_cents,
    exponent_for_sum,
)
from tillroll.operators.frames import prepend_hash_key
from tillroll.operators.groups import GroupPartitioning
from tillroll.operators.ranking import with_running_total
from tillroll.runtime import materialize

# Distance from each quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


class Distribution(Protocol):
    """Interface for computing statistics over the values of each group's columns.

    Attributes:
        sizes: one row per group and ``position``, with its ``cell_count`` and its ``value_count`` of non-null cells.
            The methods add columns to this DataFrame.
        inlier_sum: SQL for the floating-point sum of the values inside the fences, valid after ``with_inliers``.
        inlier_units: SQL for their exact sum, scaled by the ``_unit`` column of ``stats``.
    """

    sizes: DataFrame
    inlier_sum: str
    inlier_units: str

    def with_values_at(self, stats: DataFrame, **ranks: str) -> DataFrame:
        """Add one column per keyword, holding the value at the 0-based rank given by its SQL expression."""

    def with_inliers(self, stats: DataFrame) -> DataFrame:
        """Add the number of values below the fences (``_low_count``) and between them (``_inlier_count``)."""


class SortedColumns:
    """Distribution for groups that fit in one task, stored as one sorted array per column."""

    _INLIERS = "slice(_sorted, _low_count + 1, int(_inlier_count))"
    inlier_sum = f"aggregate({_INLIERS}, 0D, (total, number) -> total + number.value)"
    inlier_units = f"""aggregate({_INLIERS}, cast(0 AS decimal(38,0)),
                                 (total, number) -> total + {to_unscaled_decimal("number", "_unit")})"""

    def __init__(self, rows: DataFrame, groups: GroupPartitioning) -> None:
        self.sizes = (
            rows.groupBy(*prepend_hash_key(groups.key))
            .agg(F.collect_list("numbers").alias("_records"))
            .selectExpr(
                groups.key,
                "size(_records) AS cell_count",
                """posexplode(transform(_records[0], (ignored, position) -> sort_array(
                       filter(transform(_records, record -> record[position]), value -> value IS NOT NULL)
                   ))) AS (position, _sorted)""",
            )
            .withColumn("value_count", F.expr("bigint(size(_sorted))"))
        )

    def with_values_at(self, stats: DataFrame, **ranks: str) -> DataFrame:
        return stats.withColumns(
            {name: F.expr(f"get(_sorted, int({rank}))") for name, rank in ranks.items()}
        )

    def with_inliers(self, stats: DataFrame) -> DataFrame:
        outlier_counts = stats.selectExpr(
            "*",
            "if(get(_sorted, 0) < lower_fence, size(filter(_sorted, value -> value < lower_fence)), 0) AS _low_count",
            """if(try_element_at(_sorted, -1) > upper_fence, size(filter(_sorted, value -> value > upper_fence)), 0)
               AS _high_count""",
        )
        return outlier_counts.selectExpr(
            "*", "value_count - _low_count - _high_count AS _inlier_count"
        )


class RankedCounts:
    """Distribution for oversized groups, stored as one row per distinct value with its count and rank."""

    inlier_sum = "_inlier_sum"
    inlier_units = "_inlier_units"

    def __init__(self, counts: DataFrame, groups: GroupPartitioning) -> None:
        """``counts`` has the group key, ``position``, ``value`` (null for missing cells) and ``weight``."""
        group_keys = [groups.key, "position"]
        self._groups = groups
        self._ranked = materialize(
            with_running_total(
                counts, group_keys, [F.asc_nulls_last("value")], F.col("weight"), "upto"
            )
        )
        self.sizes = self._ranked.groupBy(*group_keys).agg(
            F.sum("weight").alias("cell_count"),
            F.expr("sum(if(value IS NULL, 0, weight)) AS value_count"),
        )

    @classmethod
    def of_rows(cls, rows: DataFrame, groups: GroupPartitioning) -> RankedCounts:
        cells = rows.select(
            groups.key, F.posexplode_outer("numbers").alias("position", "value")
        )
        return cls(
            cells.groupBy(*cells.columns).agg(F.count("*").alias("weight")), groups
        )

    def _aggregate(self, stats: DataFrame, **aggregates: str) -> DataFrame:
        joined = self._groups.attach(self._ranked, stats, also_on=["position"])
        return joined.groupBy(*stats.columns).agg(
            *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        )

    def with_values_at(self, stats: DataFrame, **ranks: str) -> DataFrame:
        return self._aggregate(
            stats,
            **{
                name: f"min(if(upto > {rank}, value, NULL))"
                for name, rank in ranks.items()
            },
        )

    def with_inliers(self, stats: DataFrame) -> DataFrame:
        is_inlier = "value >= lower_fence AND value <= upper_fence"
        return self._aggregate(
            stats,
            _low_count="sum(if(value < lower_fence, weight, 0))",
            _inlier_count=f"sum(if({is_inlier}, weight, 0))",
            _inlier_units=f"sum(if({is_inlier}, {to_unscaled_decimal('value', '_unit')} * weight, NULL))",
            _inlier_sum=f"sum(if({is_inlier}, value.value * weight, NULL))",
        )


def build_distribution(rows: DataFrame, groups: GroupPartitioning) -> Distribution:
    """Build the distribution of each group's numeric columns, choosing the implementation by group size."""
    return (
        RankedCounts.of_rows(rows, groups)
        if groups.split
        else SortedColumns(rows, groups)
    )


def quantile_position_sql(count: str, quartile: int) -> tuple[str, str, str]:
    """Return SQL for the lower rank, upper rank and interpolation fraction of a quartile."""
    position = f"{quartile} * ({count} - 1)"
    return f"{position} div 4", f"({position} + 3) div 4", f"{position} % 4 * 0.25"


def fences_sql(q1: str, q3: str, distance: float = IQR_MULTIPLIER) -> dict[str, str]:
    """Return SQL expressions for ``lower_fence`` and ``upper_fence``."""
    return {
        "lower_fence": interpolate(q1, q3, str(-distance)),
        "upper_fence": interpolate(q3, q1, str(-distance)),
    }


def _with_computed_columns(stats: DataFrame, **columns: str) -> DataFrame:
    """Add columns through a generator, so that the optimiser doesn't inline their long expressions at each use."""
    fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
    return stats.selectExpr("*", f"inline_outer(array(named_struct({fields})))")


def _format_fences(fences: DataFrame, key: str) -> DataFrame:
    double_exprs = (
        f"{name}.value AS {name}" for name in ("q1", "q3", "lower_fence", "upper_fence")
    )
    return fences.selectExpr(key, "position", "value_count", *double_exprs)


def iqr_fences(
    rows: DataFrame, groups: GroupPartitioning, distance: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute ``value_count``, the exact interpolated ``q1`` and ``q3``, and the fences per group and ``position``."""
    return _format_fences(
        _compute_fences(build_distribution(rows, groups), distance), groups.key
    )


def _with_quantiles(
    distribution: Distribution,
    stats: DataFrame,
    offset: str,
    count: str,
    **quartiles: int,
) -> DataFrame:
    """Add quantiles of the ``count`` sorted values starting at rank ``offset``."""
    ranks, quantile_exprs = {}, {}
    for name, quartile in quartiles.items():
        lower_rank, upper_rank, fraction = quantile_position_sql(count, quartile)
        ranks |= {
            f"_under_{name}": f"{offset} + {lower_rank}",
            f"_over_{name}": f"{offset} + {upper_rank}",
        }
        quantile_exprs[name] = interpolate(f"_under_{name}", f"_over_{name}", fraction)
    return _with_computed_columns(
        distribution.with_values_at(stats, **ranks), **quantile_exprs
    ).drop(*ranks)


def _compute_fences(distribution: Distribution, distance: float) -> DataFrame:
    return _with_computed_columns(
        _with_quantiles(
            distribution, distribution.sizes, "0", "value_count", q1=1, q3=3
        ),
        **fences_sql("q1", "q3", distance),
    )


def compute_repair_stats(
    distribution: Distribution, distance: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the exact fences, the inlier ``median`` and its rounded ``replacement``, the ``outlier_count``, and
    the ``mean`` used to impute nulls.

    The mean is taken after replacing outliers with the median, and rounded half-even to two decimal places. It is
    computed only for columns that contain nulls.
    """
    max_magnitude = "greatest(-lower_fence.value, upper_fence.value)"
    inlier_stats = distribution.with_inliers(
        _with_computed_columns(
            _compute_fences(distribution, distance),
            _unit=exponent_for_sum(max_magnitude, "value_count"),
        )
    )
    medians = _with_quantiles(
        distribution, inlier_stats, "_low_count", "_inlier_count", median=2
    )
    needs_imputation = "value_count BETWEEN 1 AND cell_count - 1"
    repair_stats = _with_computed_columns(
        medians.selectExpr("*", "value_count - _inlier_count AS outlier_count"),
        replacement=round_to_cents("median"),
        _rough=f"if({needs_imputation}, ({distribution.inlier_sum} + median.value * outlier_count) / value_count, NULL)",
    )
    # The floating-point mean rounds like the exact mean unless it is within its error bound of a half-cent tie.
    is_near_tie = f"nanvl(abs(pmod(_rough * 100, 1) - 0.5), 0) <= value_count * {max_magnitude} * 1e-13"
    exact_sum = f"{distribution.inlier_units} + {to_unscaled_decimal('median', '_unit')} * outlier_count"
    exact_mean = quotient_to_cents(exact_sum, "_unit", "value_count")
    return repair_stats.selectExpr(
        "*", f"if({is_near_tie}, {exact_mean}.value, bround(_rough, 2)) AS mean"
    )


def build_repair_rules(
    rows: DataFrame, groups: GroupPartitioning, distance: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per group with a ``rules`` array of ``compute_repair_stats`` results, ordered by position."""
    rule = F.struct(
        "position", "lower_fence", "upper_fence", "median", "replacement", "mean"
    )
    stats = compute_repair_stats(build_distribution(rows, groups), distance)
    return stats.groupBy(groups.key).agg(
        F.sort_array(F.collect_list(rule)).alias("rules")
    )


def _is_outlier_sql(number: str, rule: str) -> str:
    return f"({number} < {rule}.lower_fence OR {number} > {rule}.upper_fence)"


def apply_repair_rules() -> Column:
    """Apply ``rules`` to ``numbers``: replace outliers with the median, nulls with the mean. Return rounded doubles."""
    return F.expr(f"""zip_with(numbers, rules, (number, rule) -> CASE
                WHEN number IS NULL THEN rule.mean WHEN {_is_outlier_sql("number", "rule")} THEN rule.replacement.value
                ELSE ({round_to_cents("number")}).value END)""")


def classify_repair_actions() -> Column:
    """Label each number's repair action: ``replaced``, ``kept``, ``imputed``, or ``missing`` if it stays null."""
    return F.expr(f"""zip_with(numbers, rules, (number, rule) -> CASE
                WHEN {_is_outlier_sql("number", "rule")} THEN 'replaced' WHEN number IS NOT NULL THEN 'kept'
                WHEN rule.mean IS NOT NULL THEN 'imputed' ELSE 'missing' END)""")


def outlier_cells(
    rows: DataFrame, groups: GroupPartitioning, distance: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per outlier: ``row_no``, ``position``, ``value``, ``side`` and the unrounded ``replacement``."""
    rows_with_rules = groups.attach(rows, build_repair_rules(rows, groups, distance))
    cells = rows_with_rules.selectExpr(
        groups.key, "row_no", "rules", "posexplode_outer(numbers) AS (position, number)"
    )
    return cells.filter(_is_outlier_sql("number", "get(rules, position)")).selectExpr(
        groups.key,
        "row_no",
        "position",
        "number.value",
        "if(number < get(rules, position).lower_fence, 'low', 'high') AS side",
        "get(rules, position).median.value AS replacement",
    )


def approx_iqr_fences(
    rows: DataFrame,
    key: str,
    num_columns: int,
    rank_error: float = 0.0005,
    distance: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Approximate ``iqr_fences`` in one pass with mergeable sketches. Quartile ranks are within ``rank_error``."""
    sketches = [
        f"""named_struct('value_count', count(numbers[{position}]), 'quartiles',
                         percentile_approx(numbers[{position}].value, array(0.25, 0.75), {round(1 / rank_error)}))"""
        for position in range(num_columns)
    ]
    quartiles = (
        rows.groupBy(key)
        .agg(F.expr(f"array({', '.join(sketches)}) AS columns"))
        .select(key, F.posexplode("columns").alias("position", "column"))
        .select(key, "position", "column.*")
    )
    quartiles = _with_computed_columns(
        quartiles, q1=from_double("quartiles[0]"), q3=from_double("quartiles[1]")
    )
    return _format_fences(
        _with_computed_columns(quartiles, **fences_sql("q1", "q3", distance)), key
    )

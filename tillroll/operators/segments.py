"""Cluster stores by their sales profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.metrics import prepare_reportable_sales
from tillroll.operators.ranking import with_row_number
from tillroll.runtime import materialize

PROFILE_FEATURES = ("avg_sale", "discount_share", "weekend_share")

Centroids = Mapping[int, Sequence[float]]


def build_store_profiles(sales: DataFrame) -> DataFrame:
    """Compute each store's average sale, share of discounted sales and weekend revenue share from positive sales."""
    return (
        prepare_reportable_sales(sales)
        .filter("store_id IS NOT NULL AND sale_amount > 0")
        .groupBy("store_id")
        .agg(
            F.expr("double(sum(sale_amount)) / count(*) AS avg_sale"),
            F.expr("count_if(nanvl(discount, 0D) > 0) / count(*) AS discount_share"),
            F.expr(
                "double(sum(if(weekday(dt) >= 5, sale_amount, 0))) / double(sum(sale_amount)) AS weekend_share"
            ),
        )
    )


def segment_stores(
    sales: DataFrame, num_segments: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return ``build_store_profiles`` output with a ``segment`` assigned by k-means on the standardised features.

    Segments are initialised from equal-frequency bins of ``avg_sale``, so the result is deterministic and never worse
    than that baseline. Iteration stops once the fraction of stores that would be reassigned is at most ``tolerance``.
    """
    profiles = materialize(build_store_profiles(sales))
    stddev_exprs = [
        F.expr(f"if(min({name}) = max({name}), 0D, stddev_pop({name}))")
        for name in PROFILE_FEATURES
    ]
    store_count, *stddevs = profiles.agg(F.count("*"), *stddev_exprs).first()
    if not store_count:
        return profiles.withColumn("segment", F.lit(1))

    scaled_features = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(PROFILE_FEATURES, stddevs)
    ]
    stores = materialize(
        with_row_number(profiles, [], ["avg_sale", "store_id"], "place").withColumn(
            "point", F.array(*scaled_features)
        )
    )
    centroids, _ = _compute_centroids(
        stores, _assign_initial_segments(store_count, num_segments)
    )
    current_segment = None
    while True:
        next_segment = _find_nearest_centroid(centroids)["segment"]
        centroids, reassigned_count = _compute_centroids(
            stores, next_segment, current_segment
        )
        if len(centroids) < num_segments and (
            farthest_point := _find_farthest_point(stores, next_segment, centroids)
        ):
            centroids[min(set(range(1, num_segments + 1)) - set(centroids))] = (
                farthest_point
            )
            current_segment = None
        elif (
            current_segment is not None and reassigned_count <= tolerance * store_count
        ):
            return stores.select(*profiles.columns, current_segment.alias("segment"))
        else:
            current_segment = next_segment


def _assign_initial_segments(store_count: int, num_segments: int) -> Column:
    bin_size, remainder = divmod(store_count, num_segments)
    boundaries = [
        index * bin_size + min(index, remainder) for index in range(num_segments)
    ]
    return F.expr(" + ".join(f"int(place > {boundary})" for boundary in boundaries))


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to a store's ``point``."""
    candidates = []
    for segment, centroid in centroids.items():
        distance = " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        candidates.append(f"named_struct('distance', {distance}, 'segment', {segment})")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(
    stores: DataFrame, segment: Column, previous_segment: Column | None = None
) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each non-empty segment and the number of stores reassigned from ``previous_segment``."""
    centroid = F.array(
        *(F.expr(f"avg(point[{axis}])") for axis in range(len(PROFILE_FEATURES)))
    )
    assignments = stores.select(
        "point",
        segment.alias("segment"),
        (segment if previous_segment is None else previous_segment).alias("before"),
    )
    segment_stats = assignments.groupBy("segment").agg(
        centroid.alias("centre"), F.expr("count_if(segment <> before) AS moved")
    )
    rows = segment_stats.collect()
    return {row.segment: row.centre for row in rows}, sum(row.moved for row in rows)


def _find_farthest_point(
    stores: DataFrame, segment: Column, centroids: Centroids
) -> list[float] | None:
    """Return the point farthest from its centroid, used to reseed an empty segment.

    Returns None if no segment contains two distinct profiles.
    """
    point_distance = F.struct(
        _find_nearest_centroid(centroids)["distance"].alias("distance"), "point"
    )
    splittable_segments = (
        stores.groupBy(segment.alias("segment"))
        .agg(
            F.max(point_distance).alias("misfit"),
            (F.min("point") != F.max("point")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    return splittable_segments.agg(F.max("misfit")["point"]).first()[0]

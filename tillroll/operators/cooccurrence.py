"""Exact product co-occurrence counts for baskets of any size.

Regular baskets are counted in ``pair_tiles``. Oversized (``giant``) baskets, whose pairs alone would fill a tile, are
excluded from those tiles. Instead, each product gets a list of the oversized baskets containing it, and the tiles add
the intersection size of two lists to their counts. That leaves pairs that co-occur only in oversized baskets, for
which most products can be pruned:

* for top-k partners, products with the same list are interchangeable, so the lowest few IDs represent them all;
* for pairs with a minimum basket count, both products must appear in at least that many oversized baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import as_lookup
from tillroll.operators.pair_tiles import BASKET, PairQuery, Tiles
from tillroll.runtime import materialize

MAX_COUNTS_PER_TILE = 20_000_000


class Baskets:
    """Sales lines grouped into baskets for co-occurrence queries.

    Attributes:
        lines: one row per basket and product.
        count: the number of baskets.
    """

    def __init__(
        self, lines_df: DataFrame, counts_per_tile: int = MAX_COUNTS_PER_TILE
    ) -> None:
        """``lines_df`` must have non-null basket key columns and ``product_id``. Duplicates are ignored."""
        self.lines = materialize(lines_df.select(*BASKET, "product_id").distinct())
        self._counts_per_tile = counts_per_tile
        costs_df = self.lines.groupBy(*BASKET).agg(F.expr("pow(count(*), 2) AS work"))
        is_oversized = F.col("work") > counts_per_tile
        regular_cost = F.sum(F.when(is_oversized, 0).otherwise(F.col("work")))
        self.count, oversized_count, self._work = costs_df.select(
            F.count("*"), F.count_if(is_oversized), regular_cost
        ).first()

        self._ordinary = self.lines
        self._giant_lines = None
        self._giant_lists = None
        if oversized_count:
            oversized_df = as_lookup(
                costs_df.filter(is_oversized).select(
                    *BASKET, F.monotonically_increasing_id().alias("giant")
                )
            )
            self._ordinary = self.lines.join(oversized_df, list(BASKET), "left_anti")
            self._giant_lines = self.lines.join(oversized_df, list(BASKET))
            basket_ids = F.sort_array(F.collect_list("giant")).alias("baskets")
            self._giant_lists = materialize(
                self._giant_lines.groupBy("product_id").agg(basket_ids)
            )

    def best_partner_candidates(self, k: int) -> DataFrame:
        """Return candidate pairs that include each product's top ``k`` partners with exact counts.

        The columns are ``product_id``, ``partner_id`` and ``shared_days``. Ties are broken by ascending partner ID.
        """
        query = PairQuery.best_partners(k)
        if self._giant_lists is None:
            return self._meeting_in_ordinary(query)
        rank = F.row_number().over(Window.partitionBy("baskets").orderBy("product_id"))
        representatives_df = materialize(
            self._giant_lists.withColumn("place", rank).filter(F.col("place") <= k + 1)
        )
        max_ids_df = as_lookup(
            representatives_df.groupBy("baskets").agg(F.max("product_id").alias("last"))
        )
        mapping_df = self._giant_lists.join(max_ids_df, "baskets").selectExpr(
            "product_id", "least(product_id, last) AS like"
        )
        partners_df = as_lookup(
            self._meeting_in_giants(query, representatives_df).withColumnRenamed(
                "product_id", "like"
            )
        )
        return _merge_pair_counts(
            self._meeting_in_ordinary(query),
            mapping_df.join(partners_df, "like").drop("like"),
        )

    def strong_pairs(
        self, min_shared: int, jaccard_denominator: int | None = None
    ) -> DataFrame:
        """Return pairs sharing at least ``min_shared`` baskets, lower product ID first, with their ``shared_days``.

        If ``jaccard_denominator`` is set, tiles may prune or undercount pairs whose Jaccard similarity is known to be
        below ``1 / jaccard_denominator``. A tile covers only some baskets, so the caller must still apply that filter.
        """
        if min_shared < 2:
            raise ValueError(
                "Pairs must share at least two baskets; every two products of a basket share one."
            )
        query = PairQuery.strong_pairs(min_shared, jaccard_denominator)
        if self._giant_lists is None:
            return self._meeting_in_ordinary(query)
        candidates_df = self._giant_lists.filter(F.size("baskets") >= min_shared)
        return _merge_pair_counts(
            self._meeting_in_ordinary(query),
            self._meeting_in_giants(query, candidates_df),
        )

    def _meeting_in_ordinary(self, query: PairQuery) -> DataFrame:
        return Tiles(self._ordinary, self._work or 0, self._counts_per_tile).answer(
            query, self._giant_lists
        )

    def _meeting_in_giants(self, query: PairQuery, products_df: DataFrame) -> DataFrame:
        lines_df = self._giant_lines.join(products_df, "product_id", "left_semi")
        (cost,) = (
            lines_df.groupBy("giant")
            .count()
            .selectExpr("coalesce(sum(pow(count, 2)), 0)")
            .first()
        )
        return Tiles(lines_df, cost, self._counts_per_tile).answer(query)


def _merge_pair_counts(
    exact_counts_df: DataFrame, oversized_counts_df: DataFrame
) -> DataFrame:
    """Keep the maximum count for each pair.

    A count over oversized baskets alone is exact unless the pair also co-occurs in a regular basket, in which case
    ``exact_counts_df`` has the full count.
    """
    grouped_pairs = exact_counts_df.unionByName(oversized_counts_df).groupBy(
        "product_id", "partner_id"
    )
    return grouped_pairs.agg(F.max("shared_days").alias("shared_days"))

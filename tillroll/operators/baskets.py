"""Market basket analysis. A basket is the set of products that one store sold on one day."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cooccurrence import Baskets
from tillroll.operators.frames import as_lookup, prepend_hash_key
from tillroll.operators.graph import connected_components
from tillroll.operators.metrics import prepare_reportable_sales
from tillroll.operators.pair_tiles import BASKET
from tillroll.operators.ranking import DEFAULT_TOP_K, top_k
from tillroll.runtime import checkpoint_iteration, materialize


def build_sales_baskets(sales_df: DataFrame) -> Baskets:
    """Build baskets from sales with a positive amount and non-null product and store IDs."""
    return Baskets(
        prepare_reportable_sales(sales_df).filter(
            "sale_amount > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL"
        )
    )


def _with_basket_counts(pairs_df: DataFrame, baskets: Baskets) -> DataFrame:
    """Add ``product_days`` and ``partner_days``, the number of baskets containing each product of a pair."""
    counts_df = as_lookup(baskets.lines.groupBy("product_id").count())
    joined_df = pairs_df.join(
        counts_df.toDF("product_id", "product_days"), "product_id"
    )
    return joined_df.join(counts_df.toDF("partner_id", "partner_days"), "partner_id")


def co_purchase_pairs(sales_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` co-purchased products for each product, with the confidence and lift of each pair."""
    baskets = build_sales_baskets(sales_df)
    top_pairs_df = top_k(
        baskets.best_partner_candidates(k),
        ["product_id"],
        "shared_days",
        "partner_id",
        k,
    )
    confidence = F.col("shared_days") / F.col("product_days")
    return _with_basket_counts(top_pairs_df, baskets).select(
        "product_id",
        "rank",
        "partner_id",
        "shared_days",
        confidence.alias("confidence"),
        (confidence / (F.col("partner_days") / baskets.count)).alias("lift"),
    )


def product_bundles(
    sales_df: DataFrame, min_shared: int = 3, jaccard_denominator: int = 5
) -> DataFrame:
    """Group products into bundles by connected component. A bundle's ID is its smallest product ID.

    Two products have an edge if they share at least ``min_shared`` baskets and the Jaccard similarity of their basket
    sets is at least ``1 / jaccard_denominator``.
    """
    baskets = build_sales_baskets(sales_df)
    edges_df = materialize(
        _with_basket_counts(
            baskets.strong_pairs(min_shared, jaccard_denominator), baskets
        )
        .filter(
            f"shared_days * {jaccard_denominator:d} >= product_days + partner_days - shared_days"
        )
        .select("product_id", "partner_id")
    )
    degrees_df = (
        edges_df.selectExpr("explode(array(product_id, partner_id)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    members_df = connected_components(edges_df).toDF("product_id", "bundle_id")
    sizes_df = as_lookup(
        members_df.groupBy("bundle_id").agg(F.count("*").alias("bundle_size"))
    )
    return (
        members_df.join(sizes_df, "bundle_id")
        .join(degrees_df, "product_id")
        .select(
            "product_id", "bundle_id", "bundle_size", F.col("count").alias("link_count")
        )
    )


def frequent_product_sets(
    sales_df: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Return the frequent itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    Itemsets grow by one product per iteration, in ascending ID order. For each basket containing an itemset, ``tail``
    holds the suffix of products that can still extend it. Identical suffixes are aggregated into one weighted row, and
    a candidate is generated only if all its prefixes are frequent. A suffix contains only frequent products, so its
    length is bounded by the average basket size divided by ``min_support``, regardless of its own basket's size.
    """
    baskets = build_sales_baskets(sales_df)
    lines_df = baskets.lines
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * baskets.count))

    frequent_df = as_lookup(
        lines_df.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_count)
        .select("product_id")
    )
    pairs_df = materialize(
        Baskets(lines_df.join(frequent_df, "product_id", "left_semi"))
        .strong_pairs(min_count)
        .selectExpr(
            "sort_array(array(product_id, partner_id)) AS products",
            "shared_days AS basket_count",
        )
    )
    levels = [pairs_df]
    paired_products_df = as_lookup(
        pairs_df.select(F.explode("products").alias("product_id")).distinct()
    )
    suffixes_df = (
        lines_df.join(paired_products_df, "product_id", "left_semi")
        .groupBy(*prepend_hash_key(*BASKET))
        .agg(F.sort_array(F.collect_list("product_id")).alias("tail"))
        .selectExpr("slice(tail, 1, 0) AS products", "tail", "1L AS weight")
    )
    suffixes_df = _extend_itemsets(suffixes_df)
    while not levels[-1].isEmpty():
        pruned_df = _prune_infrequent_extensions(suffixes_df, levels[-1])
        suffixes_df = checkpoint_iteration(
            _extend_itemsets(pruned_df)
            .groupBy("products", "tail")
            .agg(F.sum("weight").alias("weight"))
        )
        counts_df = (
            suffixes_df.selectExpr("products", "explode(tail) AS added", "weight")
            .groupBy(F.array_append("products", F.col("added")).alias("products"))
            .agg(F.sum("weight").alias("basket_count"))
        )
        levels.append(materialize(counts_df.filter(F.col("basket_count") >= min_count)))

    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / baskets.count).alias("support"),
    )


def _extend_itemsets(suffixes_df: DataFrame) -> DataFrame:
    """Extend each itemset by each suffix product except the last, keeping the products after it as the new suffix."""
    return suffixes_df.selectExpr(
        "*", "posexplode(slice(tail, 1, size(tail) - 1)) AS (place, added)"
    ).selectExpr(
        "array_append(products, added) AS products",
        "slice(tail, place + 2, size(tail)) AS tail",
        "weight",
    )


def _prune_infrequent_extensions(
    suffixes_df: DataFrame, frequent_sets_df: DataFrame
) -> DataFrame:
    """Filter each suffix to the products that extend its itemset to a frequent itemset."""
    extensions_df = frequent_sets_df.groupBy(
        F.expr("slice(products, 1, size(products) - 1) AS products")
    ).agg(F.expr("collect_list(element_at(products, -1)) AS extensions"))
    return (
        suffixes_df.join(
            as_lookup(extensions_df.filter("size(extensions) > 1")), "products"
        )
        .selectExpr(
            "products",
            "sort_array(array_intersect(tail, extensions)) AS tail",
            "weight",
        )
        .filter("size(tail) > 1")
    )

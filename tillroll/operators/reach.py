"""Product reach across stores and monthly heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import format_month
from tillroll.operators.trends import with_month


def approx_product_reach(sales: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate each product's distinct store-days and stores, per month and overall (``period`` is ``all``).

    Theta sketches keep the ``2 ** sketch_bits`` smallest hashes. They are exact below that size and have about 1% error
    above it. They are unaffected by row order or duplicates, and monthly sketches merge into the overall one.
    """
    monthly_sketches = (
        with_month(sales)
        .filter("sale_amount > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("product_id", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("store_id", "dt"), sketch_bits).alias(
                "store_days"
            ),
            F.theta_sketch_agg("store_id", sketch_bits).alias("stores"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(format_month("month"), F.lit("all")))
        )
        .groupBy("product_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("store_days", sketch_bits)).alias(
                "product_days"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("stores", sketch_bits)).alias(
                "store_count"
            ),
        )
        .select("period", "product_id", "row_count", "product_days", "store_count")
    )


def find_heavy_hitters(sales: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the products with at least ``min_percent`` of a month's gross sales.

    Sums are partially aggregated before the shuffle, so the exact ``estimated_sales`` costs no more than a sketch.
    """
    gross_sales = with_month(sales).filter("sale_amount > 0 AND product_id IS NOT NULL")
    product_totals = gross_sales.groupBy("month", "product_id").agg(
        F.sum("sale_amount").alias("estimated_sales")
    )
    # Safe to broadcast: there is only one row per month.
    monthly_totals = F.broadcast(
        product_totals.groupBy("month").agg(
            F.sum("estimated_sales").alias("month_sales")
        )
    )
    return (
        product_totals.join(monthly_totals, "month")
        .filter(f"estimated_sales * 100 >= month_sales * {min_percent:.4f}")
        .withColumn("month", format_month("month"))
    )

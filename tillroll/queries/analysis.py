"""Analytical queries over the sales history that supplement the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, influences, prediction, reach, segments, trends
from tillroll.operators.frames import cast_decimals_to_doubles
from tillroll.sources.tables import read_table


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history")


def top_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how long products stay in the weekly top ten."""
    return cast_decimals_to_doubles(
        trends.top_seller_streaks(_read_sales(spark, data_dir))
    )


def top_sellers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's monthly top ten products with their chain-wide rank."""
    return cast_decimals_to_doubles(
        trends.top_sellers_by_store(_read_sales(spark, data_dir))
    )


def city_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share of monthly sales and its growth."""
    return cast_decimals_to_doubles(
        trends.city_sales_share(_read_sales(spark, data_dir))
    )


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a store reported no sales."""
    return trends.store_reporting_gaps(_read_sales(spark, data_dir))


def product_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uplift in each product's average sale amount for holidays, rain and high discounts."""
    return influences.product_uplift(_read_sales(spark, data_dir))


def sales_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by every combination of holiday, weather and discount, with all subtotals."""
    return cast_decimals_to_doubles(
        influences.aggregate_sales_by_conditions(_read_sales(spark, data_dir))
    )


def city_condition_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of holidays, rain, temperature and discount on sale amount for each city."""
    return influences.fit_city_effects(_read_sales(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of store-days and stores for each product."""
    return reach.approx_product_reach(_read_sales(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that account for at least 1% of a month's gross sales."""
    return cast_decimals_to_doubles(
        reach.find_heavy_hitters(_read_sales(spark, data_dir))
    )


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the ten products most often sold in the same store on the same day."""
    return baskets.co_purchase_pairs(_read_sales(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by strong co-purchase associations into candidate bundles."""
    return baskets.product_bundles(_read_sales(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products, treating each store-day as a basket."""
    return baskets.frequent_product_sets(_read_sales(spark, data_dir))


def forecast_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's forecast with the last four weeks held out, returning predicted and actual sales."""
    return prediction.forecast_product_sales(
        _read_sales(spark, data_dir), held_out=True
    )


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four segments by sale size, discount usage and weekend sales."""
    return segments.segment_stores(_read_sales(spark, data_dir))

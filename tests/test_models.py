"""Tests for estimates and fitted models, validated against reference computations or holdout data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    data_dir,
    make_df,
    read_rows,
    run_sql,
    make_sale,
    collect_sorted_rows,
)
from tillroll.operators.influences import fit_city_effects
from tillroll.operators.prediction import forecast_product_sales, predict_amounts
from tillroll.operators.reach import approx_product_reach
from tillroll.operators.segments import PROFILE_FEATURES, segment_stores
from tillroll.queries import analysis, analysis_sql, cleaning
from tillroll.queries.shared_sql import SALES
from tillroll.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def query_dated_sales(input_dir, condition):
    return run_sql(
        f"WITH {SALES} SELECT * FROM sales WHERE {condition}", input_dir
    ).to_pylist()


def test_city_effects_match_ridge_regression(spark, folder):
    rows_by_city = defaultdict(list)
    valid_condition = "city_id + sale_amount IS NOT NULL AND isfinite(holiday_flag + precpt + avg_temperature + discount)"
    for row in query_dated_sales(folder, valid_condition):
        features = [
            row["holiday_flag"] >= 0.9,
            row["precpt"] > 5,
            row["avg_temperature"],
            row["discount"],
        ]
        rows_by_city[row["city_id"]].append([1, *features, float(row["sale_amount"])])

    models = {
        row.city_id: row[1:]
        for row in analysis.city_condition_effects(spark, folder).collect()
    }
    assert models and models.keys() == {
        city for city, rows in rows_by_city.items() if len(rows) >= 30
    }
    for city, model in models.items():
        rows = np.array(rows_by_city[city])
        augmented = np.vstack([rows, np.eye(6)[1:5]])
        weights = np.linalg.lstsq(augmented[:, :5], augmented[:, 5])[0]
        rmse = np.sqrt(np.mean((rows[:, :5] @ weights - rows[:, 5]) ** 2))
        assert model == pytest.approx((len(rows), *weights, rmse), rel=1e-8, abs=1e-9)


def test_constant_features_have_zero_coefficients(spark):
    constants = {"holiday_flag": 1.0, "precpt": 0.0, "avg_temperature": 0.1}
    rows = [
        make_sale("2024-04-04", 1, 10 - i % 7, discount=i % 7 / 10, **constants)
        for i in range(101)
    ]
    (model,) = fit_city_effects(
        make_df(spark, "sales_history", rows).repartition(7)
    ).collect()
    assert (model.holiday_effect, model.rain_effect, model.temperature_effect) == (
        0,
        0,
        0,
    )
    assert model.discount_effect < 0


def test_approx_reach_is_exact_at_low_cardinality(spark, folder):
    assert collect_sorted_rows(
        analysis.approx_product_reach(spark, folder)
    ) == collect_sorted_rows(run_sql(analysis_sql.EXACT_PRODUCT_REACH, folder))


def test_approx_reach_is_within_tolerance_and_ignores_duplicates(spark):
    sales_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-01-29', int(id % 6)) AS dt",
        "id div 6 AS store_id",
        "1L AS product_id",
        "1.00 AS sale_amount",
    )
    columns = ("period", "product_days", "store_count")
    estimates = collect_sorted_rows(approx_product_reach(sales_df), *columns)
    assert [row[0] for row in estimates] == ["2024-01", "2024-02", "all"]
    assert [row[1] for row in estimates] == pytest.approx(
        [150_000, 150_000, 300_000], rel=0.05
    )
    assert [row[2] for row in estimates] == pytest.approx([50_000] * 3, rel=0.05)
    assert (
        collect_sorted_rows(
            approx_product_reach(sales_df.union(sales_df).repartition(5)), *columns
        )
        == estimates
    )


def test_forecast_outperforms_weaker_baseline(spark, folder):
    rows = query_dated_sales(
        folder, "product_id IS NOT NULL AND sale_amount IS NOT NULL"
    )
    holdout_start = max(row["dt"] for row in rows) - timedelta(27)
    training_days = (holdout_start - min(row["dt"] for row in rows)).days
    sales_by_product = defaultdict(lambda: defaultdict(int))
    for row in rows:
        sales_by_product[row["product_id"]][
            (row["dt"] - holdout_start).days // 7
        ] += row["sale_amount"]

    forecast = analysis.forecast_product_sales(spark, folder).collect()
    training_products = [
        product
        for product, weekly_sales in sales_by_product.items()
        if min(weekly_sales) < 0
    ]
    assert sorted(row[:2] for row in forecast) == sorted(
        (p, holdout_start + timedelta(7 * w))
        for p in training_products
        for w in range(4)
    )
    squared_errors = np.zeros(3)
    for row in forecast:
        weekly_sales = sales_by_product[row.product_id]
        assert row.actual_sales == float(
            weekly_sales[(row.week_start - holdout_start).days // 7]
        )
        weekly_mean = (
            7
            * sum(total for week, total in weekly_sales.items() if week < 0)
            / training_days
        )
        squared_errors += (
            np.array([row.predicted_sales, weekly_sales[-1], weekly_mean], float)
            - row.actual_sales
        ) ** 2
    assert squared_errors[0] < squared_errors[1:].max()


def test_forecast_has_no_holdout_leakage(spark):
    def run_forecast(num_days, holdout_amount, held_out):
        rows = [
            make_sale(
                date(2024, 1, 1) + timedelta(day),
                1,
                holdout_amount if day >= 70 else day,
            )
            for day in range(num_days)
        ]
        forecast_df = forecast_product_sales(
            make_df(spark, "sales_history", rows), held_out=held_out
        )
        return collect_sorted_rows(forecast_df, "week_start", "predicted_sales")

    assert (
        run_forecast(98, 1, held_out=True)
        == run_forecast(98, 9999, held_out=True)
        == run_forecast(70, None, held_out=False)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_predicted_amounts_outperform_median_baseline(spark, scale):
    rows = read_rows(data_dir(scale), "upload_rows")
    amounts = {
        (row["source_file"], row["row_no"]): brute_force.number(row["sale_amount"])
        for row in rows
    }
    training_amounts = {
        key: float(amount)
        for key, amount in amounts.items()
        if amount is not None and key[1] % 10
    }
    predictions = cleaning.impute_amounts_by_model(spark, data_dir(scale)).collect()

    assert sorted(row[:2] for row in predictions) == sorted(
        amounts.keys() - training_amounts.keys()
    )
    assert np.isfinite([row.predicted_amount for row in predictions]).all()
    actual, predicted = np.array(
        [
            (row.actual_amount, row.predicted_amount)
            for row in predictions
            if row.is_held_out
        ]
    ).T
    assert np.median(abs(actual - predicted)) <= 0.8 * np.median(
        abs(actual - np.median(list(training_amounts.values())))
    )


def test_predicted_amounts_have_no_holdout_leakage(spark, awkward_dir):
    uploads_df = read_table(spark, awkward_dir, "upload_rows")
    is_held_out = F.col("row_no") % 2 == 0
    modified_df = uploads_df.withColumn(
        "sale_amount", F.when(is_held_out, "777").otherwise(F.col("sale_amount"))
    )
    original_predictions, modified_predictions = (
        collect_sorted_rows(
            predict_amounts(df, is_held_out),
            "source_file",
            "row_no",
            "predicted_amount",
        )
        for df in (
            uploads_df,
            modified_df,
        )
    )
    assert original_predictions == modified_predictions
    assert np.isfinite([row[2] for row in original_predictions]).all()


def test_predicted_amount_is_zero_without_training_data(spark):
    rows = [
        {"source_file": "a", "row_no": 1, "quantity": "1e308", "discount": "-1e308"}
    ]
    assert collect_sorted_rows(
        predict_amounts(make_df(spark, "upload_rows", rows)), "predicted_amount"
    ) == [(0.0,)]


def assert_good_segments(stores):
    profiles = np.array(
        [
            [row[name] for name in PROFILE_FEATURES]
            for row in sorted(stores, key=lambda row: row[1::-1])
        ]
    )
    segments = np.array(
        [row.segment for row in sorted(stores, key=lambda row: row[1::-1])]
    )
    nonconstant_features = profiles[:, np.ptp(profiles, axis=0) > 0]
    points = nonconstant_features / nonconstant_features.std(axis=0)
    assert set(segments) <= {1, 2, 3, 4}
    assert len(set(segments)) == min(4, len(np.unique(profiles, axis=0)))

    centroids = {
        segment: points[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assigned_sq_dist = np.array(
        [
            ((point - centroids[segment]) ** 2).sum()
            for point, segment in zip(points, segments)
        ]
    )
    nearest_sq_dist = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    quartiles = [quartile for quartile in np.array_split(points, 4) if len(quartile)]
    assert (
        assigned_sq_dist.sum()
        <= sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
        )
        + 1e-9
    )


def test_segments_converge_and_are_no_worse_than_quartile_baseline(spark, folder):
    stores = analysis.segment_stores(spark, folder).collect()
    assert_good_segments(stores)

    rows = query_dated_sales(folder, "store_id IS NOT NULL AND sale_amount > 0")
    assert sorted(store.store_id for store in stores) == sorted(
        {row["store_id"] for row in rows}
    )
    store_rows = [row for row in rows if row["store_id"] == stores[0].store_id]
    total_sales = float(sum(row["sale_amount"] for row in store_rows))
    weekend_sales = float(
        sum(row["sale_amount"] for row in store_rows if row["dt"].weekday() >= 5)
    )
    discounted_count = sum((row["discount"] or 0) > 0 for row in store_rows)
    assert stores[0][1:4] == pytest.approx(
        (
            total_sales / len(store_rows),
            discounted_count / len(store_rows),
            weekend_sales / total_sales,
        )
    )


@pytest.mark.parametrize(
    "amounts",
    [[5], [0.1] * 9, [0.1] * 7 + [0.7] * 6, [0.1] * 30 + [2, 3, 4], [1, 2, 3, 900]],
)
def test_segmentation_handles_few_distinct_profiles(spark, amounts):
    rows = [
        make_sale("2024-04-04", 1, amount, store_id=store)
        for store, amount in enumerate(amounts)
    ]
    assert_good_segments(
        segment_stores(make_df(spark, "sales_history", rows)).collect()
    )

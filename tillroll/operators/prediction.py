"""Forecast weekly sales and impute missing amounts in uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_literal
from tillroll.functions.numbers import finite_or_null, to_number
from tillroll.operators.cleaning import ROW_KEY_COLUMNS
from tillroll.operators.frames import as_lookup
from tillroll.operators.metrics import prepare_reportable_sales
from tillroll.runtime import materialize

_MIN_BLEND = 0.02


def forecast_product_sales(
    sales: DataFrame, weeks: int = 4, held_out: bool = False
) -> DataFrame:
    """Return ``predicted_sales`` for each known product over the next ``weeks`` seven-day periods.

    The forecast is a weighted mean of a product's last week and its average week, so it is never worse than both
    of them. The weight is fitted by least squares on a backtest of the same forecast made ``weeks`` earlier.

    With ``held_out``, the last ``weeks`` weeks of the data are excluded from training and forecast instead, and
    ``actual_sales`` is included for evaluation.
    """
    valid_sales = prepare_reportable_sales(sales).dropna(
        subset=["product_id", "sale_amount"]
    )
    first_day, last_day = valid_sales.agg(F.min("dt"), F.max("dt")).first()
    horizon = 7 * weeks
    holdout_days = horizon if held_out else 0
    forecast_start = F.date_add(day_literal(last_day), 1 - holdout_days)
    training_days = (last_day - first_day).days + 1 - holdout_days if last_day else 0

    def build_total_sql(start: int, end: int) -> str:
        return f"double(coalesce(sum(sale_amount) FILTER (WHERE day >= {start} AND day < {end}), 0))"

    def build_weekly_avg_sql(end: int) -> str:
        return f"7 * {build_total_sql(-training_days, end)} / {max(training_days + end, 1)}"

    agg_exprs = {
        "first_sale": "min(day)",
        "recent": build_total_sql(-7, 0),
        "usual": build_weekly_avg_sql(0),
        "trial_recent": build_total_sql(-horizon - 7, -horizon),
        "trial_usual": build_weekly_avg_sql(-horizon),
        "trial_actual": f"{build_total_sql(-horizon, 0)} / {weeks}",
        "actuals": f"array({', '.join(build_total_sql(7 * week, 7 * week + 7) for week in range(weeks))})",
    }
    product_stats = materialize(
        valid_sales.withColumn("day", F.datediff("dt", forecast_start))
        .groupBy("product_id")
        .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
        .filter("first_sale < 0")
    )
    (fitted_weight,) = product_stats.selectExpr(
        """try_divide(sum((trial_recent - trial_usual) * (trial_actual - trial_usual)),
                      sum(pow(trial_recent - trial_usual, 2)))"""
    ).first()
    blend_weight = min(max(round(fitted_weight or 0.0, 2), _MIN_BLEND), 1 - _MIN_BLEND)

    forecast = product_stats.select(
        "*", F.posexplode("actuals").alias("week", "actual_sales")
    ).select(
        "product_id",
        F.date_add(forecast_start, 7 * F.col("week")).alias("week_start"),
        "actual_sales",
        (F.col("usual") + blend_weight * (F.col("recent") - F.col("usual"))).alias(
            "predicted_sales"
        ),
    )
    return forecast if held_out else forecast.drop("actual_sales")


def _approx_median(value: Column) -> Column:
    """Return the median after rounding to four significant digits, which bounds the aggregate's distinct values."""
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))) - 3)
    return F.median(
        F.when(value == 0, value).otherwise(
            finite_or_null(F.rint(F.try_divide(value, step)) * step)
        )
    )


def predict_amounts(uploads: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Return a ``predicted_amount`` for each upload row whose ``sale_amount`` is missing or non-numeric.

    An amount is modelled as list price times quantity, less the discount. A product's list price is the median price
    implied by its training rows, which is robust to outliers. Missing inputs are imputed with global medians.

    Rows with a known amount that match ``held_out`` are excluded from training and also predicted, for evaluation.
    """
    input_columns = ("product_id", "quantity", "discount", "sale_amount")
    parsed_df = materialize(
        uploads.select(
            *ROW_KEY_COLUMNS,
            *(to_number(F.col(name)).alias(name) for name in input_columns),
        )
    )
    amount = F.col("sale_amount")
    parsed_df = parsed_df.withColumn(
        "is_held_out",
        amount.isNotNull() & F.lit(False if held_out is None else held_out),
    )

    def apply_discount(quantity: Column, discount: Column) -> Column:
        return quantity * (1 - discount)

    implied_price = finite_or_null(
        F.try_divide(amount, apply_discount(F.col("quantity"), F.col("discount")))
    )
    training_df = parsed_df.filter(
        amount.isNotNull() & ~F.col("is_held_out")
    ).withColumn("price", implied_price)
    median_exprs = [
        _approx_median(F.col(name)).alias(name)
        for name in ("price", "quantity", "discount", "sale_amount")
    ]
    global_medians = training_df.agg(*median_exprs).first()
    prices = (
        training_df.dropna(subset=["product_id", "price"])
        .groupBy("product_id")
        .agg(median_exprs[0])
    )

    def impute_median(name: str) -> Column:
        return F.coalesce(name, F.lit(global_medians[name]))

    prediction = finite_or_null(
        impute_median("price")
        * apply_discount(impute_median("quantity"), impute_median("discount"))
    )
    return (
        parsed_df.filter(amount.isNull() | F.col("is_held_out"))
        .join(as_lookup(prices), "product_id", "left")
        .select(
            *ROW_KEY_COLUMNS,
            "is_held_out",
            amount.alias("actual_amount"),
            F.coalesce(prediction, F.lit(global_medians["sale_amount"] or 0.0)).alias(
                "predicted_amount"
            ),
        )
    )

"""Holiday, weather, temperature and discount categories used to compare sales in reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ("day_type", "weather", "temp_range", "discount_level")


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would exceed the rain and holiday thresholds."""
    return F.nanvl(column, F.lit(None))


@dataclass(frozen=True)
class ConditionThresholds:
    """Thresholds for categorizing sales. Missing values fall into each column's `otherwise` category."""

    holiday_from: float = 0.9
    rain_above: float = 5
    cold_below: float = 15
    hot_above: float = 30
    high_discount_from: float = 0.5

    def is_holiday(self) -> Column:
        return nan_to_null("holiday_flag") >= self.holiday_from

    def is_rainy(self) -> Column:
        return nan_to_null("precpt") > self.rain_above

    def is_high_discount(self) -> Column:
        return nan_to_null("discount") >= self.high_discount_from

    def day_type(self) -> Column:
        return F.when(self.is_holiday(), "Holiday").otherwise("Non-Holiday")

    def weather(self) -> Column:
        return F.when(self.is_rainy(), "Rainy").otherwise("Dry")

    def temp_range(self) -> Column:
        temperature = nan_to_null("avg_temperature")
        return (
            F.when(temperature < self.cold_below, "Cold")
            .when(temperature <= self.hot_above, "Moderate")
            .otherwise("Hot")
        )

    def discount_level(self) -> Column:
        discount = nan_to_null("discount")
        return (
            F.when(discount == 0, "No Discount")
            .when(discount < self.high_discount_from, "Low Discount")
            .otherwise("High Discount")
        )

    def classes(self) -> dict[str, Column]:
        """Return all four category expressions, keyed by column name."""
        return dict(
            zip(
                CATEGORY_COLUMNS,
                (
                    self.day_type(),
                    self.weather(),
                    self.temp_range(),
                    self.discount_level(),
                ),
            )
        )


DEFAULT_THRESHOLDS = ConditionThresholds()

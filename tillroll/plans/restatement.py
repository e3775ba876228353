"""Stored top-seller reports, restated incrementally by period for late-arriving sales."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import join_null_safe
from tillroll.operators.metrics import top_sellers
from tillroll.operators.periods import (
    PERIOD_KEYS,
    Calendar,
    AffectedPeriods,
    filter_valid_dates,
)
from tillroll.runtime import materialize
from tillroll.sources.tables import read_partitioned, write_partitioned

SCHEMA = "report_type string, period_start date, rank int, product_id bigint, total_sales decimal(38,2)"


@dataclass(frozen=True)
class TopSellerReports:
    """A table of top sellers, partitioned by reporting period.

    Attributes:
        anchor: a week start date. It is fixed so that backfilling earlier sales doesn't shift the week boundaries.
    """

    spark: SparkSession
    path: str
    anchor: date

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, SCHEMA).select(
            *PERIOD_KEYS, "rank", "product_id", "total_sales"
        )

    def refresh(self, sales: DataFrame, new_sales: DataFrame) -> AffectedPeriods:
        """Recompute only the periods affected by ``new_sales``. ``sales`` must already include the new rows."""
        calendar = Calendar(self.anchor, last_day=None)
        affected_periods = AffectedPeriods.by(new_sales, calendar)
        if affected_periods:
            ranked = top_sellers(
                filter_valid_dates(sales).filter(affected_periods.hold_day()), calendar
            ).filter(affected_periods.hold_period())
            conformed = ranked.selectExpr(
                *PERIOD_KEYS,
                "rank",
                "bigint(product_id) AS product_id",
                "cast(total_sales AS decimal(38,2)) AS total_sales",
            )
            write_partitioned(conformed, self.path, PERIOD_KEYS, replace=True)
        return affected_periods

    def restate(self, sales: DataFrame, new_sales: DataFrame) -> DataFrame:
        """Refresh, then return all reports with ``is_refreshed`` and each product's previous rank and total."""
        previous_reports = materialize(
            self.read().withColumnsRenamed(
                {"rank": "previous_rank", "total_sales": "previous_total"}
            )
        )
        affected_periods = self.refresh(sales, new_sales)
        current_reports = self.read().withColumn(
            "is_refreshed", affected_periods.hold_period()
        )
        return join_null_safe(
            current_reports, previous_reports, [*PERIOD_KEYS, "product_id"], "left"
        )

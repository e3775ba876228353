"""Streaming updates of period reports and running sales totals, including late-arriving data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import day_literal, format_month
from tillroll.operators.metrics import (
    merge_store_days,
    aggregate_product_store_days,
    prepare_reportable_sales,
)
from tillroll.operators.periods import PERIOD_KEYS, Calendar, AffectedPeriods
from tillroll.operators.report import (
    aggregate_city_condition_days,
    build_sections_from_rollups,
)
from tillroll.plans.reports import Publisher, quarantine_oversized_amounts
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import read_partitioned, write_partitioned
from tillroll.streaming.common import (
    write_ledger_batch,
    start_foreach_batch,
    add_first_occurrence_rows,
)

RESULTS_SCHEMA = """report_type string, period_start date, report_date string, section string, label string,
                    rank int, value decimal(38,2)"""
CITY_DAYS_SCHEMA = """dt date, city_id bigint, row_count bigint, total_sales decimal(38,2), store_count bigint,
                      late_rows bigint, last_loaded_at timestamp_ntz"""
LATE_AFTER_DAYS = 7


@dataclass(frozen=True)
class LiveReports:
    """Maintains the seven report sections for each period and the daily rollups used to rebuild them.

    A top-ten ranking can't be updated from its stored rows alone, since a late sale may move any product into it.
    Each micro-batch therefore writes its rollups to a ledger, from which the affected periods are recomputed.

    Attributes:
        anchor: Any date on which a reporting week starts.
        publisher: Writes the export and insight for each period affected by a micro-batch.
    """

    spark: SparkSession
    path: str
    anchor: date
    publisher: Publisher | None = None

    def read(self) -> DataFrame:
        results = read_partitioned(self.spark, f"{self.path}/results", RESULTS_SCHEMA)
        return results.select(
            *PERIOD_KEYS, "report_date", "section", "label", "rank", "value"
        )

    def row_counts(self) -> DataFrame:
        """Return the ``report_date`` and sales ``row_count`` for each stored period."""
        daily_counts = read_partitioned(
            self.spark, f"{self.path}/product-days", "dt date, row_count bigint"
        )
        period_counts = (
            Calendar(self.anchor, None)
            .assign(daily_counts)
            .groupBy(*PERIOD_KEYS)
            .agg(F.sum("row_count").alias("row_count"))
        )
        return (
            self.read()
            .select(*PERIOD_KEYS, "report_date")
            .distinct()
            .join(period_counts, list(PERIOD_KEYS))
        )

    def add_batch(self, sales: DataFrame, batch_id: int) -> None:
        sales = quarantine_oversized_amounts(sales, self.path)
        product_ledger = write_ledger_batch(
            aggregate_product_store_days(sales),
            f"{self.path}/product-days",
            "dt",
            batch_id,
        )
        city_ledger = write_ledger_batch(
            aggregate_city_condition_days(sales),
            f"{self.path}/city-days",
            "dt",
            batch_id,
        )

        last_day, previous_last_day = city_ledger.selectExpr(
            "max(dt)", f"max(if(batch < {batch_id:d}, dt, NULL))"
        ).first()
        calendar = Calendar(self.anchor, last_day)
        is_changed = F.col("batch") == batch_id
        if last_day != previous_last_day:
            # The previously open week is labelled with the previous last day, so refresh it even without new sales.
            is_changed |= F.col("dt") == day_literal(previous_last_day)
        affected_periods = AffectedPeriods.by(city_ledger.filter(is_changed), calendar)
        if not affected_periods:
            return

        in_affected_period = (
            affected_periods.overlap_month() & affected_periods.hold_day()
        )
        rollups = merge_store_days(
            product_ledger.filter(in_affected_period)
        ), city_ledger.filter(in_affected_period)
        period_rollups = [
            calendar.assign(rollup).filter(affected_periods.hold_period())
            for rollup in rollups
        ]
        results = build_sections_from_rollups(*period_rollups).withColumns(
            {
                "report_date": calendar.report_date(),
                "value": F.col("value").cast("decimal(38,2)"),
            }
        )
        write_partitioned(results, f"{self.path}/results", PERIOD_KEYS, replace=True)
        if self.publisher:
            self.publisher.publish(
                self.read().filter(affected_periods.hold_period()), calendar
            )


def start_period_reports(
    sales: DataFrame, reports: LiveReports, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that overwrites the results of the periods affected by each micro-batch."""
    return start_foreach_batch(sales, reports.add_batch, checkpoint, interval)


def get_city_daily_totals_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of running totals per day and city, partitioned by month."""
    return PartitionedTable(
        spark, path, CITY_DAYS_SCHEMA, {"month": format_month("dt")}
    )


def start_city_days(
    sales: DataFrame,
    store: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that tracks total sales and row, store and late-row counts per day and city.

    Each micro-batch upserts the aggregates that changed.
    """
    reportable_sales = prepare_reportable_sales(sales).selectExpr(
        "dt", "bigint(city_id) AS city_id", "store_id", "sale_amount", "loaded_at"
    )
    totals = (
        add_first_occurrence_rows(reportable_sales, ["dt", "city_id", "store_id"])
        .groupBy("dt", "city_id")
        .agg(
            F.expr("count_if(NOT is_first) AS row_count"),
            F.expr("cast(sum(sale_amount) AS decimal(38,2)) AS total_sales"),
            F.expr("count_if(is_first AND store_id IS NOT NULL) AS store_count"),
            F.expr(
                f"count_if(datediff(date(loaded_at), dt) > {LATE_AFTER_DAYS}) AS late_rows"
            ),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
    )
    return start_foreach_batch(
        totals,
        lambda batch_df, _: store.upsert(batch_df, ["dt", "city_id"]),
        checkpoint,
        interval,
    )

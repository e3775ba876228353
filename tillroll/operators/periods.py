"""Weekly and monthly reporting periods.

Rows are assigned to periods by date arithmetic rather than a join, so one pass handles any number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillroll.functions.dates import (
    day_literal,
    is_valid_partition_date,
    is_in_dates,
    format_month,
)
from tillroll.operators.frames import with_computed

WEEKLY, MONTHLY = REPORT_TYPES = ("weekly", "monthly")
# A period is keyed by its start date, which is stable. Its label tracks the latest date while the period is open.
PERIOD_KEYS = ("report_type", "period_start")
REPORT_KEYS = ("report_type", "report_date")


class NoSalesError(ValueError):
    """Raised when the sales table has no rows with a valid date."""

    def __init__(self) -> None:
        super().__init__(
            "The sales table has no valid date in dt, so no report period can be set."
        )


def check_report_types(report_types: Sequence[str]) -> None:
    if not report_types or not set(report_types) <= set(REPORT_TYPES):
        raise ValueError(
            f"Unknown report mode in {list(report_types)}; use {' or '.join(REPORT_TYPES)}."
        )


def has_valid_date(sales: DataFrame) -> Column:
    """Return whether ``dt``, either a date or a partition value string, is a valid date. Never null."""
    return (
        F.isnotnull("dt")
        if isinstance(sales.schema["dt"].dataType, DateType)
        else is_valid_partition_date("dt")
    )


def filter_valid_dates(sales: DataFrame) -> DataFrame:
    """Keep rows with a valid ``dt`` and cast it to a date."""
    return sales.filter(has_valid_date(sales)).withColumn(
        "dt", F.col("dt").try_cast("date")
    )


def filter_date_range(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter to an inclusive date range. On a table partitioned by day, all other partitions are pruned."""
    if not isinstance(sales.schema["dt"].dataType, DateType):
        # Unlike a filter on the parsed date, a filter on the year prefix can be pushed down to file statistics.
        sales = sales.filter(
            F.col("dt").between(f"{first_day.year:04d}-", f"{last_day.year:04d}.")
        )
    return filter_valid_dates(sales).filter(
        F.col("dt").between(day_literal(first_day), day_literal(last_day))
    )


def _count_by_partition_date(sales: DataFrame) -> DataFrame:
    """Count rows per distinct ``dt``, then parse it (null if invalid). Aggregating first parses each value once."""
    counts = sales.groupBy("dt").count()
    return with_computed(
        counts, "dt", F.when(has_valid_date(counts), F.col("dt").try_cast("date"))
    )


def count_rows_per_day(sales: DataFrame) -> DataFrame:
    """Return ``row_count`` per date, grouping all invalid dates under null."""
    return (
        _count_by_partition_date(sales)
        .groupBy("dt")
        .agg(F.sum("count").alias("row_count"))
    )


def compute_date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the first and last valid date, the distinct date count, and valid and invalid row counts."""
    return count_rows_per_day(sales).selectExpr(
        "min(dt) AS first_day",
        "max(dt) AS last_day",
        "count(dt) AS day_count",
        "coalesce(sum(row_count) FILTER (WHERE dt IS NOT NULL), 0) AS valid_rows",
        "coalesce(sum(row_count) FILTER (WHERE dt IS NULL), 0) AS invalid_rows",
    )


@dataclass(frozen=True)
class Calendar:
    """Seven-day periods aligned to ``anchor``, and calendar months, both truncated at ``last_day``.

    Both dates are None for a table without a valid date.
    """

    anchor: date | None
    last_day: date | None
    report_types: tuple[str, ...] = REPORT_TYPES

    def __post_init__(self) -> None:
        check_report_types(self.report_types)

    @classmethod
    def spanning(
        cls,
        sales: DataFrame,
        report_types: Sequence[str] = REPORT_TYPES,
        anchor: date | None = None,
    ) -> Calendar:
        """Build the calendar for a sales table. Weeks align to ``anchor``, which defaults to the earliest date."""
        check_report_types(report_types)
        first_day, last_day = (
            _count_by_partition_date(sales).agg(F.min("dt"), F.max("dt")).first()
        )
        return cls(anchor or first_day, last_day, tuple(dict.fromkeys(report_types)))

    def require_sales(self) -> Calendar:
        if self.last_day is None:
            raise NoSalesError
        return self

    def period_start(self, report_type: str, day: Column) -> Column:
        if report_type == MONTHLY:
            return F.trunc(day, "month")
        return F.date_sub(day, F.pmod(F.datediff(day, day_literal(self.anchor)), 7))

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row by report type, adding ``report_type`` and the ``period_start`` for its ``dt``."""
        periods = [
            F.struct(
                F.lit(report_type).alias("report_type"),
                self.period_start(report_type, F.col("dt")).alias("period_start"),
            )
            for report_type in self.report_types
        ]
        return df.select("*", F.inline(F.array(*periods)))

    def period_end(self) -> Column:
        return F.least(full_period_end(), day_literal(self.last_day))

    def report_date(self) -> Column:
        """Return the period label: the end date for a week, ``yyyy-MM`` for a month."""
        is_weekly = F.col("report_type") == WEEKLY
        return F.when(is_weekly, self.period_end().cast("string")).otherwise(
            format_month("period_start")
        )

    def labelled(self, results: DataFrame) -> DataFrame:
        """Replace ``period_start`` with ``report_date``."""
        other_columns = [name for name in results.columns if name not in PERIOD_KEYS]
        return results.select(
            "report_type", self.report_date().alias("report_date"), *other_columns
        )


def full_period_end() -> Column:
    """Return the last day of a row's period, regardless of where the data ends."""
    return F.when(
        F.col("report_type") == WEEKLY, F.date_add("period_start", 6)
    ).otherwise(F.last_day("period_start"))


def compute_period_coverage(
    sales: DataFrame, report_types: Sequence[str] = REPORT_TYPES
) -> DataFrame:
    """Return row and day counts for every period in the sales date range. Empty periods get no report."""
    calendar = Calendar.spanning(sales, report_types)
    num_days = (
        (calendar.last_day - calendar.anchor).days + 1 if calendar.last_day else 0
    )
    date_spine = sales.sparkSession.range(num_days).select(
        F.date_add(day_literal(calendar.anchor), F.col("id").cast("int")).alias("dt")
    )
    daily_counts = date_spine.unionByName(
        count_rows_per_day(sales).filter("dt IS NOT NULL"), allowMissingColumns=True
    )
    periods = (
        calendar.assign(daily_counts)
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("int(count(row_count)) AS day_count"),
        )
    )
    return periods.select(
        "report_type",
        calendar.report_date().alias("report_date"),
        "period_start",
        calendar.period_end().alias("period_end"),
        "row_count",
        "day_count",
        (F.col("row_count") > 0).alias("has_report"),
    )


@dataclass(frozen=True)
class AffectedPeriods:
    """The periods affected by new sales, as ``(report_type, first day, last day)``.

    Collecting them to the driver is safe because their number is bounded by the calendar, not by the sales volume.
    """

    periods: tuple[tuple[str, date, date], ...]

    @classmethod
    def by(cls, sales: DataFrame, calendar: Calendar) -> AffectedPeriods:
        days = _count_by_partition_date(sales).filter("dt IS NOT NULL")
        periods = (
            calendar.assign(days)
            .select(*PERIOD_KEYS)
            .distinct()
            .select("*", full_period_end())
        )
        return cls(tuple(sorted(map(tuple, periods.collect()))))

    def __bool__(self) -> bool:
        return bool(self.periods)

    def hold_day(self) -> Column:
        """Return whether a row's ``dt`` falls in an affected period."""
        ordinals = {
            day
            for _, start, end in self.periods
            for day in range(start.toordinal(), end.toordinal() + 1)
        }
        return is_in_dates(
            "dt", [date.fromordinal(ordinal) for ordinal in sorted(ordinals)]
        )

    def hold_period(self) -> Column:
        """Return whether a row's ``report_type`` and ``period_start`` match an affected period."""
        week_starts, month_starts = (
            [
                start
                for period_type, start, _ in self.periods
                if period_type == report_type
            ]
            for report_type in REPORT_TYPES
        )
        is_weekly = F.col("report_type") == WEEKLY
        return F.when(is_weekly, is_in_dates("period_start", week_starts)).otherwise(
            is_in_dates("period_start", month_starts)
        )

    def overlap_month(self) -> Column:
        """Return whether the month starting on a row's ``month`` overlaps an affected period."""
        return is_in_dates(
            "month",
            sorted(
                {day.replace(day=1) for _, *bounds in self.periods for day in bounds}
            ),
        )

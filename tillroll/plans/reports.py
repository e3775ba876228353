"""Report job that builds results, exports and narratives for every period in the sales history."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import day_literal, timestamp_ntz_literal
from tillroll.functions.keys import export_key, insight_key
from tillroll.functions.money import MONEY_LIMIT
from tillroll.operators.insights import serialize_insight
from tillroll.operators.narration import build_prompts, narrate
from tillroll.operators.periods import REPORT_KEYS, WEEKLY, Calendar
from tillroll.operators.report import (
    build_period_report,
    extract_top_sellers,
    build_top_seller_files,
)
from tillroll.runtime import materialize, utc_now
from tillroll.sources.files import archive_files, write_files
from tillroll.sources.folders import Folder
from tillroll.sources.narrators import OFFLINE_TEXT_GENERATORS, Narrator
from tillroll.sources.sales_table import SalesTable
from tillroll.sources.store import PartitionedTable
from tillroll.sources.tables import read_partitioned, write_partitioned

LOG_FOLDER = "narration-log"
SUPERSEDED_FOLDER = "superseded"
QUARANTINE_FOLDER = "set-aside"
_LOG_SCHEMA = "report_type string, report_date string, generated_at timestamp_ntz, model string, error string"


class ReportRun(NamedTuple):
    calendar: Calendar
    results: DataFrame
    narratives: DataFrame


def export_top_sellers(top_sellers: DataFrame, bucket: str) -> DataFrame:
    """Write each period's ranking to ``actual-sales/<type>/actual_<date>.csv``, and return the files."""
    files = materialize(build_top_seller_files(top_sellers))
    write_files(files.withColumnRenamed("content", "body"), bucket)
    return files


def write_insights(narratives: DataFrame, bucket: str, generated_at: datetime) -> None:
    """Write ``llm-insights/<type>/report_<date>.json`` for each narrated period. Others keep the insight they had."""
    files = narratives.filter(F.col("llm_summary").isNotNull()).select(
        insight_key(*map(F.col, REPORT_KEYS)).alias("object_key"),
        serialize_insight(timestamp_ntz_literal(generated_at)).alias("body"),
    )
    write_files(files, bucket)


@dataclass(frozen=True)
class Publisher:
    """Writes the exports, insights and narration log for report results to the ``bucket`` directory.

    Attributes:
        parallel_calls: maximum number of concurrent model requests.
    """

    bucket: str
    narrators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS
    parallel_calls: int = 4

    def publish(
        self,
        results: DataFrame,
        calendar: Calendar,
        generated_at: datetime | None = None,
    ) -> DataFrame:
        """Overwrite the files for the periods in ``results`` and return their narratives.

        A week's report date changes as days are added or week boundaries shift, so files dated on any other day of
        that week are stale. They are archived to ``superseded/`` because they may already have been sent to someone.
        """
        generated_at = generated_at or utc_now()
        is_rerun = bool(Folder(results.sparkSession, self.bucket).names())
        export_top_sellers(extract_top_sellers(results), self.bucket)
        narratives = narrate(
            build_prompts(results), self.narrators, self.parallel_calls
        )
        write_insights(narratives, self.bucket, generated_at)

        stale_reports = _get_alternate_report_dates(narratives, calendar)
        if is_rerun:
            object_keys = F.explode(
                F.array(
                    *(
                        key_fn(*map(F.col, REPORT_KEYS))
                        for key_fn in (export_key, insight_key)
                    )
                )
            )
            archive_dir = f"{SUPERSEDED_FOLDER}/{generated_at:%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:8]}"
            archive_files(
                stale_reports.select(object_keys.alias("object_key")),
                self.bucket,
                archive_dir,
            )

        def merge_log_entries(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(
                stale_reports.union(updates.select(*REPORT_KEYS)),
                list(REPORT_KEYS),
                "left_anti",
            ).unionByName(updates)

        log_table = PartitionedTable(
            results.sparkSession,
            f"{self.bucket}/{LOG_FOLDER}",
            _LOG_SCHEMA,
            {"reports": F.col("report_type")},
        )
        generated_at_col = timestamp_ntz_literal(generated_at).alias("generated_at")
        log_table.merge(
            narratives.select(*REPORT_KEYS, generated_at_col, "model", "error"),
            merge_log_entries,
        )
        return narratives


def _get_alternate_report_dates(reports: DataFrame, calendar: Calendar) -> DataFrame:
    week_start = calendar.period_start(WEEKLY, F.col("report_date").try_cast("date"))
    weekly_reports = reports.filter(F.col("report_type") == WEEKLY)
    week_dates = weekly_reports.withColumn(
        "day",
        F.explode(
            F.array(
                *(F.date_add(week_start, offset).cast("string") for offset in range(7))
            )
        ),
    )
    return week_dates.filter("day <> report_date").selectExpr(
        "report_type", "day AS report_date"
    )


def quarantine_oversized_amounts(sales: DataFrame, folder: str) -> DataFrame:
    """Return the sales that are safe to sum. Quarantine each oversized row once, with a ``reason``, in ``folder/set-aside``."""
    if isinstance(sales.schema["sale_amount"].dataType, DecimalType):
        return sales
    is_oversized = (
        F.abs(F.nanvl("sale_amount", F.lit(0.0))) >= MONEY_LIMIT
    ).eqNullSafe(True)
    row_hash = F.xxhash64(F.to_json(F.struct(*sales.drop("loaded_at").columns)))
    oversized = sales.filter(is_oversized).withColumns(
        {"row_hash": row_hash, "reason": F.lit("amount_too_large")}
    )
    if not oversized.isEmpty():
        quarantined = read_partitioned(
            sales.sparkSession, f"{folder}/{QUARANTINE_FOLDER}", oversized.schema
        )
        write_partitioned(
            oversized.join(quarantined, "row_hash", "left_anti"),
            f"{folder}/{QUARANTINE_FOLDER}",
            by=[],
        )
    return sales.filter(~is_oversized)


def build_calendar_from_table(
    table: SalesTable, sales: DataFrame, report_types: Sequence[str]
) -> Calendar:
    """Like ``Calendar.spanning``, but scan only the table's first and last daily partitions if both have rows."""
    partition_dates = table.day_names()
    try:
        date_bounds = (
            date.fromisoformat(min(partition_dates)),
            date.fromisoformat(max(partition_dates)),
        )
    except ValueError:
        return Calendar.spanning(sales, report_types)
    first_day, last_day = map(day_literal, date_bounds)
    calendar = Calendar.spanning(
        sales.filter((F.col("dt") <= first_day) | (F.col("dt") >= last_day)),
        report_types,
    )
    return (
        calendar
        if (calendar.anchor, calendar.last_day) == date_bounds
        else Calendar.spanning(sales, report_types)
    )


def run_reports(
    sales: DataFrame | SalesTable,
    bucket: str,
    report_types: Sequence[str],
    text_generators: Sequence[Narrator] = OFFLINE_TEXT_GENERATORS,
    generated_at: datetime | None = None,
    parallel_calls: int = Publisher.parallel_calls,
) -> ReportRun:
    """Compute ``weekly`` or ``monthly`` reports, or both, and write their exports and narratives under ``bucket``.

    The number of Spark jobs doesn't depend on the number of periods. A rerun overwrites each period's files.

    Raises:
        ValueError: if a report type is unknown.
        NoSalesError: if no row has a valid date.
    """
    is_table = isinstance(sales, SalesTable)
    valid_sales = quarantine_oversized_amounts(
        sales.read() if is_table else sales, bucket
    )
    calendar = (
        build_calendar_from_table(sales, valid_sales, report_types)
        if is_table
        else Calendar.spanning(valid_sales, report_types)
    ).require_sales()
    results = materialize(build_period_report(valid_sales, calendar))
    narratives = Publisher(bucket, text_generators, parallel_calls).publish(
        results, calendar, generated_at
    )
    return ReportRun(calendar, results, narratives)

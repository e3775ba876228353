"""Clean uploads that share a schema.

The input has ``source_file``, a ``row_no`` that is unique within its upload, and the raw values as strings. Statistics
are computed per upload, so results don't depend on how uploads are batched. Step order matters: duplicate and undated
rows contribute to the statistics before they are dropped, and deduplication compares cleaned values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_time
from tillroll.functions.exact import parse_exact_numbers
from tillroll.functions.numbers import to_number, to_whole_number
from tillroll.functions.text import clean_city, clean_text
from tillroll.operators.groups import (
    GroupPartitioning,
    forward_fill,
    deduplicate_keep_first,
    apply_per_group,
)
from tillroll.operators.outliers import (
    IQR_MULTIPLIER,
    classify_repair_actions,
    build_repair_rules,
    apply_repair_rules,
)

UPLOAD_COLUMN = "source_file"
ROW_KEY_COLUMNS = (UPLOAD_COLUMN, "row_no")

ID_COLUMNS = ("product_id", "store_id", "city_id")
NUMERIC_COLUMNS = (
    *ID_COLUMNS,
    "quantity",
    "sale_amount",
    "discount",
    "holiday_flag",
    "precpt",
    "avg_temperature",
)
# Amounts and quantities stay numeric despite invalid values. Hourly lists are used for deduplication but not stored.
ALWAYS_NUMERIC_COLUMNS = ("sale_amount", "quantity")
TEXT_COLUMNS = ("city", "channel")
HOURLY_COLUMNS = ("hours_sale", "hours_stock_status")
# Outlier repair would move IDs towards the median ID, and erase a holiday flag set on under a quarter of the rows.
ID_AND_FLAG_COLUMNS = (*ID_COLUMNS, "holiday_flag")


@dataclass(frozen=True)
class Layout:
    """Column roles and numeric repair settings.

    Attributes:
        shielded: protected numeric columns that are only parsed, never repaired, imputed or rounded. IDs become bigints.
        date_patterns: additional date formats such as ``M/d/yy H:mm``, tried in order after the defaults.
    """

    date: str = "dt"
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    text: tuple[str, ...] = TEXT_COLUMNS
    hourly: tuple[str, ...] = HOURLY_COLUMNS
    shielded: tuple[str, ...] = ()
    fence_distance: float = IQR_MULTIPLIER
    date_patterns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if non_numeric := [name for name in self.shielded if name not in self.numeric]:
            raise ValueError(
                f"Only numeric columns can be shielded, not {', '.join(non_numeric)}."
            )

    def shielding(self, columns: Sequence[str]) -> Layout:
        return replace(self, shielded=tuple(columns))

    @property
    def repaired(self) -> tuple[str, ...]:
        """The columns in the ``numbers`` array, in order."""
        return tuple(name for name in self.numeric if name not in self.shielded)


STANDARD_LAYOUT = Layout()
REPORTING_LAYOUT = STANDARD_LAYOUT.shielding(ID_AND_FLAG_COLUMNS)


def build_numbers_array(columns: Sequence[str]) -> Column:
    """Build the ``numbers`` array used by the outlier operators."""
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    return F.expr(
        parse_exact_numbers(f"cast(array({columns_sql}) AS array<string>)")
    ).alias("numbers")


def get_column_name_at(columns: Sequence[str]) -> Column:
    """Return the ``column_name`` for a ``position`` in ``build_numbers_array(columns)``."""
    return F.get(F.lit(list(columns)), F.col("position")).alias("column_name")


def parse_protected_value(name: str, cell: Column) -> Column:
    return to_whole_number(cell) if name in ID_COLUMNS else to_number(cell)


def normalize_text_columns(columns: Sequence[str]) -> list[Column]:
    """Trim and lowercase text columns, using title case for ``city``."""
    return [
        (clean_city if name == "city" else clean_text)(name).alias(name)
        for name in columns
    ]


def build_conversion_columns(config: Layout) -> list[Column]:
    """Build the row-level cleaning expressions, which don't depend on other rows."""
    return [
        parse_time(config.date, config.date_patterns).alias("sold_at"),
        build_numbers_array(config.repaired),
        *(
            parse_protected_value(name, F.col(name)).alias(name)
            for name in config.shielded
        ),
        *normalize_text_columns(config.text + config.hourly),
    ]


def repair_rows(
    df: DataFrame,
    partitioning: GroupPartitioning,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Forward-fill ``sold_at`` and repair ``numbers``, converting them to doubles. No rows are dropped."""
    with_rules_df = partitioning.attach(
        forward_fill(df, partitioning, "sold_at"),
        build_repair_rules(df, partitioning, iqr_multiplier),
    )
    numbers = F.when(F.size("numbers") > 0, apply_repair_rules()).otherwise(F.array())
    return with_rules_df.withColumn("numbers", numbers).drop("rules")


def repair_and_deduplicate(
    df: DataFrame,
    partitioning: GroupPartitioning,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Repair converted rows, drop undated and duplicate rows, and add the date column ``dt``."""
    dated_df = repair_rows(df, partitioning, iqr_multiplier).filter(
        F.col("sold_at").isNotNull()
    )
    return deduplicate_keep_first(dated_df).withColumn("dt", F.to_date("sold_at"))


def clean_sales(uploads_df: DataFrame, config: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return the cleaned rows with timestamp ``sold_at`` and date ``dt``, excluding the hourly columns."""

    def clean_groups(df: DataFrame, partitioning: GroupPartitioning) -> DataFrame:
        return repair_and_deduplicate(df, partitioning, config.fence_distance)

    numbers = {
        name: F.get("numbers", position)
        for position, name in enumerate(config.repaired)
    }
    id_columns = [name for name in config.numeric if name in ID_COLUMNS]
    measure_columns = [name for name in config.numeric if name not in ID_COLUMNS]
    cleaned_df = apply_per_group(
        uploads_df,
        UPLOAD_COLUMN,
        clean_groups,
        [*ROW_KEY_COLUMNS, *build_conversion_columns(config)],
    ).withColumns(numbers)
    return cleaned_df.select(
        *ROW_KEY_COLUMNS, "sold_at", "dt", *id_columns, *config.text, *measure_columns
    )


def fill_dates(uploads_df: DataFrame, config: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return each row's forward-filled timestamp, its source row (``from_row_no``) and a ``was_filled`` flag."""

    def fill_groups(df: DataFrame, partitioning: GroupPartitioning) -> DataFrame:
        source = F.when(
            F.col("sold_at").isNotNull(),
            F.struct("sold_at", F.col("row_no").alias("from_row_no")),
        )
        return forward_fill(
            df.select(*ROW_KEY_COLUMNS, source.alias("source")), partitioning, "source"
        )

    sold_at = parse_time(config.date, config.date_patterns).alias("sold_at")
    filled_df = apply_per_group(
        uploads_df, UPLOAD_COLUMN, fill_groups, [*ROW_KEY_COLUMNS, sold_at]
    ).select(*ROW_KEY_COLUMNS, "source.*")
    return filled_df.withColumn(
        "was_filled", F.coalesce(F.col("from_row_no") != F.col("row_no"), F.lit(False))
    )


def repair_columns(
    uploads_df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Repair ``columns`` in every row and record the action taken for each in ``<column>_action``."""

    def attach_rules(df: DataFrame, partitioning: GroupPartitioning) -> DataFrame:
        return partitioning.attach(
            df, build_repair_rules(df, partitioning, iqr_multiplier)
        )

    repaired_df = apply_per_group(
        uploads_df,
        UPLOAD_COLUMN,
        attach_rules,
        [*ROW_KEY_COLUMNS, build_numbers_array(columns)],
    ).select(
        *ROW_KEY_COLUMNS,
        apply_repair_rules().alias("values"),
        classify_repair_actions().alias("actions"),
    )
    return repaired_df.selectExpr(
        *ROW_KEY_COLUMNS,
        *(f"values[{position}] AS {name}" for position, name in enumerate(columns)),
        *(
            f"actions[{position}] AS {name}_action"
            for position, name in enumerate(columns)
        ),
    )

"""Read, profile and clean uploads of any schema from the chunks (``pieces``) returned by ``parse_files``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import parse_time
from tillroll.functions.exact import parse_exact_numbers
from tillroll.functions.keys import cleaned_key
from tillroll.functions.numbers import is_number, to_number
from tillroll.functions.text import clean_city, clean_text
from tillroll.operators.cleaning import (
    ALWAYS_NUMERIC_COLUMNS,
    ID_COLUMNS,
    STANDARD_LAYOUT,
    Layout,
    parse_protected_value,
    repair_and_deduplicate,
)
from tillroll.operators.csv_parsing import FILE_COLUMNS, get_non_missing_cells
from tillroll.operators.groups import split_by_size
from tillroll.runtime import materialize


def _find_column_positions(names: Column | str) -> Column:
    """Return the zero-based index of each name in the file's columns, or -1 if it is missing."""
    return F.transform(
        names, lambda name: (F.array_position("columns", name) - 1).cast("int")
    )


def _records(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with a one-based ``row_no`` and its ``cells``."""
    records_df = chunks_df.selectExpr("*", "posexplode(records) AS (_index, cells)")
    return records_df.selectExpr("*", "rows_before + _index + 1 AS row_no").drop(
        "records", "rows_before", "_index"
    )


def select_records_by_name(chunks_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the records of all files as one DataFrame, resolving ``names`` against each file's header."""
    resolved_df = chunks_df.select(
        "file_id",
        "rows_before",
        "records",
        _find_column_positions(F.lit(list(names))).alias("_at"),
    )
    cells = [
        F.expr(f"get(cells, _at[{index}])").alias(name)
        for index, name in enumerate(names)
    ]
    return _records(resolved_df).select("file_id", "row_no", *cells)


def _infer_role(name: Column, position: Column) -> Column:
    return (
        F.when(name == "date", "date")
        .when(name.isin(*ALWAYS_NUMERIC_COLUMNS), "numeric")
        .when(F.array_contains("word_positions", position), "text")
        .otherwise("numeric")
    )


def infer_column_roles(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file and column, with its raw and normalized names, value counts and inferred ``role``.

    The role is ``date``, ``numeric`` or ``text``. A single non-numeric value makes a column text, in that file only.
    """

    def profile_column(name: Column, position: Column) -> Column:
        cells = get_non_missing_cells(position)
        return F.struct(
            (position + 1).alias("position"),
            F.get("header", position).alias("raw_name"),
            name.alias("column_name"),
            _infer_role(name, position).alias("role"),
            (F.size("records") - F.size(cells)).alias("missing"),
            F.size(F.filter(cells, is_number)).alias("numbers"),
        )

    return (
        chunks_df.select(
            "file_id", "uploaded_at", F.inline(F.transform("columns", profile_column))
        )
        .groupBy(
            "file_id", "uploaded_at", "position", "raw_name", "column_name", "role"
        )
        .agg(
            F.sum("missing").alias("missing_count"),
            F.sum("numbers").alias("number_count"),
        )
    )


def merge_schemas(roles_df: DataFrame) -> DataFrame:
    """Merge ``infer_column_roles`` output into one type per column name, with schema drift statistics."""
    stats_df = roles_df.groupBy("column_name").agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("role") == "text").alias("text_files"),
        F.count_distinct("raw_name").alias("spelling_count"),
        F.min("uploaded_at").alias("first_seen_at"),
        F.max("uploaded_at").alias("last_seen_at"),
    )
    column_type = F.when(F.col("column_name") == "date", "timestamp").when(
        F.col("text_files") > 0, "string"
    )
    return stats_df.select(
        "column_name",
        column_type.otherwise("double").alias("column_type"),
        *stats_df.columns[1:],
    )


def build_cleaned_schema(config: Layout = STANDARD_LAYOUT) -> StructType:
    """Build the output schema of ``clean_files``."""
    integer_columns = set(ID_COLUMNS) & set(config.shielded)
    column_definitions = [
        "file_id bigint, row_no bigint, source_file string, loaded_at timestamp_ntz, cleaned_key string",
        "sold_at timestamp_ntz",
        *(
            f"{name} {'bigint' if name in integer_columns else 'double'}"
            for name in config.numeric
        ),
        *(f"{name} string" for name in config.text),
        "other_numbers map<string, double>, other_texts map<string, string>, dt date",
    ]
    return StructType.fromDDL(", ".join(column_definitions))


def clean_files(chunks_df: DataFrame, config: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Clean each file using its own columns and statistics, and return all rows in a common schema.

    Configured columns keep their names and are null where a file lacks them. All others are stored in the maps
    ``other_numbers`` and ``other_texts``, so the schema doesn't depend on what stores send. A configured numeric column
    with non-numeric values is cleaned as text; its numbers are left unrepaired and its text goes to ``other_texts``.
    """
    return _project_to_layout(clean_records(chunks_df, config), config)


def clean_records(
    chunks_df: DataFrame, config: Layout, also: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned rows with each file's ``numbers`` and ``texts`` arrays and their column names.

    ``also`` lists additional chunk columns to pass through.
    """
    cleaned_dfs = []
    for subset_df, partitioning in split_by_size(
        chunks_df, "file_id", F.sum(F.size("records"))
    ):
        rows_df = _convert_records(
            _records(_with_column_positions(subset_df, config)), config, also
        )
        rows_df = (
            materialize(rows_df)
            if partitioning.split
            else partitioning.arrange(rows_df)
        )
        cleaned_dfs.append(
            repair_and_deduplicate(rows_df, partitioning, config.fence_distance)
        )
    return reduce(DataFrame.unionByName, cleaned_dfs)


def _with_column_positions(chunks_df: DataFrame, config: Layout) -> DataFrame:
    """Resolve the names and positions of the numeric and text columns once per chunk."""

    def resolve_role(name: Column, position: Column) -> Column:
        return F.when(name.isin(*config.shielded), "shielded").otherwise(
            _infer_role(name, position)
        )

    def get_names_by_role(role: str) -> Column:
        return F.expr(
            f"filter(columns, (name, position) -> _roles[position] = '{role}')"
        )

    return (
        chunks_df.withColumn("_roles", F.transform("columns", resolve_role))
        .withColumns(
            {
                "number_names": get_names_by_role("numeric"),
                "text_names": get_names_by_role("text"),
            }
        )
        .select(
            *FILE_COLUMNS,
            "columns",
            "rows_before",
            "records",
            "number_names",
            "text_names",
            _find_column_positions("number_names").alias("_numbers_at"),
            _find_column_positions("text_names").alias("_texts_at"),
            _find_column_positions(F.lit(["date", *config.shielded])).alias(
                "_fixed_at"
            ),
        )
    )


def _convert_records(
    records_df: DataFrame, config: Layout, also: Sequence[str]
) -> DataFrame:
    def clean_text_cell(name: Column, position: Column) -> Column:
        cell = F.get("cells", position)
        return F.when(name == "city", clean_city(cell)).otherwise(clean_text(cell))

    def get_fixed_cell(index: int) -> Column:
        return F.expr(f"get(cells, _fixed_at[{index}])")

    return records_df.select(
        *FILE_COLUMNS,
        *also,
        "row_no",
        parse_time(get_fixed_cell(0), config.date_patterns).alias("sold_at"),
        *(
            parse_protected_value(name, get_fixed_cell(index)).alias(name)
            for index, name in enumerate(config.shielded, 1)
        ),
        "number_names",
        F.expr(
            parse_exact_numbers(
                "transform(_numbers_at, position -> get(cells, position))"
            )
        ).alias("numbers"),
        "text_names",
        F.zip_with("text_names", "_texts_at", clean_text_cell).alias("texts"),
    )


def _project_to_layout(cleaned_df: DataFrame, config: Layout) -> DataFrame:
    def get_numeric_column(name: str) -> Column:
        if name in config.shielded:
            return F.col(name)
        return F.get("_repaired", config.repaired.index(name)).alias(name)

    def drop_map_keys(map_column: str, names: Sequence[str]) -> Column:
        return F.map_filter(map_column, lambda name, _: ~name.isin(*names))

    def get_number_by_name(name: Column) -> Column:
        return F.coalesce(
            F.try_element_at("numbers", name),
            to_number(F.try_element_at("texts", name)),
        )

    with_maps_df = cleaned_df.withColumns(
        {
            "numbers": F.map_from_arrays("number_names", "numbers"),
            "texts": F.map_from_arrays("text_names", "texts"),
        }
    )
    repaired_values = F.transform(
        F.lit(list(config.repaired)).cast("array<string>"), get_number_by_name
    )
    return with_maps_df.withColumn("_repaired", repaired_values).select(
        "file_id",
        "row_no",
        F.col("object_key").alias("source_file"),
        F.col("uploaded_at").alias("loaded_at"),
        cleaned_key(F.col("object_key"), F.col("uploaded_at"), F.col("dt")).alias(
            "cleaned_key"
        ),
        "sold_at",
        *map(get_numeric_column, config.numeric),
        *(F.try_element_at("texts", F.lit(name)).alias(name) for name in config.text),
        drop_map_keys("numbers", config.numeric + config.hourly).alias("other_numbers"),
        drop_map_keys("texts", config.text + config.hourly).alias("other_texts"),
        "dt",
    )

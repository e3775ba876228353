"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or an input table name; columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_sale(
    dt: object, product_id: int | None = 1, amount: object = 1, **overrides: object
) -> dict:
    """Build a ``sales_history`` row, applying ``overrides`` on top of the defaults."""
    sale_amount = None if amount is None else Decimal(str(amount))
    defaults = {
        "source_file": "a.csv",
        "loaded_at": datetime(2024, 1, 1),
        "store_id": 1,
        "city_id": 1,
    }
    return (
        defaults
        | {"dt": str(dt), "product_id": product_id, "sale_amount": sale_amount}
        | overrides
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(
    folder: Path,
    key: str,
    body: bytes,
    modified_at: datetime = datetime(2024, 4, 9, 8, 7, 6),
) -> None:
    path = folder / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body)
    os.utime(path, (modified_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_visible_files(folder: Path | str) -> dict[str, bytes]:
    """Read files under ``folder``, keyed by relative path. Skip files and directories starting with "_" or "."."""
    paths = [
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    ]
    visible_paths = [
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    ]
    return {str(path): (Path(folder) / path).read_bytes() for path in visible_paths}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a chosen point."""


@contextmanager
def stop_once(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Inject a crash at ``owner.step`` and assert that the block raises. If ``after`` is true, run the step first."""
    original = getattr(owner, step)

    def simulate_crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(owner, step, simulate_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield

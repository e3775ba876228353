"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support import assert_same_table, data_dir, get_executed_plan, run_sql
from tillroll.operators.periods import NoSalesError
from tillroll.queries import all_queries
from tillroll.runtime import MAX_UNSPLIT_GROUP_ROWS, session_settings

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_REQUIRING_SALES = {"sales_date_bounds", "uploads_to_digest"}
PER_GROUP_QUERIES = (
    "forward_fill_dates",
    "dropped_upload_rows",
    "upload_quality_report",
    "cleaning_impact",
    "list_report_files",
)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, stored_plans, name):
    input_dir = data_dir("sf0.001")
    result_df = QUERIES[name](spark, input_dir)
    assert_same_table(result_df.toArrow(), run_sql(SQL_STATEMENTS[name], input_dir))
    for slow_node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_node not in "".join([get_executed_plan(result_df), *stored_plans])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize("name", PER_GROUP_QUERIES)
def test_matches_sql_when_groups_are_split(spark, awkward_dir, name):
    with session_settings(spark, {MAX_UNSPLIT_GROUP_ROWS.key: 4}):
        assert_same_table(
            QUERIES[name](spark, awkward_dir).toArrow(),
            run_sql(SQL_STATEMENTS[name], awkward_dir),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_or_raises_no_sales_error(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_SALES:
        with pytest.raises(NoSalesError, match="no valid date"):
            QUERIES[name](spark, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []

"""Tests for cleaning standard-layout uploads. All malformed values are synthetic test data."""

from __future__ import annotations

import csv
import math
import random
from datetime import date
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pytest

from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)
from tillroll.operators import recleaning
from tillroll.operators.cleaning import (
    HOURLY_COLUMNS,
    ID_AND_FLAG_COLUMNS,
    STANDARD_LAYOUT,
    TEXT_COLUMNS,
    Layout,
    clean_sales,
)
from tillroll.operators.recleaning import repair_until_stable
from tillroll.queries import cleaning
from tillroll.runtime import MAX_UNSPLIT_GROUP_ROWS, session_settings
from tillroll.sources.tables import read_table

DIRTY_FILE = """\
dt,product_id,sale_amount,holiday_flag,city,hours_sale
bad,1,1,0,boston,[0]
2024-04-04,2,2,0,  NEW york ,[0]
,3,3,0,winston-salem,[0]
4/5/2024,4,abc,0,,[0]
"April 6, 2024",5,100,1,o'fallon,[0]
2024-04-07,6,4,0,Boston,[0]
2024-04-07,6,4,0, BOSTON,[0]
2024-04-07,6,4,0,boston,[1]
"""


def group_by_upload(rows):
    sorted_rows = sorted(rows, key=itemgetter("source_file", "row_no"))
    return {
        upload: list(records)
        for upload, records in groupby(sorted_rows, itemgetter("source_file"))
    }


def make_amount_uploads(**uploads):
    base_row = dict.fromkeys([*awkward.NUMERIC, *TEXT_COLUMNS, *HOURLY_COLUMNS]) | {
        "dt": "2024-04-04"
    }
    return [
        base_row
        | {
            "source_file": name,
            "row_no": row_no,
            "channel": str(row_no),
            "sale_amount": amount,
        }
        for name, amounts in uploads.items()
        for row_no, amount in enumerate(amounts)
    ]


def parse_non_null_numbers(records, column):
    return [
        value
        for record in records
        if (value := brute_force.number(record[column])) is not None
    ]


@pytest.fixture
def dirty_upload(spark):
    records = (
        {name: cell or None for name, cell in row.items()}
        for row in csv.DictReader(DIRTY_FILE.splitlines())
    )
    return make_df(
        spark,
        "upload_rows",
        [row | {"source_file": "a.csv", "row_no": n} for n, row in enumerate(records)],
    )


def test_clean_sales_matches_hand_computed_rows(dirty_upload):
    assert collect_sorted_rows(
        clean_sales(dirty_upload),
        "dt",
        "product_id",
        "sale_amount",
        "holiday_flag",
        "city",
    ) == [
        (date(2024, 4, 4), 2, 2.0, 0, "New York"),
        (date(2024, 4, 4), 3, 3.0, 0, "Winston-Salem"),
        (date(2024, 4, 5), 4, 3.07, 0, "Unknown"),
        (date(2024, 4, 6), 5, 3.5, 0, "O'Fallon"),
        (date(2024, 4, 7), 6, 4.0, 0, "Boston"),
        (date(2024, 4, 7), 6, 4.0, 0, "Boston"),
    ]


def test_protected_id_and_flag_columns_are_preserved(dirty_upload):
    cleaned_df = clean_sales(
        dirty_upload, STANDARD_LAYOUT.shielding(ID_AND_FLAG_COLUMNS)
    )
    assert collect_sorted_rows(
        cleaned_df.filter("holiday_flag = 1"), "product_id", "sale_amount"
    ) == [(5, 3.5)]
    assert dict(cleaned_df.dtypes)["product_id"] == "bigint"


def test_all_numeric_columns_can_be_protected(dirty_upload, any_group_size):
    cleaned_df = clean_sales(
        dirty_upload, STANDARD_LAYOUT.shielding(STANDARD_LAYOUT.numeric)
    )
    assert collect_sorted_rows(cleaned_df, "sale_amount") == [
        (2,),
        (3,),
        (4,),
        (4,),
        (100,),
        (None,),
    ]


def test_only_numeric_columns_can_be_protected():
    with pytest.raises(ValueError, match="city"):
        STANDARD_LAYOUT.shielding(["city"])


def test_clean_sales_with_custom_config(spark):
    rows = [
        ("a", row_no, "1 May 2024", weight, " X")
        for row_no, weight in enumerate(["1", "2", "3", "4", "9"])
    ]
    uploads_df = make_df(
        spark,
        "source_file string, row_no int, day string, weight string, note string",
        rows,
    )
    config = Layout(
        date="day", numeric=("weight",), text=("note",), hourly=(), fence_distance=3
    )
    assert collect_sorted_rows(clean_sales(uploads_df, config), "weight", "note") == [
        (weight, "x") for weight in (1, 2, 3, 4, 9)
    ]


def test_cleaning_matches_brute_force(spark, any_group_size):
    rows = awkward.upload_rows(random.Random(5)) + make_amount_uploads(
        on_a_fence=["0.1", "0.1", "0.2", "0.3", "0.6", None],
        tied_mean_down=["1.02", "1.03", None],
        tied_mean_up=["-1.01", "-1.02", None],
        tied_median=["2.66", "2.66", "2.67", "2.67", "50"],
        printed_floats=["0.30000000000000004"] * 4 + ["55.199999999999996", None],
        huge_outlier=["1", "2", "3", "4", "1e300", "-1e300", None],
        all_huge=["1e300", None],
        all_tiny=["1e-300", "1e-300", "1e-300", "1e-300", "1", None],
        large_ids=["5000000001", "5000000002", "5000000004", None],
    )
    columns = ["row_no", "sold_at", *awkward.NUMERIC, *TEXT_COLUMNS]
    expected = [
        (upload, *itemgetter(*columns)(row))
        for upload, records in group_by_upload(rows).items()
        for row in brute_force.clean(
            records, "dt", awkward.NUMERIC, [*TEXT_COLUMNS, *HOURLY_COLUMNS]
        )
    ]
    assert (
        collect_sorted_rows(
            clean_sales(make_df(spark, "upload_rows", rows)), "source_file", *columns
        )
        == expected
    )


def make_high_precision_uploads():
    """Build uploads of 13- to 20-digit numbers at an IQR bound or half-cent tie, or off by one in the last digit."""
    rng, uploads = random.Random(8), {}
    for digits in range(13, 21):
        for scale in (-3, 2, digits - 1, digits + 4):
            step = Decimal(1).scaleb(-scale)
            q1, q3 = sorted(
                2 * rng.randrange(10 ** (digits - 2), 10 ** (digits - 1)) * step
                for _ in range(2)
            )
            for offset in (-step, 0, step):
                margin = (q3 - q1) * 3 / 2
                lower = q1 - margin + offset
                upper = q3 + margin + offset
                uploads[f"fence {digits} {scale} {offset}"] = [
                    lower,
                    q1,
                    q1,
                    q3,
                    q3,
                    upper,
                ]
        for offset in (
            -Decimal(1).scaleb(1 - digits),
            0,
            Decimal(1).scaleb(1 - digits),
        ):
            midpoint = Decimal("2.665") + offset
            spread = rng.randrange(10 ** (digits - 2)) * Decimal(1).scaleb(1 - digits)
            uploads[f"value {digits} {offset}"] = [midpoint, -midpoint]
            uploads[f"mean {digits} {offset}"] = [midpoint - spread, midpoint + spread]
            uploads[f"median {digits} {offset}"] = [
                midpoint - spread,
                midpoint + spread,
            ] * 2 + [99]
    return make_amount_uploads(
        **{name: [*map(str, values), None] for name, values in uploads.items()}
    )


def test_high_precision_decimals_are_cleaned_exactly(spark, any_group_size):
    rows = make_high_precision_uploads() + make_amount_uploads(
        overflowing=["1.7e308", "1.6e308", "-1.7e308", None]
    )
    expected = [
        (upload, row_no, amount)
        for upload, records in group_by_upload(rows).items()
        for row_no, amount in enumerate(
            brute_force.clean_numeric_values(
                [record["sale_amount"] for record in records]
            )
        )
    ]
    assert (
        collect_sorted_rows(
            clean_sales(make_df(spark, "upload_rows", rows)),
            "source_file",
            "row_no",
            "sale_amount",
        )
        == expected
    )


def test_input_is_scanned_parsed_and_shuffled_once(spark, awkward_dir):
    cleaned_df = clean_sales(read_table(spark, awkward_dir, "upload_rows"))
    cleaned_df.collect()
    final_plan = get_executed_plan(cleaned_df).split("== Initial Plan ==")[0]
    for node in ("FileScan", "- Exchange hashpartitioning", "ReusedExchange"):
        assert final_plan.count(node) == 1


def test_iqr_bounds_match_brute_force(spark, awkward_dir, any_group_size):
    expected = []
    for upload, records in group_by_upload(
        awkward.generate_tables()["upload_rows"]
    ).items():
        for column in sorted(awkward.NUMERIC):
            values = parse_non_null_numbers(records, column)
            expected.append(
                (
                    upload,
                    column,
                    len(values),
                    *(
                        map(float, brute_force.iqr_bounds(values))
                        if values
                        else [None] * 4
                    ),
                )
            )
    assert collect_sorted_rows(cleaning.outlier_fences(spark, awkward_dir)) == expected


def test_approx_quartiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(3)
    rows = awkward.upload_rows(rng) + make_amount_uploads(
        backfill=[f"{rng.expovariate(1):.5f}" for _ in range(60_000)]
    )
    uploads = group_by_upload(rows)
    estimates = cleaning.approx_outlier_fences(
        spark, write_tables(tmp_path, upload_rows=rows)
    ).collect()
    assert len(estimates) == 9 * len(uploads)
    for row in estimates:
        values = sorted(
            map(
                float, parse_non_null_numbers(uploads[row.source_file], row.column_name)
            )
        )
        assert row.value_count == len(values)
        if not values:
            assert row[3:] == (None,) * 4
            continue
        for quantile, estimate in ((0.25, row.q1), (0.75, row.q3)):
            min_rank = max(math.floor((quantile - 0.001) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.001) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - margin, row.q3 + margin)
        )


@pytest.mark.parametrize("whole_rows", [1000, 5])
def test_repair_until_stable_matches_brute_force(spark, monkeypatch, whole_rows):
    monkeypatch.setattr(recleaning, "_PASSES_PER_JOB", 4)
    rows = awkward.upload_rows(random.Random(2)) + make_high_precision_uploads()
    rows += make_amount_uploads(
        spreading=[str(2**power) for power in range(9)],
        long_tail=[f"{1.3**power:.2f}" for power in range(60)],
        no_numbers=["junk", None],
        huge=["1", "1", "1", "1", "1e300"],
    )
    expected = []
    for upload, records in group_by_upload(rows).items():
        initial = current = [
            round(value, 2) for value in parse_non_null_numbers(records, "sale_amount")
        ]
        passes = 0
        while (
            initial
            and (
                repaired := [
                    round(value, 2) for value in brute_force.replace_outliers(current)
                ]
            )
            != current
        ):
            current, passes = repaired, passes + 1
        totals = [
            float(sum(amounts)) if initial else None for amounts in (initial, current)
        ]
        expected.append(
            (
                upload,
                len(initial),
                passes,
                sum(a != b for a, b in zip(initial, current)),
                *totals,
            )
        )
    assert max(row[2] for row in expected) > 2
    with session_settings(spark, {MAX_UNSPLIT_GROUP_ROWS.key: whole_rows}):
        assert_same_rows(
            collect_sorted_rows(
                repair_until_stable(make_df(spark, "upload_rows", rows))
            ),
            expected,
        )

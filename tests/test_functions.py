"""Tests for column expressions on hand-computed cases and random text. All malformed text is synthetic test data."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from decimal import Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from tests import awkward, brute_force
from tests.support import make_df
from tillroll.functions import csv, dates, exact, keys, markdown, money, numbers, text
from tillroll.functions.conditions import ConditionThresholds
from tillroll.functions.json import cast_variant, variant_to_string


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return (
        df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def random_texts(tokens, count=3000, longest=7):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def mutate_samples(samples, tokens, count=4000):
    """Return random samples with up to two characters inserted, replaced or removed."""
    rng = random.Random(7)
    results = []
    for sample in rng.choices([sample for sample in samples if sample], k=count):
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(sample))
            sample = (
                sample[:index]
                + rng.choice(["", *tokens])
                + sample[index + rng.randint(0, 1) :]
            )
        results.append(sample)
    return results


def test_slash_separated_dates_prefer_month_first(spark):
    cells = [
        "03/04/2024",
        "13/04/2024",
        "2/30/2024",
        "may 1, 2024",
        "2024-4-5T6:07",
        "0001-1-1",
    ]
    assert evaluate(spark, dates.parse_time, cells) == [
        datetime(2024, 3, 4),
        datetime(2024, 4, 13),
        None,
        datetime(2024, 5, 1),
        datetime(2024, 4, 5, 6, 7),
        datetime(1, 1, 1),
    ]


def test_timestamp_parsing_matches_brute_force(spark):
    cells = [
        None,
        "1582/10/10",
        "29/2/1900",
        "2024-01-01 23:59:60",
        *mutate_samples(awkward.DATES, "0123456789 -/:T,Z+."),
    ]
    assert dict(zip(cells, evaluate(spark, dates.parse_time, cells))) == {
        cell: brute_force.parse_timestamp(cell) for cell in cells
    }


def test_partition_date_validation_matches_brute_force(spark):
    samples = [
        "2024-04-05",
        "2024-4-5",
        "2024-12-1",
        "2024-1-31",
        "0001-01-01",
        "2024-02-29",
    ]
    names = [None, *mutate_samples(samples, "0123456789 -+T:\t\n")]
    expected = {
        name: bool(
            re.fullmatch(r"\d{4}-\d\d?-\d\d?", name or "")
            and brute_force.parse_timestamp(name)
        )
        for name in names
    }
    assert (
        dict(
            zip(
                names,
                evaluate(
                    spark, lambda _: dates.is_valid_partition_date("value"), names
                ),
            )
        )
        == expected
    )


def test_utc_timestamps_round_trip(spark):
    timestamps = [datetime(2018, 11, 4, 0, 30), datetime(2024, 3, 5, 7, 8, 9, 120)]
    formatted = evaluate(spark, dates.utc_stamp, timestamps, "timestamp_ntz")
    assert formatted == ["2018-11-04T00:30:00.000000Z", "2024-03-05T07:08:09.000120Z"]
    assert evaluate(
        spark, dates.parse_utc_stamp, [*formatted, "2024-03-05T07:08:09.1234567Z"]
    ) == [*timestamps, None]


def test_number_parsing_matches_brute_force(spark):
    tokens = [
        "0",
        "1",
        "7",
        ".",
        "-",
        "+",
        "e",
        "E",
        "d",
        "f",
        "x",
        "p",
        " ",
        "\x01",
        "\u2003",
        "٣",
        "NaN",
        "Infinity",
    ]
    cells = [
        None,
        "1e308",
        "1e309",
        "9" * 299,
        "9" * 309,
        "0x1p3",
        *random_texts(tokens, 8000, 5),
    ]
    expected = {
        cell: None if (value := brute_force.number(cell)) is None else float(value)
        for cell in cells
    }
    assert dict(zip(cells, evaluate(spark, numbers.to_number, cells))) == expected
    assert evaluate(spark, numbers.is_number, cells[1:]) == [
        expected[cell] is not None for cell in cells[1:]
    ]


def test_integer_parsing_preserves_64_bit_precision(spark):
    cases = {
        "317.0": 317,
        " 3.17e2 ": 317,
        "-0.0": 0,
        "0e9": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "317.5": None,
        "1e-30": None,
        "1e-400": None,
        "1e300": None,
        "1d": None,
    }
    assert dict(zip(cases, evaluate(spark, numbers.to_whole_number, cases))) == cases


def test_rounding_detects_exact_decimal_ties(spark):
    cells = [
        "1.015",
        "1.025",
        "2.675",
        "-0.125",
        "0.30000000000000004",
        "1e307",
        "2.66500000000000001",
        "-26650e-4",
    ]
    cells += [
        "2.674999999999999999999999",
        "12345678901234.565",
        "123456789012345.675",
        "1e-400",
        "5e-3",
        "x",
        None,
    ]
    rounded = F.expr(
        exact.let(
            "number",
            f"{exact.parse_exact_numbers('array(value)')}[0]",
            exact.round_to_cents("number"),
        )
    )
    expected = [
        (
            None
            if (number := brute_force.number(cell)) is None
            else float(round(number, 2))
        )
        for cell in cells
    ]
    assert evaluate(spark, lambda _: rounded["value"], cells) == expected


def test_exact_numbers_parse_like_doubles_and_sort_like_decimals(spark):
    cells = random_texts([*"0159.-+eE \xa0d", "1" * 9, "9" * 9, "0" * 9], longest=4)
    cells = [cell for cell in cells if not re.search(r"[eE].?\d{4}|[\d.]{30}", cell)]
    parsed = evaluate(
        spark, lambda _: F.expr(exact.parse_exact_numbers("array(value)"))[0], cells
    )
    assert [number and number["value"] for number in parsed] == evaluate(
        spark, numbers.to_number, cells
    )
    ordered = sorted(
        {
            (*number.values(), brute_force.number(cell))
            for number, cell in zip(parsed, cells)
            if number
        }
    )
    assert all(
        low[:2] < high[:2] and low[2] < high[2]
        for low, high in zip(ordered, ordered[1:])
    )


def test_custom_date_patterns_are_tried_last(spark):
    patterns = [
        "M/d/yy",
        "d/M/yyyy",
        "M/d/yyyy H:mm",
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
        "d. MMMM yy",
    ]
    cases = {
        " 4/5/99": datetime(2099, 4, 5),
        "4/5/2024": datetime(2024, 4, 5),
        "11/4/2018 0:30": datetime(2018, 11, 4, 0, 30),
        "2024-04-05T10:00:59Z": datetime(2024, 4, 5, 10, 0, 59),
        "9. AUGUST 24": datetime(2024, 8, 9),
    } | dict.fromkeys(
        [
            "2/30/24",
            "4/5/024",
            "4/5/2024 24:00",
            "2024-04-05T10:00:60Z",
            "9x August 24",
            None,
        ]
    )
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, lambda cell: dates.parse_time(cell, patterns), cases),
            )
        )
        == cases
    )
    for invalid_pattern in ("yyyy-MM", "yyyy-MM-ddTHH"):
        with pytest.raises(ValueError, match="date pattern"):
            dates.parse_time("value", [invalid_pattern])


def test_means_round_once_and_away_from_zero(spark):
    totals = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        (Decimal("4999999999999.99"), 10**15),
        (None, 0),
    ]
    df = make_df(
        spark,
        "total decimal(38,2), count bigint",
        [*totals, (Decimal(f"{2 * 10**25}.01"), 2)],
    )
    means_df = df.select(money.mean_to_cents(F.col("total"), F.col("count")))
    expected = [Decimal("1.01"), Decimal("-1.01"), 0, None, Decimal(f"{10**25}.01")]
    assert [mean for (mean,) in means_df.collect()] == expected


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1] * 10, 1.0),
        ([1e300, 0.1], 1e300),
        ([None], None),
        ([1e20, 0.1, -1e20], 0.1),
        ([1, 1e-15, -1], 1e-15),
    ],
)
def test_exact_sum(spark, values, total):
    assert evaluate(spark, money.exact_sum, values, "double") == [total]


def test_text_cleaning_matches_brute_force(spark):
    cells = [None, *random_texts([*"aAbNé Ö'-9.\t\xa0вЕßǆİΣ東", "nan", "Ab", "\n"])]
    for function, is_city in ((text.clean_text, False), (text.clean_city, True)):
        expected = {cell: brute_force.text(cell, is_city) for cell in cells}
        assert dict(zip(cells, evaluate(spark, function, cells))) == expected


@pytest.mark.parametrize(
    ("column", "label", "classes"),
    [
        ("holiday_flag", "day_type", {0.9: "Holiday", 0.89: "Non-Holiday"}),
        ("precpt", "weather", {5.01: "Rainy", 5: "Dry"}),
        (
            "avg_temperature",
            "temp_range",
            {14.99: "Cold", 15: "Moderate", 30: "Moderate", 30.01: "Hot"},
        ),
        (
            "discount",
            "discount_level",
            {0: "No Discount", -0.1: "Low Discount", 0.5: "High Discount"},
        ),
    ],
)
def test_classification_boundaries_and_missing_values(spark, column, label, classes):
    df = make_df(
        spark, f"{column} double", [(value,) for value in (*classes, None, awkward.NAN)]
    )
    *_, default_class = classes.values()
    assert [
        name for (name,) in df.select(ConditionThresholds().classes()[label]).collect()
    ] == [*classes.values(), default_class, default_class]


def test_csv_splitting_matches_brute_force(spark):
    def split_csv(body):
        content = csv.strip_bom(body)
        return F.when(
            ~csv.has_unclosed_quote(content),
            F.transform(csv.split_records(content), csv.split_fields),
        )

    long_field = '"' + 'a""\n' * 50_000 + '",' + "b," * 20_000
    bodies = random_texts(
        ["a", " ", ",", ",", '"', '"', "\n", "\r\n", "\r", "\t", "\ufeff", "\u2028"],
        6000,
        12,
    )
    assert dict(zip(bodies, evaluate(spark, split_csv, bodies))) == {
        body: brute_force.split_csv(body) for body in bodies
    }
    assert evaluate(spark, split_csv, [long_field]) == [
        [['a"\n' * 50_000, *"b" * 20_000, ""]]
    ]


def test_json_validation_matches_stdlib(spark):
    def parse_with_stdlib(body):
        try:
            document = json.loads(body)
        except ValueError:
            return None
        if isinstance(document, dict):
            return [document["a"] if isinstance(document.get("a"), str) else None]
        return None

    def parse_with_spark(body):
        document = variant_to_string(body, ["a"])
        return F.when(document.isNotNull(), F.array(cast_variant(document["a"])))

    samples = [
        '{"a": "x\\n\\u00e9", "b": [1, {"c": null}]}',
        ' {"b": -1.5e3, "a": true}\n',
        '{"a": "1", "a": "2"}',
        "{}",
    ]
    suffixes = (
        ',"b":2',
        ',"document":{}',
        ",{}",
        ',{"checksum":"1"}]',
        "]",
        '],"items":[{},{}',
    )
    with_trailing_content = [
        prefix + suffix
        for prefix in (*samples, "null", "[{}]", "")
        for suffix in suffixes
    ]
    bodies = [
        '{},"checksum":1}',
        '{"checksum": [], "a": "x"}',
        "[{}]",
        '""',
        *with_trailing_content,
    ]
    bodies += [
        *mutate_samples(with_trailing_content[:6], "{}[],"),
        *mutate_samples(samples, "{}[]\",:'\\ 01ax\n"),
    ]
    assert dict(zip(bodies, evaluate(spark, parse_with_spark, bodies))) == {
        body: parse_with_stdlib(body) for body in bodies
    }


def test_url_decoding_matches_stdlib(spark):
    encoded = random_texts(
        [
            "a",
            "+",
            "%",
            "%2",
            "%25",
            "%2B",
            "%C3",
            "%A9",
            "%F0%9F",
            "%ED",
            "%FF",
            "é",
            "-1",
        ]
    )
    assert dict(zip(encoded, evaluate(spark, keys.url_decode, encoded))) == {
        key: unquote_plus(key) for key in encoded
    }


def test_narrative_markdown_is_parsed_into_styled_lines(spark):
    (lines,) = evaluate(spark, markdown.styled_lines, awkward.NARRATIVES[:1])
    assert [tuple(line.values()) for line in lines] == [
        ("heading", "Weekly Performance Report", False),
        ("heading", "**Executive Summary**", False),
        ("subheading", "Sales Highlights", True),
        ("rule", "", True),
        ("bullet", "Product 7 led", True),
        ("blank", "", False),
        ("bullet", "👥 Consumer Behavior", False),
        ("subheading", "External Influences", True),
        ("bullet", "5% in city 0", True),
        ("heading", "Performance Report", False),
    ]

"""Array expressions that avoid quadratic running time on very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. The stride doubles on each pass, giving O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, run_scan)


def extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract substrings by code point offset. Uses fixed-width UTF-32 to avoid scanning the text for each offset."""

    def extract_all(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_UTF32_BOM), encoded.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        return F.zip_with(starts, ends, decode_slice)

    return let(F.encode(text, "UTF-32"), extract_all)

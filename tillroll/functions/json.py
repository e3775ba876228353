"""Strict JSON parsing: a malformed document yields null instead of a partial result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def variant_to_string(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of variants if ``text`` is exactly one JSON object, otherwise return null.

    Spark's parser stops at the first complete value and ignores trailing text. The document is therefore wrapped in an
    array between two checksum sentinels, and is valid only if the parser finds exactly those three elements.
    """
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"checksum":"'), checksum, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = "".join(f"`{field}`: variant, " for field in fields)
    parsed = F.from_json(
        envelope,
        f"items array<struct<{fields_ddl}checksum: string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def is_well_formed(record: Column) -> Column:
        first_matches, last_matches = (
            F.get(record["items"], index)["checksum"] == checksum for index in (0, 2)
        )
        return (
            record["damage"].isNull()
            & (F.array_size(record["items"]) == 3)
            & first_matches
            & last_matches
        )

    return F.get(F.get(F.filter(F.array(parsed), is_well_formed), 0)["items"], 1)


def cast_variant(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string. Return null for numbers, objects and other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_type(value: Column, schema: str) -> Column:
    """Cast a variant to the given schema. Only the parts that can't be cast become null."""
    return F.try_variant_get(value, "$", schema)

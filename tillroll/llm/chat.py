"""Convert chat event logs into training text with a loss mask.

A log has columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three
identify a message, whose events are applied in ``seq`` order:

==============  ===========================================================
``message``     creates the message with its initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the text and starts over
``delete``      deletes the message, unless a later event recreates it
==============  ===========================================================

The log is shuffled once, by conversation. Long conversations are split into *sections* of turns that are spread across
tasks, and are written as *parts* of bounded size, so no single task or row has to hold an entire conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.corpus import null_to_empty
from tillroll.llm.expressions import extract_substrings

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_MESSAGE_KEY_COLUMNS = ("conv_id", "section", "turn", "message_id")
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``start``, role, ``separator``, text and ``end``. Loss applies to text from ``trained`` roles.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash after their first
    character. If backslashes are already present there, one more is added, which keeps the escaping reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self.controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and a first one found only there."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers(r"\\++") + r"\\", "$1")

    def _openers(self, backslash_pattern: str) -> str:
        return f"({'|'.join(f'{re.escape(c[0])}(?={backslash_pattern}{re.escape(c[1:])})' for c in self.controls)})"


def replay_events(events: DataFrame, section_turns: int = 256) -> DataFrame:
    """Replay a log into final messages: ``conv_id``, ``section``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are deduplicated, and those with a null or unknown kind are dropped. The latest non-null role is used. Null
    roles and texts become empty strings, a null ``seq`` sorts last, and null ids are treated as regular key values.
    Ties on ``seq`` are broken by putting deltas last, then by kind and text. Other columns are ignored.
    """
    is_delta = F.col("kind") == "delta"
    deduplicated = (
        events.select(
            "conv_id",
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
            null_to_empty("text").alias("text"),
        )
        .where(F.col("kind").isin(*EVENT_KINDS))
        .withColumn("section", F.floor(F.col("turn") / section_turns))
        .repartition("conv_id", "section")
        .distinct()
        .withColumn("event", F.struct(F.isnull("seq"), "seq", is_delta, "kind", "text"))
    )
    window = Window.partitionBy(*_MESSAGE_KEY_COLUMNS)
    latest_columns = {
        "opening": F.max(F.when(~is_delta, F.col("event"))).over(window),
        "role": null_to_empty(
            F.max(F.when(F.col("role").isNotNull(), F.struct("event", "role"))).over(
                window
            )["role"]
        ),
    }
    return (
        deduplicated.withColumns(latest_columns)
        .where("opening IS NULL OR (event >= opening AND opening.kind <> 'delete')")
        .groupBy(*_MESSAGE_KEY_COLUMNS, "role")
        .agg(
            F.array_join(F.sort_array(F.collect_list("event"))["text"], "").alias(
                "text"
            )
        )
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 2**20,
) -> DataFrame:
    """Render replayed messages as rows of ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``.

    Messages are ordered by turn (nulls last), then by role and text. To reassemble a conversation, order its rows by
    section and part (nulls last); nearly all conversations have a single part. Turns are never split, regardless of
    length, so a part ends with the turn that crosses ``part_chars``. Each span has a ``start`` and an exclusive
    ``end``, given as code point offsets into the part's text. Empty input produces no rows.
    """
    sort_keys = (F.isnull("turn"), "turn", "role", "body", "message_id")
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.separator)
    )
    escaped = messages.withColumns(
        {"head": header, "body": template.escape(F.col("text"))}
    ).withColumn("size", F.length("head") + F.length("body") + len(template.end))

    def char_offset(*partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("conv_id", *partition_cols).orderBy(*sort_keys)
        ) - F.col("size")

    with_offsets = escaped.withColumn(
        "part", F.floor(char_offset("section") / part_chars)
    ).withColumn(
        "start", (char_offset("section", "part") + F.length("head")).cast("int")
    )
    turn = F.struct(
        "start", F.concat("head", "body", F.lit(template.end)).alias("text")
    )
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    return with_offsets.groupBy("conv_id", "section", "part").agg(
        F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained), span))
        ).alias("loss_spans"),
    )


def parse_rendered_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered parts, adding unescaped ``turns`` (``role`` and ``text`` structs) and ``loss_text`` columns."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(template.start) + 1)),
            re.escape(template.separator),
            2,
        )
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    turns = F.filter(F.split("text", re.escape(template.end)), lambda turn: turn != "")
    span_texts = extract_substrings(
        F.col("text"), F.col("loss_spans.start"), F.col("loss_spans.end")
    )
    loss_text = F.array_join(
        F.transform(span_texts, lambda span_text: template.unescape(span_text)), ""
    )
    return parts.withColumns(
        {"turns": F.transform(turns, parse_turn), "loss_text": loss_text}
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums for each rendered conversation, for reconciliation against its source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256`` hashes the text in
    the loss spans. The checksums are order-dependent, so parts are sorted and hashed incrementally.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digest_inputs = parse_rendered_parts(parts, template).select(
        F.col("conv_id").cast("bigint"),
        F.array_join(lines, "").cast("binary").alias("transcript"),
        F.col("loss_text").cast("binary").alias("masked"),
        F.array(F.size("turns"), F.length("loss_text"), F.length("text")).alias(
            "counts"
        ),
        "section",
        "part",
    )

    def compute_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = (0, 0, 0)
            for row in conv_rows:
                turns_hash.update(row["transcript"])
                loss_hash.update(row["masked"])
                counts = tuple(map(sum, zip(counts, row["counts"])))
            yield conv_id, counts[0], turns_hash.hexdigest(), counts[
                1
            ], loss_hash.hexdigest(), counts[2]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(
            compute_digests(row for batch in batches for row in batch.to_pylist()),
            10_000,
        ):
            yield pa.record_batch(list(zip(*digest_rows)), _DIGESTS_SCHEMA)

    sorted_parts = digest_inputs.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGESTS_SCHEMA))

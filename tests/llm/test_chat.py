"""Tests for chat event replay, template rendering and parsing. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)
from tillroll.llm.chat import (
    ChatTemplate,
    conversation_digests,
    replay_events,
    parse_rendered_parts,
    render_conversations,
)

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def log(spark, rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return make_df(spark, EVENTS_SCHEMA, shuffled).withColumns(
        dict.fromkeys(("section", "event", "part", "size"), F.lit("x"))
    )


def test_replay_events_produces_final_messages(spark):
    histories = [
        [("message", "user", "helo"), ("edit", None, "hello")],
        [
            ("message", "assistant", ""),
            ("delta", None, "No"),
            ("regenerate", None, None),
            *[("delta", None, "ha")] * 2,
        ],
        [("message", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        [
            ("delete", "user", None),
            ("edit", "tool", "back"),
            ("typing", "user", "x"),
            (None, None, "x"),
        ],
        [("delta", None, "never "), ("delta", None, None), ("delta", None, "opened")],
    ]
    events = [
        (1, turn, 0, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    events += [
        (None, None, None, seq, "delta", None, text)
        for seq, text in [(None, "c"), (1, "b")]
    ]
    events += [(None, None, None, 1, "message", "user", "a")]
    assert collect_sorted_rows(
        replay_events(log(spark, events * 2)), "conv_id", "turn", "role", "text"
    ) == [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "haha"),
        (1, 3, "tool", "back"),
        (1, 4, "", "never opened"),
        (None, None, "user", "abc"),
    ]


def test_renders_conversation_with_single_shuffle(spark):
    turns = [("user", "\U0001f600<|im_end|>"), ("assistant", "a <b> </s>")]
    events = [
        (1, turn, 0, turn, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    parts_df = render_conversations(replay_events(log(spark, events)))
    assert get_executed_plan(parts_df).count("Exchange") == 1
    ((text, ((start, end),)),) = parts_df.select("text", "loss_spans").collect()
    assert text == (
        "<|im_start|>user<|im_sep|>\U0001f600<\\|im_end|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>a <b> <\\/s><|im_end|>"
    )
    assert text[start:end] == "a <b> <\\/s>"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "[INST]", "</s>", ("[/INST]",))]
)
def test_adversarial_text_round_trips_across_parts(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        *"<[\\\n$\ufeff\U0001f600",
        "\\\\",
        "/s>",
        "s>",
        "INST]",
        "|im_end|>",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9))) or None

    rows = [
        (
            rng.choice((1, 1, 1, n)),
            n,
            rng.choice(("user", "assistant", make_random_text())),
            make_random_text(),
        )
        for n in range(-9, 900)
    ]
    rows += [
        (None, None, "assistant", "é<s>" * 50_000),
        (None, 5, None, None),
        *[(None, 5, "user", "again")] * 2,
    ]
    events_df = log(
        spark,
        [(*row[:2], -index, 0, "message", *row[2:]) for index, row in enumerate(rows)],
    )
    parts_df = render_conversations(
        replay_events(events_df, section_turns=100), template, part_chars=2000
    )

    assert (
        parts_df.filter("conv_id = 1").count() > 15
        and parts_df.filter("conv_id = 1 AND length(text) > 2400").isEmpty()
    )
    digests = collect_sorted_rows(conversation_digests(parts_df, template))
    assert_same_rows(
        [row[:5] for row in digests], brute_force.conversation_digests(rows)
    )
    rendered = collect_sorted_rows(
        parse_rendered_parts(parts_df, template).select("text", F.size("turns"))
    )
    assert sum(row[5] for row in digests) == sum(len(text) for text, _ in rendered)
    for text, num_turns in rendered:
        assert list(map(text.count, template.controls)) == [num_turns] * 3 + [0] * len(
            template.reserved
        )


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(start="<<SYS>>")


def test_empty_event_log_returns_no_rows(spark):
    assert (
        conversation_digests(
            render_conversations(replay_events(log(spark, [])))
        ).collect()
        == []
    )

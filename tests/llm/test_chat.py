"""Tests for chat event compaction and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from starloom.llm.chat import EVENTS, ChatTemplate, compact_events, format_chats
from tests.comparing import rows_of
from tests.llm.builders import make_df, with_colliding_columns
from tests.plans import assert_scalable, get_query_plan


def make_chat_log_df(spark, rows):
    schema = (
        "conv_id long, turn long, sequence long, event string, role string, text string"
    )
    return with_colliding_columns(make_df(spark, rows, schema))


def test_compacts_and_renders_conversation(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "Wha"),
        (1, 0, 3, "edit", None, "Hello </s>"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 6, "delta", None, " 🧶"),
        (1, 1, 5, "delta", None, "Hi"),
        (1, 1, 5, "delta", None, "Hi"),
        (1, 2, 7, "message", "user", "Oops"),
        (1, 2, 8, "delete", None, None),
    ]
    chats = format_chats(make_chat_log_df(spark, events))
    assert rows_of(chats) == [
        (
            1,
            0,
            "<|role|>user<|text|>Hello <\\/s></s><|role|>assistant<|text|>Hi 🧶</s>",
            [(60, 64)],
        )
    ]
    assert_scalable(chats)
    assert get_query_plan(chats).count("Exchange") == 1


def test_compacting_out_of_order_and_duplicate_events_matches_sequential_replay(spark):
    rng, events, expected = random.Random(0), [], {}
    for sequence in range(3000):
        key, role = (rng.randrange(40), rng.randrange(12)), rng.choice(
            [None, "user", "assistant"]
        )
        event, text = rng.choices(EVENTS, [1, 6, 1, 1, 1])[0], rng.choice(
            [None, "a", "b ", "é"]
        )
        events.append((*key, sequence, event, role, text))
        old_role, old_text, deleted = expected.get(key, ("", "", False))
        base_state = (
            (old_text, deleted) if event == "delta" else ("", event == "delete")
        )
        expected[key] = (role or old_role, base_state[0] + (text or ""), base_state[1])
    events += rng.sample(events, 500)
    rng.shuffle(events)
    compacted = rows_of(
        compact_events(make_chat_log_df(spark, events), turns_per_part=5),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert compacted == sorted(
        (*key, role, text)
        for key, (role, text, deleted) in expected.items()
        if not deleted
    )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>", reserved=()),
    ],
)
def test_arbitrary_text_round_trips_through_template(spark, template):
    fragments = [
        *template.controls,
        "<\\/s>",
        "<\\\\/s>",
        "[\\INST]",
        *"<[\\|>/s$\n🧶",
        "assistant",
    ]
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(1500)
    ]
    events = make_chat_log_df(
        spark, [(1, turn, 0, "message", *message) for turn, message in enumerate(turns)]
    )
    formatted = col("formatted")
    parts = format_chats(events, template, turns_per_part=100).select(
        "part",
        formatted,
        template.turns(formatted),
        template.under_mask(formatted, col("loss_mask")),
    )
    _, rendered, parsed_turns, masked_texts = zip(*rows_of(parts))
    assert len(rendered) == 15
    assert [tuple(turn) for part in parsed_turns for turn in part] == turns
    assert [text for part in masked_texts for text in part] == [
        text for role, text in turns if role == "assistant"
    ]
    control_counts = ["".join(rendered).count(control) for control in template.controls]
    assert control_counts == [1500] * 3 + [0] * len(template.reserved)


def test_handles_edge_case_events(spark):
    events = [
        (None, 0, 0, "message", None, None),
        (1, None, 0, "message", "user", "last"),
        (1, -1, 0, "delta", "user", "b"),
        (1, -1, 0, "delta", "user", "a"),
        (1, -1, 0, "message", "user", "tie "),
        (1, -1, None, "delta", "user", "too early"),
        (1, -1, 9, "typing", "user", "unknown"),
        (1, -1, 9, None, "user", "unknown"),
        *(
            (2, 0, sequence, "delta", "assistant", "x" * 100)
            for sequence in range(10_000)
        ),
    ]
    chats = format_chats(make_chat_log_df(spark, events)).select(
        "conv_id", "part", ChatTemplate().turns(col("formatted"))
    )
    assert rows_of(chats) == [
        (None, 0, [("", "")]),
        (1, None, [("user", "last")]),
        (1, -1, [("user", "tie ab")]),
        (2, 0, [("assistant", "x" * 1_000_000)]),
    ]


def test_empty_log_returns_no_rows(spark):
    assert format_chats(make_chat_log_df(spark, [])).collect() == []


def test_rejects_template_with_unparseable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_start="<<SYS>>")

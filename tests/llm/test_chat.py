"""Tests for chat event replay and template rendering. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import by_id, with_extra_columns

EVENT_SCHEMA = """conv_id bigint, turn bigint, message_id string, seq bigint, kind string, role string,
    text string"""
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "<\\|",
    ">",
    "\n",
    "$1",
    "a",
    "😀",
    "assistant",
]


def test_renders_template_and_loss_spans(frame):
    events_df = frame(
        EVENT_SCHEMA,
        (1, 1, "b", 7, "delta", None, "lo"),
        (1, 0, "a", 1, "start", "user", "Hu"),
        (1, 1, "b", 2, "start", "assistant", None),
        (1, 1, "b", 3, "delta", None, "What?"),
        (1, 0, "a", 4, "edit", None, "Hi 😀"),
        (1, 1, "b", 5, "regenerate", None, None),
        (1, 1, "b", 6, "delta", None, "Hel"),
        (1, 2, "c", 8, "start", "user", "Oops"),
        (1, 2, "c", 9, "delete", None, None),
    )
    text = "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    start = text.index("Hello")
    assert_rows_equal(
        chat.format_chats(events_df),
        [(1, 0, text, [{"start": start, "end": start + 5}])],
    )
    with_turn_end_df = chat.format_chats(events_df, learn_turn_end=True).select(
        "loss_spans"
    )
    assert_rows_equal(with_turn_end_df, [([{"start": start, "end": len(text) - 1}],)])


def test_replay_events_matches_sequential_replay(frame):
    rng, events, state = random.Random(2), [], {}
    for seq in range(1500):
        key = rng.randrange(20), rng.randrange(6)
        kind, text = rng.choices(chat.EVENT_KINDS, (1, 1, 1, 8, 1))[0], rng.choice(
            "abc"
        )
        events.append((*key, "m", seq, kind, "user", text))
        if kind != "delta":
            state[key] = None if kind == "delete" else text
        elif state.get(key, "") is not None:
            state[key] = state.get(key, "") + text
    events += rng.sample(events, 300)
    rng.shuffle(events)
    replayed_df = chat.replay_events(
        frame(EVENT_SCHEMA, *events), turns_per_part=4
    ).select("conv_id", "turn", "text")
    assert_rows_equal(
        replayed_df, [(*key, text) for key, text in state.items() if text is not None]
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_arbitrary_text_round_trips(frame, turns_per_part):
    rng = random.Random(5)
    roles = ["user", "assistant", "assistant", "<|im_end|>\nodd role"]
    chats = {
        conv_id: [
            {
                "role": rng.choice(roles),
                "text": "".join(rng.choices(TEXT_FRAGMENTS, k=turn)),
            }
            for turn in range(7)
        ]
        for conv_id in range(60)
    }
    events = [
        (c, n, "m", 0, "start", *m.values())
        for c in chats
        for n, m in enumerate(chats[c])
    ]
    parts_df = chat.format_chats(frame(EVENT_SCHEMA, *events), turns_per_part).orderBy(
        "conv_id", "part"
    )
    text = F.col("text")
    parsed_df = parts_df.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, F.col("loss_spans")),
        text,
    )
    rows = parsed_df.collect()
    for conv_id, turns in chats.items():
        _, parsed_parts, loss_texts, texts = zip(
            *[row for row in rows if row.conv_id == conv_id]
        )
        assert [turn.asDict() for part in parsed_parts for turn in part] == turns
        assert max(map(len, parsed_parts)) <= turns_per_part
        assert "".join(loss_texts) == "".join(
            t["text"] for t in turns if t["role"] == "assistant"
        )
        assert "".join(texts).count("<|") == 2 * len(turns)


def test_handles_edge_case_events(frame):
    long_text = "<" + "\\" * 500_000
    events_df = frame(
        EVENT_SCHEMA,
        (None, None, None, None, "start", None, None),
        (1, None, "a", 0, "start", "user", "last"),
        (1, 0, "b", 0, "start", "user", "y"),
        (1, 0, "c", 0, "start", "user", "x"),
        (2, 0, "a", 1, "delta", None, "c"),
        (2, 0, "a", 1, "delta", None, "b"),
        (2, 0, "a", 1, "start", "assistant", "a"),
        (3, 0, "a", 5, "delta", "user", long_text),
        (4, 0, "a", 0, None, "user", "no kind"),
        (4, 0, "a", 1, "typing", "user", "unknown kind"),
    )
    formatted_df = chat.format_chats(
        with_extra_columns(events_df, "part", "step", "turns", "counts")
    )
    turns_df = formatted_df.select(
        F.concat_ws("/", "conv_id", "part"),
        chat.parse_turns(F.col("text")).text.alias("said"),
    )
    expected = {
        "": [""],
        "1": ["last"],
        "1/0": ["x", "y"],
        "2/0": ["abc"],
        "3/0": [long_text],
    }
    assert by_id(turns_df, "said") == expected
    assert_rows_equal(chat.format_chats(frame(EVENT_SCHEMA)), [])


def test_plan_has_one_shuffle_and_no_python_udfs(frame):
    plan = get_physical_plan(
        chat.format_chats(frame(EVENT_SCHEMA, (1, 0, "a", 0, "start", "user", "Hi")))
    )
    assert plan.count(") Exchange") == 1
    assert not [
        keyword for keyword in ("Python", "Pandas", "InArrow") if keyword in plan
    ]


def test_finds_single_part_conversations_from_turn_numbers(frame):
    turns_by_conv = {
        1: [0, 3, 3],
        2: [3, 4],
        3: [8, 9],
        4: [0, None],
        5: [None],
        6: [-1, 0],
        None: [0],
    }
    rows = [
        (conv_id, turn) for conv_id, turns in turns_by_conv.items() for turn in turns
    ]
    events_df = frame("conv_id bigint, turn bigint", *rows)
    assert_rows_equal(
        chat.find_single_part_conversations(events_df, turns_per_part=4),
        [(1, 0), (3, 2)],
    )

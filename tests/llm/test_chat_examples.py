"""All conversations in this module, including the injected control strings, are synthetic test data."""

import random
from collections import defaultdict

import pytest

from rationcast.llm.chat_examples import (
    ChatTemplate,
    build_chat_examples,
    reconstruct_conversations,
)
from rationcast.sources.workspace import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import read_generated_rows, prose, uses_python_worker

COLUMNS = ("conv_id", "turn", "role", "text")
INJECTION_STRINGS = [
    "<|turn|>",
    "<|says|>",
    "<|end|>",
    "<|end|",
    "</s>",
    "[INST]",
    "<<SYS>>",
    "\\",
    "<",
    "|",
    "\n",
    "$1",
    "😀",
]


def turns(spark, rows):
    rows = [dict(zip(COLUMNS, row), n_turns=-1, end="mine") for row in rows]
    return create_small_df(
        spark,
        rows,
        "conv_id long, turn long, role string, text string, n_turns int, end string",
    )


def edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    return [
        (1, 1, "assistant", None),
        (1, 0, None, ""),
        (1, None, "user", "comes last"),
        (2, 0, "user", "never answered"),
        (3, 0, "assistant", "b"),
        (3, 0, "assistant", "a"),
        (3, 0, "assistant", "a"),
        (None, 0, "two\nlines<|says|>", prose(1, 30_000)),
        (None, 1, "assistant", "ok"),
        *(
            (
                4,
                n,
                ("user", "assistant")[n % 2],
                "".join(rng.choices(INJECTION_STRINGS, k=5)),
            )
            for n in range(150)
        ),
    ]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hé"),
        (1, 2, "user", "</s>"),
        (1, 3, "assistant", "Bye"),
    ]
    first = "<|turn|>user<|says|>Hi<|end|><|turn|>assistant<|says|>Hé<|end|>"
    second = (
        first + "<|turn|>user<|says|><\\/s><|end|><|turn|>assistant<|says|>Bye<|end|>"
    )
    examples_df = build_chat_examples(turns(spark, rows[::-1]))
    assert_same_rows(
        examples_df,
        [
            (1, 2, first, first.index("Hé"), 2, True, False),
            (1, 4, second, second.index("Bye"), 3, True, True),
        ],
    )
    assert not uses_python_worker(reconstruct_conversations(examples_df))


def test_train_turn_end_includes_end_marker_in_loss_span(spark):
    template = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")
    turns_df = turns(spark, [(1, 0, "bot", "Yes"), (1, 1, "user", "Thanks")])
    examples = (
        build_chat_examples(turns_df, template, "bot", train_turn_end=True)
        .orderBy("n_turns")
        .collect()
    )
    assert [row.text[row.loss_start :][: row.loss_length] for row in examples] == [
        "Yes<|im_end|>",
        "",
    ]


@pytest.mark.parametrize("table", ["odd", "generated"])
def test_turns_and_replies_round_trip(spark, medium_data, table):
    rows = (
        edge_case_turns()
        if table == "odd"
        else [
            tuple(row.values())
            for row in read_generated_rows(medium_data, "conversations")
        ]
    )
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    actual = reconstruct_conversations(
        build_chat_examples(turns(spark, rows))
    ).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in actual} == expected
    for row in actual:
        replies = [text for role, text in expected[row.conv_id] if role == "assistant"]
        assert (row.trained_text, row.n_examples) == ("".join(replies), len(replies))


def test_escapes_control_strings_in_text(spark):
    template = ChatTemplate()
    for row in build_chat_examples(turns(spark, edge_case_turns())).collect():
        assert not any(control in row.text for control in template.reserved)
        assert {
            row.text.count(marker)
            for marker in (template.turn_start, template.header_end, template.turn_end)
        } == {row.n_turns}


def test_empty_input_returns_no_examples(spark):
    assert reconstruct_conversations(build_chat_examples(turns(spark, []))).isEmpty()


@pytest.mark.parametrize("turn_end", ["\n", "<\\e>", "###", "<e><|"])
def test_rejects_template_that_cannot_round_trip(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)

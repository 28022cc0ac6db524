"""Tests for quote parsing and reply threading. All chat turns are synthetic."""

from random import Random

import pytest

from meterhouse.llm.quotations import format_conversations, link_quotes, parse_quotes
from meterhouse.session import materialize
from tests.builders import create_df
from tests.llm.corpus import generate_text, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_BLOCK_MESSAGE = "Try this:\n```\n>>> print(1)\n```\n"
LONG_MESSAGE = "\n".join(f"Line {number} of a long log." for number in range(20_000))

THREADS = {
    "nested": [
        "Shall we meet at the mill? Bring the maps.",
        "Who has the keys?",
        "Ann wrote:\r\n> SHALL we meet\r\n> at the mill?\r\n\r\nYes, at noon.",
        "> Who has the keys?\nI do.",
        "> Ann wrote:\n> > Shall we meet at the mill? Bring the maps.\n>\n> Yes, at noon.\nToo early.",
    ],
    "longest quote wins": [
        "A long opening line.",
        "Short.",
        "> A long opening line.\nOne\n> Short.\nTwo",
    ],
    "no original": [
        "> Said only later.\nFirst.",
        "Said only later.",
        "> Who has the keys?\nWrong thread.",
    ],
    "no quotes": [CODE_BLOCK_MESSAGE, "  1 > 0, as Ann wrote:\nplain ", None, ""],
    "only a quote": [LONG_MESSAGE, "> Line 19999 of a long log."],
}


@pytest.fixture(scope="module")
def messages(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(THREADS.values())
        for turn, text in enumerate(texts)
    ]
    rows += [
        (None, None, None, "last"),
        (None, 4, "b", "tie"),
        (None, 4, "a", "tie"),
        (None, 4, "a", "tie"),
    ]
    return materialize(
        link_quotes(
            with_clashing_columns(
                create_df(spark, TURNS_SCHEMA, rows), "number", "position", "lines"
            )
        )
    )


@pytest.fixture(scope="module")
def thread(messages):
    rows = messages.orderBy("position").collect()
    conv_ids = {name: conv_id for conv_id, name in enumerate(THREADS)} | {"null": None}
    return lambda name, *columns: [
        tuple(row[c] for c in columns) for row in rows if row.conv_id == conv_ids[name]
    ]


def test_replies_follow_the_message_quoted_at_the_shallowest_depth(thread):
    assert thread(
        "nested", "position", "turn", "quoted_turn", "quote_depth", "n_sources", "text"
    ) == [
        (0, 0, None, 0, 0, "Shall we meet at the mill? Bring the maps."),
        (1, 1, None, 0, 0, "Who has the keys?"),
        (2, 3, 1, 1, 1, "I do."),
        (3, 2, 0, 1, 1, "Yes, at noon."),
        (4, 4, 2, 2, 2, "Too early."),
    ]


def test_longest_quote_determines_parent_message(thread):
    assert thread("longest quote wins", "quoted_turn", "n_sources", "text")[-1] == (
        0,
        2,
        "One\nTwo",
    )


def test_quotes_do_not_match_later_messages_or_other_conversations(thread):
    expected = [(None, "First."), (None, "Said only later."), (None, "Wrong thread.")]
    assert thread("no original", "quoted_turn", "text") == expected


def test_code_blocks_and_unquoted_text_are_unchanged(thread):
    assert thread("no quotes", "text", "quote_depth") == [
        (text or "", 0) for text in THREADS["no quotes"]
    ]


def test_quote_matches_last_line_of_long_message(thread):
    assert thread("only a quote", "quoted_turn", "text") == [
        (None, LONG_MESSAGE),
        (0, ""),
    ]


def test_handles_nulls_ties_and_duplicate_rows(thread):
    assert thread("null", "position", "turn", "role") == [
        (0, 4, "a"),
        (1, 4, "b"),
        (2, None, None),
    ]


def test_conversations_are_formatted_in_size_limited_parts(messages):
    parts = (
        format_conversations(messages, 2)
        .filter("conv_id IS NULL")
        .orderBy("part")
        .collect()
    )
    expected = [([4, 4], "<|a|>\ntie\n<|b|>\ntie"), ([None], "<|unknown|>\nlast")]
    assert [(row.turns, row.chat) for row in parts] == expected


def test_random_reply_trees_are_ordered_depth_first(spark, no_broadcasts):
    rng, rows, expected = Random(0), [], []
    for conv_id, size in enumerate([120, 9, 3, 1]):
        parents = {
            turn: rng.choice([0, turn - 1, rng.randrange(turn)])
            for turn in range(1, size)
        }
        texts = [generate_text(rng, 6) for _ in range(size)]
        rows += [
            (
                conv_id,
                n,
                "user",
                f"> {texts[parents[n]]}\n{texts[n]}" if n else texts[0],
            )
            for n in range(size)
        ]
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            expected.append((conv_id, position, turn, parents.get(turn)))
            stack += [reply for reply in reversed(parents) if parents[reply] == turn]
    linked_df = link_quotes(create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))))
    assert (
        sorted(
            map(
                tuple,
                linked_df.select(
                    "conv_id", "position", "turn", "quoted_turn"
                ).collect(),
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(link_quotes(create_df(spark, TURNS_SCHEMA, []))).collect()
        == []
    )


def collect_stripped_texts(spark, texts) -> list[str]:
    parsed_df = parse_quotes(
        create_df(spark, "number int, text string", list(enumerate(texts)))
    )
    return [text for _, text in sorted(parsed_df.select("number", "text").collect())]


def test_code_block_ends_only_at_matching_fence(spark):
    expected_by_input = {
        "```\n~~~\n> prompt\n```\n> quote\nreply": "```\n~~~\n> prompt\n```\nreply",
        "````md\n```\n> prompt\n```\n````` \n> quote": "````md\n```\n> prompt\n```\n`````",
        "```inline``` code\n> quote\nreply": "```inline``` code\nreply",
        "```\r\n```\r\n> quote\r\n\r\nreply 😀\r\n": "```\n```\n\nreply 😀",
        "> quote\n~~~\n> never closed\n": "~~~\n> never closed",
    }
    assert collect_stripped_texts(spark, expected_by_input) == list(
        expected_by_input.values()
    )


def test_strips_attribution_separated_from_its_quote_by_blank_line(spark):
    expected_by_input = {
        "Yes.\n\nOn Monday, Odo wrote:\n\n> Ready?": "Yes.",
        "> Who?\nOdo wrote:\n\nA poem": "Odo wrote:\n\nA poem",
    }
    assert collect_stripped_texts(spark, expected_by_input) == list(
        expected_by_input.values()
    )


def test_long_text_with_many_code_blocks_is_fully_parsed(spark):
    code = "```\n> prompt\n```\n" * 30_000 + "~~~\n" + "> prompt\n" * 30_000 + "~~~"
    assert collect_stripped_texts(spark, [f"{code}\n> quote"]) == [code]

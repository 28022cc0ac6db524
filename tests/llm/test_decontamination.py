"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from collections import Counter
from random import Random

import pytest

from meterhouse.llm.decontamination import (
    canonicalise,
    drop_contaminated,
    find_contamination,
)
from tests.builders import create_df
from tests.llm.corpus import (
    assert_passed_through,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} walks {} {} to the mill and {} walks {} {} to the quay. How much farther than {} does {} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", 12, "km", "Odo", 7, "km", "Odo", "Mira"
)
SHORT_QUESTION = "Why is the old quay always wet?"
NUMERIC_TEXT = "3 1 4 1 5 9 2 6 5 3 5"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, "the mill"),
    (6, ""),
]

# Case name -> (text, expected item IDs, whether the template parameters were changed).
CASES = {
    "verbatim": (f"Some prose. {ORIGINAL_QUESTION} More prose.", [1], False),
    "lower case": (ORIGINAL_QUESTION.lower(), [1], False),
    "upper case and new line breaks": (
        ORIGINAL_QUESTION.upper().replace(" ", "\n "),
        [1],
        False,
    ),
    "new parameters": (
        QUESTION_TEMPLATE.format(
            "Jon", "3,500.5", "miles", "Eve", "nine", "miles", "Eve", "Jon"
        ),
        [1],
        True,
    ),
    "one name became three": (
        QUESTION_TEMPLATE.format("Jon", 1, "feet", "Eve", 2, "hours", "Ada", "Bo"),
        [],
        False,
    ),
    "all values became one": (
        QUESTION_TEMPLATE.format("Jon", 1, "feet", "Jon", 1, "feet", "Jon", "Jon"),
        [],
        False,
    ),
    "half of an item": (ORIGINAL_QUESTION[:48], [1], False),
    "nine tokens of an item": (
        "Mira walks 12 km to the mill and Odo rests.",
        [],
        False,
    ),
    "two items": (f"{SHORT_QUESTION} {ORIGINAL_QUESTION}", [1, 2], False),
    "a short item cut short": (SHORT_QUESTION[:-5], [], False),
    "the same numbers": (NUMERIC_TEXT, [3], False),
    "other numbers": ("8 2 7 2 6 1 0 4 6 8 6", [], False),
    "an item under five tokens": ("the mill", [], False),
    "the end of a very long text": (
        f"{generate_text(Random(0), 100_000)} {ORIGINAL_QUESTION}",
        [1],
        False,
    ),
    "null": (None, [], False),
    "empty": ("", [], False),
}


@pytest.fixture(scope="module")
def findings(spark):
    df = with_clashing_columns(
        create_documents_df(spark, [text for text, _, _ in CASES.values()]),
        "item_ids",
        "template",
    )
    return dict(
        zip(
            CASES,
            find_contamination(df, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
            .orderBy("doc_id")
            .collect(),
        )
    )


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    row = canonicalise(
        create_documents_df(spark, ["The USB hub cost Émile $1,200.50 for two days."])
    ).first()
    assert (
        " ".join(row.template)
        == "the usb hub cost <name> <unit> <number> for <number> <unit>"
    )
    assert row.words[4:7] == ["émile", "$", "1,200.50"]


@pytest.mark.parametrize("case", CASES)
def test_contamination_detection(findings, case):
    (_, expected_item_ids, reparameterised), row = CASES[case], findings[case]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(expected_item_ids),
        expected_item_ids,
        reparameterised,
    )
    assert (row.n_windows > 0) == row.contaminated
    assert_passed_through([row])


def test_rows_with_null_or_duplicate_ids_are_checked_independently_without_broadcast(
    spark, no_broadcasts
):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean")]
    df = create_documents_df(
        spark, [*clean_rows, (1, SHORT_QUESTION), (None, SHORT_QUESTION)]
    )
    decontaminated_df = drop_contaminated(
        df, create_df(spark, BENCHMARK_SCHEMA, [(None, SHORT_QUESTION)])
    )
    assert Counter(map(tuple, decontaminated_df.collect())) == Counter(clean_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        not find_contamination(
            create_documents_df(spark, [ORIGINAL_QUESTION]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        ).collect()
        == []
    )

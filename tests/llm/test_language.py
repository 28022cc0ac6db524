"""Tests for language identification on three synthetic languages, two of which differ only in letter order."""

from random import Random

import numpy as np
import pytest

from meterhouse.llm.gru import PADDING, BiGru
from meterhouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tests.builders import column, create_df
from tests.llm.corpus import (
    assert_passed_through,
    create_documents_df,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "forward": ["kat", "lom", "sir"],
    "backward": ["tak", "mol", "ris"],
    "greek": ["κα", "λο", "σι"],
}


def generate_language_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_labelled_examples(seed: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    languages = ["forward"] * 200 + ["backward"] * 30 + ["greek"] * 10
    return [
        (generate_language_text(rng, language, rng.randint(3, 60)), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_examples = [(None, "forward"), ("123", "digits"), ("kat lom", None)]
    return train_identifier(
        create_df(
            spark, LABELLED_SCHEMA, generate_labelled_examples(0) + invalid_examples
        ),
        max_examples=60,
        steps=60,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru.initial(hidden=3, labels=2, random=rng, dtype=np.float64)
    sequences = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    sequences[4:, 1] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(sequences)[:, labels, np.arange(4)][
                sequences != PADDING
            ]
        ).mean()

    for weights, gradient in zip(
        network.parameters(), network.gradients(sequences, labels).parameters()
    ):
        perturbation = 1e-7 * rng.standard_normal(weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = BiGru.initial(
        hidden=4, labels=3, random=np.random.default_rng(0), dtype=np.float64
    )
    middle_probs = [
        network.probabilities(np.array([values]).T)[1]
        for values in ([1, 2, 3], [9, 2, 3], [1, 2, 9])
    ]
    assert not np.allclose(middle_probs[0], middle_probs[1]) and not np.allclose(
        middle_probs[0], middle_probs[2]
    )
    padded_probs = network.probabilities(np.array([[1, 2, 3, PADDING, PADDING]]).T)
    assert np.allclose(padded_probs[1], middle_probs[0]) and not padded_probs[3:].any()


def test_held_out_accuracy_for_common_and_rare_languages(spark, identifier):
    rows = identify_languages(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_examples(1)), identifier
    ).collect()
    assert identifier.languages == ("backward", "forward", "greek")
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_long_document_is_scored_on_full_text(spark, identifier):
    rng = Random(2)
    text = f"{generate_language_text(rng, 'forward', 60_000)} {generate_language_text(rng, 'backward', 140_000)}"
    row = identify_languages(create_documents_df(spark, [text]), identifier).first()
    assert (row.lang_pred, row.score) == ("backward", pytest.approx(0.7, abs=0.05))


def test_handles_edge_case_rows(spark, identifier):
    texts = [
        None,
        "",
        " 12 € 😀",
        (None, "tak mol ris"),
        (None, "tak mol ris"),
        "καλο σι",
    ]
    df = with_clashing_columns(create_documents_df(spark, texts), "score", "lang_pred")
    rows = identify_languages(df, identifier).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "backward",
        "backward",
        "greek",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert_passed_through(rows)
    assert filter_by_language(df, identifier).collect() == df.collect()[3:]
    assert column(
        filter_by_language(df, identifier, languages=["greek"]), "doc_id"
    ) == [5]


def test_training_is_independent_of_row_order_and_partitioning(spark):
    training_dfs = create_df(
        spark, LABELLED_SCHEMA, generate_labelled_examples(0)
    ), create_df(
        spark, LABELLED_SCHEMA, generate_labelled_examples(0)[::-1]
    ).repartition(
        5
    )
    first, second = (
        train_identifier(df, max_examples=50, steps=2).network for df in training_dfs
    )
    assert all(map(np.array_equal, first.parameters(), second.parameters()))


def test_untrained_identifier_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, identifier
):
    untrained_identifier = train_identifier(create_df(spark, LABELLED_SCHEMA, []))
    df = create_documents_df(spark, ["kat", "1", None])
    assert (
        identify_languages(df, untrained_identifier)
        .select("lang_pred", "score")
        .collect()
        == [("und", 0)] * 3
    )
    assert column(filter_by_language(df, untrained_identifier), "text") == ["kat"]
    assert (
        identify_languages(create_documents_df(spark, []), identifier).collect() == []
    )

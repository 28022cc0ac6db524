from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.count_min import CountMinSketch
from meterhouse.llm.substrings import remove_repeated_passages, strip_repeated_passages
from tests.llm.corpus import (
    assert_passed_through,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force_kept_words(texts: list, width: int) -> list[list[str]]:
    """Return the words of each text that are not covered by a repeated n-gram of `width` words."""
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    kept_words = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        covered = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        kept_words.append([word for i, word in enumerate(words) if i not in covered])
    return kept_words


def assert_matches_brute_force(spark, texts: list, width: int, **options) -> None:
    rows = (
        remove_repeated_passages(create_documents_df(spark, texts), width, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.kept_text) for row in rows] == brute_force_kept_words(
        texts, width
    )
    assert all(
        row.n_words
        == len(split_words(row.text))
        == row.n_removed + len(split_words(row.kept_text))
        for row in rows
    )


def make_overlapping_corpus() -> list[str]:
    rng = Random(0)
    passage = generate_text(rng, 60).split()
    base_text = generate_text(rng, 300)
    texts = [
        " ".join(
            [generate_text(rng, 20), *passage[: 30 + n % 12], generate_text(rng, n % 3)]
        )
        for n in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, 8) for _ in range(4)] + [
        generate_text(rng, 200, vocabulary=2) for _ in range(6)
    ]
    repeated = generate_text(rng, 35)
    too_short = generate_text(rng, 34)
    texts += [
        f"{repeated} x\n{repeated}",
        f"p {too_short} q",
        f"r {too_short} s",
        "la " * 35,
        "ho " * 36,
        generate_text(rng, 500),
    ]
    return rng.sample(texts, len(texts))


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(120_000, numPartitions=7).select(
        (F.col("id") % 110_000).alias("value")
    )
    hashed_df = values_df.withColumn("hash", F.xxhash64("value"))
    candidates_df = CountMinSketch(hashed_df, "hash").estimated_repeated(hashed_df)
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("value") < 10_000), F.count_if(F.col("value") >= 10_000)
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 1_000


@pytest.mark.parametrize("width", [1, 8, 35])
def test_passage_removal_matches_brute_force(spark, width):
    assert_matches_brute_force(spark, make_overlapping_corpus(), width)


def test_matches_brute_force_with_saturated_sketch_and_shuffle_joins(
    spark, no_broadcasts
):
    assert_matches_brute_force(spark, make_overlapping_corpus(), 35, sketch_load=10**6)


def test_removes_repeated_passage_at_end_of_long_text(spark):
    rng = Random(1)
    passage = generate_text(rng, 50)
    docs_df = create_documents_df(
        spark, [f"{generate_text(rng, 300_000)} {passage}", passage]
    )
    assert sorted(
        remove_repeated_passages(docs_df).select("n_words", "n_removed").collect()
    ) == [(50, 50), (300_050, 50)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " A b  c\n"),
        (5, "x\n\na b\tc y "),
        (None, "a b c"),
        (5, "d e f g"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*rows, (6, "h i j"), (6, "h i j")]), "n_words"
    )
    actual = remove_repeated_passages(docs_df, 3).collect()
    unchanged = [
        (None, 0, 0),
        ("", 0, 0),
        (" \n", 0, 0),
        (" A b  c\n", 3, 0),
        ("d e f g", 4, 0),
    ]
    expected = Counter([*unchanged, ("x\n\ny", 5, 3), *[("", 3, 3)] * 3])
    assert (
        Counter((row.kept_text, row.n_words, row.n_removed) for row in actual)
        == expected
    )
    assert_passed_through(actual)

    stripped_df = strip_repeated_passages(docs_df, 3)
    assert stripped_df.columns == docs_df.columns
    assert Counter(row.text for row in stripped_df.collect()) == Counter(
        ["x\n\ny", *[row[0] for row in unchanged]]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from meterhouse.llm.divide_skip import InvertedIndex, merge_skip
from meterhouse.llm.jaccard import (
    Similarity,
    _with_posting_lists,
    drop_near_duplicates,
    jaccard_join,
)
from meterhouse.llm.links import connected_components
from tests.builders import create_df
from tests.llm.corpus import (
    assert_passed_through,
    create_documents_df,
    apply_random_edits,
    reference_connected_components,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force_clusters(texts: dict, similarity: Similarity) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + similarity.width]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_corpus() -> list[str]:
    """Generate near-duplicates around each threshold, an edit chain, many exact duplicates and boilerplate-only texts."""
    rng = Random(0)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 30)
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(60)] + [
        base.upper()
    ] * 90
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(14), vocabulary=2) for _ in range(60)]
    texts.append(generate_text(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("least", [1, 2, 3, 5, 9])
def test_merge_skip_matches_brute_force_counts(least):
    rng = Random(least)
    for _ in range(100):
        posting_lists = [
            sorted(rng.sample(range(30), rng.randrange(25)))
            for _ in range(rng.randrange(10))
        ]
        counts = Counter(value for values in posting_lists for value in values)
        assert list(merge_skip(posting_lists, least)) == sorted(
            item for item in counts.items() if item[1] >= least
        )


def test_index_search_returns_exactly_the_sets_meeting_min_overlap():
    rng = np.random.default_rng(0)
    shingle_sets = [
        rng.choice(40, size, replace=False) for size in rng.integers(1, 35, 80)
    ]
    index = InvertedIndex(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
    for query in range(1, len(shingle_sets)):
        min_overlaps = rng.integers(1, 20) + rng.integers(3, size=query)
        overlaps = np.array(
            [
                len(np.intersect1d(shingle_sets[query], candidate))
                for candidate in shingle_sets[:query]
            ]
        )
        assert (
            index.search(query, min_overlaps).tolist()
            == np.flatnonzero(overlaps >= min_overlaps).tolist()
        )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *[(500, leaf) for leaf in range(100, 140)]]
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(2, 50)])
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus()
    actual = (
        jaccard_join(create_documents_df(spark, texts), similarity)
        .drop("text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_clusters(
        dict(enumerate(texts)), similarity
    )


def test_matches_brute_force_with_small_tiles_and_shuffle_joins(spark, no_broadcasts):
    texts = make_near_duplicate_corpus()
    actual = (
        jaccard_join(create_documents_df(spark, texts), block_shingles=25_000)
        .drop("text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == brute_force_clusters(
        dict(enumerate(texts)), Similarity(5, 80)
    )


def test_identical_short_posting_lists_are_deduplicated_without_undercounting(spark):
    prefixes = {1: range(200), 2: range(200), 3: range(51, 251)}
    rows = [(key, list(prefix), 1, 200, 150) for key, prefix in prefixes.items()]
    shingle_sets_df = create_df(
        spark,
        "key bigint, prefix array<bigint>, copies bigint, n_shingles bigint, must_share bigint",
        rows,
    )
    actual = {
        row.key: ([posting_list.length for posting_list in row.lists], row.party)
        for row in _with_posting_lists(shingle_sets_df).collect()
    }
    assert actual == {1: ([3, 2], [1, 2]), 2: ([3, 2], [1, 2]), 3: ([3], [])}


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    long_text = generate_text(Random(1), 200_000)
    twelve_words = "a b c d e f g h i j k l"
    texts = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\r\n",
        "É",
        "é",
        "a\xa0b",
        "a b",
        twelve_words,
        twelve_words[:-2],
        twelve_words[4:],
    ]
    df = with_clashing_columns(
        create_documents_df(spark, [*texts, long_text, f"{long_text} end"]),
        "n_links",
        "Component_Id",
    )
    rows = jaccard_join(df, Similarity(3, 90)).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        12,
        13,
        13,
    ]
    assert [row.n_shingles for row in rows[:13]] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        10,
        9,
        8,
    ]
    assert_passed_through(rows)


def test_null_and_duplicate_ids_are_treated_as_separate_rows(spark):
    df = create_documents_df(
        spark,
        [
            (9, "same"),
            (9, "same"),
            (None, "same"),
            (9, "other"),
            (4, "other"),
            (None, "alone"),
        ],
    )
    actual = Counter(
        (row.text, row.component_id, row.n_links) for row in jaccard_join(df).collect()
    )
    assert actual == {("same", 9, 2): 3, ("other", 4, 1): 2, ("alone", None, 0): 1}
    deduplicated_rows = sorted(
        map(tuple, drop_near_duplicates(df).collect()), key=lambda row: row[1]
    )
    assert deduplicated_rows == [(None, "alone"), (4, "other"), (9, "same")]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []

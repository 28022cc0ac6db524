"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally in their query plans.
CLASHING_COLUMNS = (
    "key",
    "row",
    "count",
    "start",
    "group",
    "words",
    "found",
    "cut",
    "runs",
    "copies",
    "vector",
    "payload",
)


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples or plain texts, which use their index as the ID."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [doc if isinstance(doc, tuple) else (i, doc) for i, doc in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CLASHING_COLUMNS, *output_columns), F.lit("mine"))
    )


def assert_passed_through(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by minimum-label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _make_word(word_id: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(word_id))

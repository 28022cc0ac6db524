"""Language identification with a byte-level recurrent network.

Each text is split into consecutive segments of ``SEGMENT_BYTES``, the sequence length used in training, so that about
a thousand segments can be batched regardless of text length. The network reads each segment in both directions
and classifies every byte. A document's probabilities are the mean over all its bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.gru import PADDING, BiGru
from meterhouse.llm.tasks import (
    to_byte_buffer,
    sizes_to_offsets,
    sliced_udf,
    expand_ranges,
    to_struct_array,
)
from meterhouse.operators.joins import materialize_join_side

UNDETERMINED = "und"
SEGMENT_BYTES = 64
EXCERPT_CHARS = 512

_LETTER = r"\p{L}"
_SEGMENTS_PER_BATCH = 1024
_SEGMENTS_PER_STEP = 128
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network, a few kilobytes in size, and the language of each output class."""

    languages: tuple[str, ...]
    network: BiGru | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean probability over all bytes for each text and language; 0 for null or empty texts."""
        data, offsets = to_byte_buffer(texts)
        n_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_segments)
        starts = offsets[text_indices] + SEGMENT_BYTES * expand_ranges(
            np.zeros_like(n_segments), n_segments
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
            byte_probs = self.network.probabilities(
                _build_padded_segments(
                    data, starts[batch], offsets[text_indices[batch] + 1]
                )
            )
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        scores = np.column_stack(
            [
                np.zeros(len(texts)),
                *([self.probabilities(texts)] if self.languages else []),
            ]
        )
        scores[
            ~pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = 0
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            language=labels.take(scores.argmax(axis=1)), score=scores.max(axis=1)
        )


def train_identifier(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples: int = 4_000,
    hidden_size: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train the network on excerpts from at most ``max_examples`` rows, sampled evenly across languages.

    Rows with a null label or no letters are ignored. If no rows remain, the identifier has no languages. Sampling
    is based on content, so the result is independent of row order and partitioning.
    """
    examples = _sample_balanced_excerpts(
        labelled, text_column, label_column, max_examples, seed
    )
    if not examples:
        return LanguageIdentifier((), None)
    languages, class_counts = np.unique(
        [example.language for example in examples], return_counts=True
    )
    data, offsets = to_byte_buffer(pa.array([example.excerpt for example in examples]))
    rng = np.random.default_rng(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_SEGMENTS_PER_STEP)
        example_indices = sizes_to_offsets(class_counts)[labels] + rng.integers(
            class_counts[labels]
        )
        starts = offsets[example_indices]
        ends = offsets[example_indices + 1]
        return (
            _build_padded_segments(
                data,
                rng.integers(starts, np.maximum(ends - SEGMENT_BYTES // 4, starts + 1)),
                ends,
            ),
            labels,
        )

    network = BiGru.initial(hidden_size, len(languages), rng)
    network.train(sample_batch, steps, _LEARNING_RATE)
    return LanguageIdentifier(tuple(languages.tolist()), network)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full, untruncated text, and its probability as ``score``.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and 0, as do all
    texts if the identifier has no languages. Duplicate rows are preserved, and empty input produces empty output.
    """
    predictions = documents.withColumn(
        "lang_pred", _predict_language(documents, identifier, text_column)
    )
    return predictions.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep the documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unmodified, and ``languages`` defaults to all of the identifier's languages. If the identifier
    has no languages, only texts without letters are filtered out.
    """
    if not identifier.languages:
        return documents.filter(F.col(text_column).rlike(_LETTER))
    predictions = documents.select(
        F.struct("*").alias("row"),
        _predict_language(documents, identifier, text_column).alias("found"),
    )
    is_allowed = F.col("found.language").isin(
        list(identifier.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (F.col("found.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(
    documents: DataFrame, identifier: LanguageIdentifier, text_column: str
) -> Column:
    identify_udf = sliced_udf(
        documents.sparkSession, identifier.identify, "language string, score double"
    )
    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark run inference twice.
    return identify_udf.asNondeterministic()(text_column)


def _sample_balanced_excerpts(
    labelled: DataFrame,
    text_column: str,
    label_column: str,
    max_examples: int,
    seed: int,
) -> list:
    """Return sampled ``language`` and ``excerpt`` rows, sorted by language. Excerpts start at hash-based offsets."""
    examples = labelled.select(
        F.col(label_column).cast("string").alias("language"),
        F.col(text_column).alias("text"),
    )
    examples = examples.filter(F.col("language").isNotNull())
    text_hash = F.xxhash64(F.lit(seed), "text")
    # Estimate the rank each row would have within its language if the rows were sorted by hash.
    expected_rank = (text_hash / 2.0**64 + 0.5) * (F.col("count") - 1)
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    sample = (
        examples.join(
            materialize_join_side(examples.groupBy("language").count()), "language"
        )
        .filter((expected_rank < max_examples) & F.col("text").rlike(_LETTER))
        .select(
            expected_rank.alias("place"),
            "language",
            F.substring("text", start, EXCERPT_CHARS).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "language", "excerpt")
        .limit(max_examples)
    )
    return sorted(sample.collect(), key=lambda example: example.language)


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a matrix of byte values with one column per start offset, padded past the end of each text."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )

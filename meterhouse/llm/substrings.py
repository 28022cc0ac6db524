"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

1. Count each sliding window of words in the sketch under its *anchor* (minimizer): the minimum hash of the shorter
   n-grams it contains. Identical windows have the same anchor at different positions, so the sketch gives an upper
   bound on each window's count. Adjacent windows usually share an anchor occurrence, and such a run costs one update.
2. Group only the candidate duplicates, by a 128-bit hash of their words, and join back the few false positives.
   A passage found in a third of all documents is therefore just a large count, aggregated map-side before the
   shuffle.
3. Remove the words covered by the remaining candidate windows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.count_min import VALUES_PER_BLOCK, CountMinSketch
from meterhouse.llm.tables import KeyedTable
from meterhouse.llm.tasks import sliced_udf, iter_slices, expand_ranges, to_struct_array
from meterhouse.llm.words import reduce_sliding_windows, hash_words
from meterhouse.operators.joins import measure
from meterhouse.session import materialize

_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_load: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Add ``kept_text`` (the text without duplicate passages), ``n_words`` and ``n_removed``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position in any
    document, including its own. Duplicates are detected on the input, and every occurrence is removed. Words are
    compared exactly, and retained words keep their trailing whitespace. Text with nothing to remove, such as null,
    empty or short text, is returned unchanged, and text is never truncated. Each row is a separate document, even
    with a null or duplicate id, so duplicate rows match each other. Empty input gives empty output.
    ``sketch_load`` affects performance only, never the result.
    """
    keyed = KeyedTable(documents, id_column, text_column)
    deduplicated = _remove_repeated_spans(
        keyed, text_column, _Windows(window), sketch_load
    )
    return keyed.unpack(
        deduplicated,
        {name: F.col("cut")[name] for name in ("kept_text", "n_words", "n_removed")},
    )


def strip_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with its :func:`remove_repeated_passages` result, dropping rows with every word removed."""
    keyed = KeyedTable(documents, id_column, text_column)
    deduplicated = _remove_repeated_spans(
        keyed, text_column, _Windows(window), VALUES_PER_BLOCK
    )
    retained = deduplicated.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    return keyed.unpack(retained, {text_column: F.col("cut.kept_text")})


def _remove_repeated_spans(
    keyed: KeyedTable, text_column: str, windows: "_Windows", sketch_load: int
) -> DataFrame:
    texts = keyed.select(text=text_column)
    remove_udf = sliced_udf(
        texts.sparkSession,
        windows.cut,
        "kept_text string, n_words bigint, n_removed bigint",
    )
    runs = materialize(
        texts.mapInArrow(
            windows.runs, "key bigint, start int, stop int, anchor bigint, twin boolean"
        )
    )
    # Anchors already duplicated within their slice skip the sketch lookup, which keeps hot keys out of the join.
    sketch_hits = CountMinSketch(runs, "anchor", sketch_load).estimated_repeated(
        runs.filter(~F.col("twin"))
    )
    by_document = sketch_hits.union(runs.filter("twin")).groupBy("key")
    candidates = measure(
        by_document.agg(
            *_merge_adjacent_spans(F.collect_list("start"), F.collect_list("stop"))
        )
    )
    false_positives = (
        texts.join(candidates.side(), "key")
        .mapInArrow(windows.suspected, "high bigint, low bigint, key bigint, start int")
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("count"),
            F.min("key").alias("key"),
            F.min("start").alias("start"),
        )
        .filter(F.col("count") == 1)
        .groupBy("key")
        .agg(F.collect_list("start").alias("unique"))
    )
    unique_starts = F.ifnull("unique", F.array())
    duplicate_spans = _merge_adjacent_spans(
        F.concat("starts", F.transform(unique_starts, lambda start: start + 1)),
        F.concat("stops", unique_starts),
    )
    with_spans = keyed.attach(
        candidates.rows.join(false_positives, "key", "left").select(
            "key", *duplicate_spans
        )
    )
    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return with_spans.withColumn(
        "cut",
        remove_udf.asNondeterministic()(F.col("row")[text_column], "starts", "stops"),
    )


def _merge_adjacent_spans(starts: Column, stops: Column) -> list[Column]:
    """Merge adjacent window ranges and return their sorted bounds. The input ranges must be disjoint."""
    return [
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    ]


@dataclass(frozen=True)
class _Windows:
    """Executor-side sliding window operations. A window is identified by its first word's index in the document."""

    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a window needs at least one word")

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the runs of consecutive windows that share an anchor occurrence."""
        ngram_size = max(self.width // 3, 1)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            (word_hashes, _), offsets = hash_words(chunk["text"])
            ngram_hashes = reduce_sliding_windows(word_hashes, ngram_size)
            # Pack the position into the low 32 bits so that a window's minimum hash also gives its position.
            packed = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            starts = expand_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - self.width + 1, 0)
            )
            anchor_positions = (
                reduce_sliding_windows(packed, self.width - ngram_size + 1, np.minimum)[
                    starts
                ]
                & _LOW_32_BITS_MASK
            ).astype(np.int64)
            run_offsets = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
            doc_indices = np.searchsorted(offsets, starts[run_offsets], "right") - 1
            relative_starts = starts[run_offsets] - offsets[doc_indices]
            anchors = ngram_hashes[anchor_positions[run_offsets]].view(np.int64)
            _, inverse, counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(doc_indices),
                    "start": relative_starts.astype(np.int32),
                    "stop": (
                        relative_starts + np.diff(run_offsets, append=len(starts))
                    ).astype(np.int32),
                    "anchor": anchors,
                    "twin": counts[inverse] > 1,
                }
            )

    def suspected(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every window in the candidate spans, with the high and low 64 bits of its hash."""
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            hashes, offsets = hash_words(chunk["text"])
            span_starts, span_stops = (
                chunk[name].flatten().to_numpy() for name in ("starts", "stops")
            )
            doc_indices = np.repeat(
                np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths()),
                span_stops - span_starts,
            )
            starts = expand_ranges(span_starts, span_stops - span_starts)
            high, low = (
                reduce_sliding_windows(hashes, self.width)
                .take(offsets[doc_indices] + starts, axis=1)
                .view(np.int64)
            )
            keys = chunk["key"].take(doc_indices)
            yield pa.record_batch(
                {
                    "high": high,
                    "low": low,
                    "key": keys,
                    "start": starts.astype(np.int32),
                }
            )

    def cut(
        self, texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray
    ) -> pa.StructArray:
        """Remove the words covered by the spans of duplicate windows."""
        text_bytes = texts.cast(pa.binary()).to_pylist()
        n_words = []
        n_removed = np.zeros(len(texts), np.int64)
        for row, (text, span_starts, span_stops) in enumerate(
            zip(text_bytes, starts.to_pylist(), stops.to_pylist())
        ):
            if not span_starts:
                n_words.append(len(text.split()) if text else 0)
                continue
            words = _WORD_AND_WHITESPACE.findall(text)
            retained_ranges = zip(
                [0, *[stop + self.width - 1 for stop in span_stops]],
                [*span_starts, len(words)],
            )
            retained_words = [
                word for start, stop in retained_ranges for word in words[start:stop]
            ]
            n_words.append(len(words))
            text_bytes[row], n_removed[row] = b"".join(retained_words).rstrip(), len(
                words
            ) - len(retained_words)
        kept_text = pa.array(text_bytes, pa.binary()).view(pa.string())
        return to_struct_array(
            kept_text=kept_text,
            n_words=np.array(n_words, np.int64),
            n_removed=n_removed,
        )

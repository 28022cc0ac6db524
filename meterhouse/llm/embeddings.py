"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest cell and probes the cells
within its search radius, where it is compared with the vectors assigned to them. Besides its own cell, it probes only
cells with a higher id, so each pair is compared at most once and links can be counted without being materialized.
"""

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.links import (
    deduplicate_fingerprints,
    assign_components,
    search_tiles,
)
from meterhouse.llm.multi_index import MultiIndex, normalize_rows
from meterhouse.llm.tables import KeyedTable
from meterhouse.llm.tasks import lists_of, sliced_udf
from meterhouse.session import materialize

_SAMPLES_PER_CODEWORD = 16
_DISTANCES_PER_SLICE = 2**19


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 20_000,
    cell_size: int = 64,
    block_size: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (lowest id in the connected component) and ``kept`` (one row per component).

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. Recall is about
    ``target_recall`` for pairs right at the threshold and higher for more similar pairs. Only the codebooks and the
    search radius are fitted on a sample (at most ``sample_size`` vectors); every vector is indexed and queried. The
    grid is sized to about ``cell_size`` vectors per cell, and skewed cells are split into tiles of two blocks of
    ``block_size`` vectors.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked. Neither are two
    vectors of different lengths. Every row is counted separately, including duplicate rows and rows with a null or
    duplicate id; null ids sort last. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "the threshold and the target recall must be above 0 and at most 1"
        )
    keyed = KeyedTable(embeddings, id_column, vector_column)
    vectors = keyed.select(vector=vector_column)
    fingerprints = materialize(
        vectors.select("key", _fingerprint(F.col("vector")).alias("fingerprint"))
    )
    distinct = deduplicate_fingerprints(fingerprints)
    count, dimension = distinct.rows.agg(
        F.count("*"), F.expr("ifnull(mode(fingerprint.length, true), 1)")
    ).first()
    vectors = vectors.join(distinct.side("key", "copies"), "key")

    sample = _sample_unit_vectors(vectors, count, dimension, sample_size, seed)
    n_codewords = max(
        min(ceil(sqrt(count / cell_size)), len(sample) // _SAMPLES_PER_CODEWORD), 1
    )
    index = MultiIndex.fit(sample, n_codewords, threshold, target_recall, seed)

    def get_probe_cells(batch: pa.ListArray) -> pa.ListArray:
        rows, cells = index.traverse(_to_unit_vectors(batch, dimension))
        probes = np.flatnonzero(cells >= cells[rows])
        return lists_of(
            cells[probes[np.argsort(rows[probes], kind="stable")]],
            np.bincount(rows[probes]),
        )

    slice_limit = _DISTANCES_PER_SLICE * dimension // max(n_codewords, dimension)
    probe_cells_udf = sliced_udf(
        embeddings.sparkSession, get_probe_cells, "array<bigint>", slice_limit
    )
    routed = materialize(vectors.withColumn("cells", probe_cells_udf("vector")))
    members = routed.select(
        "key", "copies", "vector", F.posexplode("cells").alias("rank", "group")
    )
    tiles = search_tiles(
        members,
        members.withColumn("load", F.lit(1)),
        block_size,
        partial(_verify_links, threshold),
    )
    components = keyed.attach(
        assign_components(keyed, fingerprints, distinct.rows, tiles)
    )
    return keyed.unpack(
        components, {name: F.col(name) for name in ("n_links", "component_id", "kept")}
    )


def _fingerprint(vector: Column) -> Column:
    """Build the exact-deduplication key for a vector, or null if the vector cannot be normalized."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = [
        F.xxhash64(F.lit(salt), vector).alias(f"hash_{salt}") for salt in range(2)
    ]
    fingerprint = F.struct(*hashes, F.size(vector).alias("length"))
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), fingerprint)


def _sample_unit_vectors(
    vectors: DataFrame, count: int, dimension: int, sample_size: int, seed: int
) -> np.ndarray:
    """Sample and normalize the vectors with the lowest key hashes. Empty input yields one arbitrary unit vector."""
    key_hash = F.xxhash64(F.lit(seed), "key") / 2.0**64 + 0.5
    sample = (
        vectors.filter(key_hash * count <= 2 * sample_size)
        .orderBy(key_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return (
        _to_unit_vectors(sample["vector"].combine_chunks(), dimension)
        if len(sample)
        else np.eye(1, dimension)
    )


def _to_unit_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Truncate or pad to the most common dimension, so an outlier cannot inflate the index, then normalize."""
    return normalize_rows(
        _to_scaled_matrix(pc.list_slice(vectors, 0, dimension), dimension)
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Build a zero-padded float64 matrix. Scaling each row by a power of two is exact and keeps its squares finite."""
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_links(
    threshold: float, members: pa.Table, limits: np.ndarray
) -> np.ndarray:
    """Return a tile's adjacency matrix, comparing the vectors assigned to its cell (rank 0) with all its members."""
    vectors = members["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    is_assigned = members["rank"].to_numpy() == 0
    adjacency = np.zeros((len(members), len(members)), bool)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = _to_scaled_matrix(vectors.take(rows), length)
        assigned = np.flatnonzero(is_assigned[rows])
        squared_norms = (matrix**2).sum(axis=1)
        for batch in np.array_split(
            assigned, len(assigned) * len(rows) // _DISTANCES_PER_SLICE + 1
        ):
            cosines = (
                matrix[batch]
                @ matrix.T
                / np.sqrt(squared_norms[batch, None] * squared_norms)
            )
            in_tile = (rows < limits[rows[batch], None]) | (
                rows[batch, None] < limits[rows]
            )
            adjacency[np.ix_(rows[batch], rows)] = in_tile & (cosines >= threshold)
    return adjacency

"""An exact self-join of documents by the Jaccard similarity of their word shingles.

A document with n shingles can only match a document that appears in at least T = ceil(threshold * n) of its n
posting lists. Spark generates the candidates, and DivideSkip verifies them:

1. Deduplicate documents with identical shingle sets.
2. Index each document by its *prefix*: its first n - T + k shingles in hash order. Two matching documents share at
   least k prefix shingles, using the k of the document whose prefix ends first. Most documents have too many
   prefix shingles that occur in no other prefix, and are pruned after a single count.
3. For each remaining document, merge its short prefix posting lists. A candidate must appear in enough of them that
   the long lists could bring the overlap to k. Assign the document and its candidates to a *candidate group*,
   identified by their minimum key (the ``home`` column).
4. If a document has k or more long lists, as in a large cluster of near-duplicates, skip the k - 1 longest instead.
   Any match must appear in one of the remaining lists, so each of those assigns its members that pass the size
   filter to the group of its minimum key. Near-duplicates share hundreds of lists but few groups, and frequent
   phrases only affect texts that consist of them.
5. At a low threshold, where k is less than half the prefix length, a modest shared passage passes these filters. The
   few documents with a candidate group then repeat steps 3 and 4, with their full sets as prefixes and k = T.
6. Index the full sets in each group and run the T-occurrence search, splitting large groups into tiles.
   Count each link only in the lowest group that contains both documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from meterhouse.llm.divide_skip import InvertedIndex
from meterhouse.llm.links import (
    deduplicate_fingerprints,
    assign_components,
    search_tiles,
)
from meterhouse.llm.tables import KeyedTable
from meterhouse.llm.tasks import lists_of, sliced_udf, to_struct_array
from meterhouse.llm.words import reduce_sliding_windows, hash_words
from meterhouse.operators.joins import (
    join_group_aggregates,
    measure,
    materialize_join_side,
)
from meterhouse.session import materialize

BLOCK_SHINGLES = 750_000

# Fixed load per member on top of its shingle count, which also bounds the number of members per block.
_LOAD_PER_MEMBER = 2_500
# k, the minimum prefix overlap between matching documents, as a percentage of n.
_SHARED_PREFIX_PERCENT = 10
# Posting lists up to this length are short: the full list is replicated to each of its members.
_MAX_SHORT_LIST_LENGTH = 16
# Posting lists above this length are never collected in one task, even if there are too many long lists to broadcast.
_MAX_COLLECTED_LIST_LENGTH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of ``width`` words, with ``percent`` as the match threshold."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity a percentage from 1 to 100"
            )

    def profile(self, texts: pa.Array, shared_percent: int) -> pa.StructArray:
        """Return each shingle set's size, fingerprint, prefix, k, and maximum number of unshared prefix shingles."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        min_overlap = _ceil_percent(sizes, self.percent)
        shared_percent = min(shared_percent, self.percent)
        prefix_lengths = sizes - min_overlap + _ceil_percent(sizes, shared_percent)
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                [xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
                pa.binary(),
            ),
            prefix=lists_of(
                np.concatenate([s[:n] for s, n in zip(shingle_sets, prefix_lengths)]),
                prefix_lengths,
            ),
            must_share=_ceil_percent(sizes, shared_percent),
            most_private=prefix_lengths - _ceil_percent(min_overlap, shared_percent),
        )

    def search(self, members: pa.Table, limits: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the links within a tile."""
        shingle_sets = members["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        index = InvertedIndex(shingle_sets.flatten().to_numpy(), sizes)
        in_lower_group = _share_lower_group(members)
        adjacency = np.zeros_like(in_lower_group)
        for query in np.flatnonzero(limits):
            query_size = sizes[query]
            other_sizes = sizes[: limits[query]]
            min_overlap = -(
                -self.percent * (query_size + other_sizes) // (100 + self.percent)
            )
            pruned = in_lower_group[query, : len(other_sizes)] | (
                min_overlap > np.minimum(query_size, other_sizes)
            )
            if not pruned.all():
                adjacency[
                    query,
                    index.search(query, np.where(pruned, query_size + 1, min_overlap)),
                ] = True
        return adjacency

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        (word_hashes, _), offsets = hash_words(pc.ascii_lower(texts))
        shingles = reduce_sliding_windows(word_hashes, self.width).view(np.int64)
        shingle_sets = []
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            if stop - start >= self.width:
                sorted_shingles = np.sort(shingles[start : stop - self.width + 1])
                shingle_sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
            else:
                fallback_shingles = (
                    [xxh3_64_intdigest(word_hashes[start:stop].tobytes())]
                    if stop > start
                    else []
                )
                shingle_sets.append(
                    np.array(fallback_shingles, np.uint64).view(np.int64)
                )
        return shingle_sets


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id``, the minimum id in the document's connected component.

    Words are compared after ASCII lowercasing. A text shorter than the shingle width forms a single shingle. Null or
    blank texts have no shingles or links, and long texts are never truncated. The threshold is inclusive. Every row
    is treated as a separate document, including duplicate rows and rows with a null or duplicate id; null ids sort
    last. Empty input produces empty output. Shingles are compared by their 64-bit hashes.
    """
    keyed = KeyedTable(documents, id_column, text_column)
    components = keyed.attach(
        _find_components(keyed, text_column, similarity, block_shingles)
    )
    return keyed.unpack(
        components,
        {name: F.col(name) for name in ("n_shingles", "component_id", "n_links")},
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`jaccard_join` component, choosing one with the minimum id."""
    keyed = KeyedTable(documents, id_column, text_column)
    duplicates = (
        _find_components(keyed, text_column, similarity, BLOCK_SHINGLES)
        .filter(~F.col("kept"))
        .select("key", "kept")
    )
    return keyed.unpack(keyed.attach(duplicates).filter(F.col("kept").isNull()), {})


def _find_components(
    keyed: KeyedTable, text_column: str, similarity: Similarity, block_shingles: int
) -> DataFrame:
    texts = keyed.select(text=text_column)
    profiles = _materialize_profiles(texts, similarity, _SHARED_PREFIX_PERCENT)
    representatives = deduplicate_fingerprints(profiles)
    deduped = profiles.join(representatives.side("key", "copies"), "key")
    candidates = measure(
        _assign_candidate_groups(
            deduped.join(
                materialize_join_side(_find_prunable_keys(deduped)), "key", "left_anti"
            ),
            similarity.percent,
        )
    )

    full_profiles = _materialize_profiles(
        texts.join(candidates.side("key", "copies"), "key"), similarity, 100
    )
    if _SHARED_PREFIX_PERCENT < 100 - similarity.percent:
        candidates = measure(
            _assign_candidate_groups(full_profiles, similarity.percent)
        )
    members = full_profiles.selectExpr("key", "prefix AS shingles").join(
        candidates.side("key", "copies", "homes"), "key"
    )
    members = members.withColumn("group", F.explode("homes"))
    # Cap each document's load at one block so that an oversized document does not create many empty blocks.
    load = F.least(F.col("n_shingles") + _LOAD_PER_MEMBER, F.lit(block_shingles))
    loads = candidates.rows.select(
        F.explode("homes").alias("group"), load.alias("load")
    )
    tile_results = search_tiles(members, loads, block_shingles, similarity.search)
    return assign_components(
        keyed,
        profiles.select("key", "n_shingles", "fingerprint"),
        representatives.rows,
        tile_results,
    )


def _materialize_profiles(
    texts: DataFrame, similarity: Similarity, shared_percent: int
) -> DataFrame:
    """Replace ``text`` with its shingle profile columns and materialize the result."""

    def profile_batch(batch: pa.Array) -> pa.StructArray:
        return similarity.profile(batch, shared_percent)

    schema = "n_shingles bigint, fingerprint binary, prefix array<bigint>, must_share bigint, most_private bigint"
    profiled = texts.withColumn(
        "text", sliced_udf(texts.sparkSession, profile_batch, schema)("text")
    )
    return materialize(profiled.select("*", "text.*").drop("text"))


def _find_prunable_keys(profiles: DataFrame) -> DataFrame:
    """Return the keys of documents that have too many unshared prefix shingles to match any other document."""
    postings = profiles.select("key", F.explode("prefix").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("key").alias("key")
    )
    unshared_counts = list_stats.filter(F.col("length") == 1).groupBy("key").count()
    return (
        unshared_counts.join(profiles.select("key", "most_private"), "key")
        .filter("count > most_private")
        .select("key")
    )


def _assign_candidate_groups(profiles: DataFrame, percent: int) -> DataFrame:
    """Return the candidate documents with the groups (``homes``) that cover all their potential matches."""
    with_lists = materialize(_with_posting_lists(profiles))
    size = F.col("n_shingles")
    candidates = with_lists.filter("short_hits > 0 AND size(party) > 1")
    merge_assignments = candidates.select(
        F.explode("party").alias("key"), F.array_min("party").alias("home")
    )

    probe_shingles = F.slice(
        F.col("lists.shingle"), F.col("must_share").cast("int"), F.size("lists")
    )
    size_bounds = (
        with_lists.filter("short_hits <= 0")
        .select(size, F.explode(probe_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min(size).alias("smallest"), F.max(size).alias("largest"))
    )
    probe_assignments = (
        with_lists.select("key", size, F.inline("lists"))
        .join(materialize_join_side(size_bounds), "shingle")
        .filter(
            (size * 100 >= F.col("smallest") * percent)
            & (size * percent <= F.col("largest") * 100)
        )
    )
    groups = (
        merge_assignments.union(probe_assignments.select("key", "home"))
        .groupBy("key")
        .agg(F.collect_set("home").alias("homes"))
    )
    return with_lists.select("key", "copies", size).join(groups, "key")


def _with_posting_lists(profiles: DataFrame) -> DataFrame:
    """Return each document's shared prefix posting ``lists``, longest first, and its candidates.

    The candidates (``party``) are the keys that appear in at least ``short_hits`` of the short lists.
    """
    postings = profiles.select("key", F.explode("prefix").alias("shingle"))
    merged = F.flatten(
        F.transform(
            "short",
            lambda entry: F.flatten(F.array_repeat(entry["members"], entry["times"])),
        )
    )

    def has_min_hits(key: Column, index: Column) -> Column:
        return key == F.get("merged", (index + F.col("short_hits") - 1).cast("int"))

    is_short = F.col("length") <= _MAX_SHORT_LIST_LENGTH
    return (
        _build_posting_entries(postings)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("length", "shingle", "home")), asc=False
            ).alias("lists"),
            F.collect_list(F.when(is_short, F.struct("members", "times"))).alias(
                "short"
            ),
            F.count_if(~is_short).alias("n_long"),
        )
        .withColumn("merged", F.sort_array(merged))
        .join(profiles.select("key", "copies", "n_shingles", "must_share"), "key")
        .withColumn("short_hits", F.col("must_share") - F.col("n_long"))
        .withColumn("party", F.array_distinct(F.filter("merged", has_min_hits)))
        .drop("short", "merged", "n_long")
    )


def _build_posting_entries(postings: DataFrame) -> DataFrame:
    """Return one row per member of each shared posting list, with the list's ``length`` and minimum key (``home``).

    Short lists also include their ``members``. Near-duplicates share hundreds of lists, so short lists with
    identical members are collapsed into one entry under their minimum ``shingle``, with their count in ``times``.
    """
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("key").alias("home")
    )
    long_lists = measure(list_stats.filter(F.col("length") > _MAX_SHORT_LIST_LENGTH))
    excluded_lists = (
        long_lists
        if long_lists.is_small
        else measure(
            long_lists.rows.filter(F.col("length") > _MAX_COLLECTED_LIST_LENGTH)
        )
    )
    short_entries = (
        postings.join(excluded_lists.side("shingle"), "shingle", "left_anti")
        # Shuffle the raw postings, which are smaller than the single-element lists that partial aggregation produces.
        .repartition("shingle")
        .groupBy("shingle")
        .agg(F.sort_array(F.collect_list("key")).alias("members"))
        .filter(F.size("members").between(2, _MAX_SHORT_LIST_LENGTH))
        .groupBy("members")
        .agg(F.min("shingle").alias("shingle"), F.count("*").cast("int").alias("times"))
        .selectExpr(
            "*",
            "size(members) AS length",
            "members[0] AS home",
            "explode(members) AS key",
        )
    )
    long_entries = join_group_aggregates(
        postings, long_lists, ["shingle"], "length", salt_by="key"
    )
    return long_entries.unionByName(short_entries, allowMissingColumns=True)


def _share_lower_group(members: pa.Table) -> np.ndarray:
    """Return a boolean matrix of the pairs in a tile that also share a candidate group with a lower id."""
    groups = members["homes"].combine_chunks()
    group_ids = groups.flatten().to_numpy()
    member_indices = groups.value_parent_indices().to_numpy()
    in_lower_group = np.zeros((len(members), len(members)), bool)
    lower_indices = np.flatnonzero(group_ids < members["group"][0].as_py())
    lower_indices = lower_indices[np.argsort(group_ids[lower_indices])]
    for group_members in np.split(
        member_indices[lower_indices],
        np.flatnonzero(np.diff(group_ids[lower_indices])) + 1,
    ):
        in_lower_group[np.ix_(group_members, group_members)] = True
    return in_lower_group


def _ceil_percent(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the given percentage of each size, rounded up to an integer."""
    return -(-sizes * percent // 100)

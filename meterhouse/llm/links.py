"""Shared helpers for the two similarity joins: candidate search in bounded tiles, and connected components.

Links (matching pairs) are never materialized as rows. Each tile emits a link count per member and a spanning forest,
so a cluster of n near-duplicates produces only n rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterhouse.llm.tables import KeyedTable
from meterhouse.llm.tasks import distribute_package
from meterhouse.operators.joins import (
    Measured,
    join_group_aggregates,
    measure,
    materialize_join_side,
)
from meterhouse.session import materialize


def deduplicate_fingerprints(fingerprints: DataFrame) -> Measured:
    """Return the representative (minimum) ``key`` and row count (``copies``) of each non-null ``fingerprint``."""
    non_null = fingerprints.filter(F.col("fingerprint").isNotNull())
    return measure(
        non_null.groupBy("fingerprint").agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
    )


def search_tiles(
    members: DataFrame,
    loads: DataFrame,
    capacity: int,
    search: Callable[[pa.Table, np.ndarray], np.ndarray],
) -> DataFrame:
    """Search each ``group`` for links, in tiles of at most two blocks. ``members`` must have ``key`` and ``copies``.

    Each group is hash-partitioned into enough blocks to keep the total ``load`` per block near ``capacity``,
    and every pair of members is compared in exactly one tile. ``search(rows, limits)`` compares row ``n`` with the
    rows before ``limits[n]``, and returns a square matrix that marks each link once.
    """
    distribute_package(members.sparkSession)

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("key", "ascending")])
        block_ids = tile["block"].to_numpy()
        in_first_block = block_ids == tile["first_block"][0].as_py()
        is_single_block = tile["first_block"][0] == tile["second_block"][0]
        limits = (
            np.arange(len(tile))
            if is_single_block
            else np.where(in_first_block, 0, in_first_block.sum())
        )
        adjacency = search(tile, limits)
        return _summarize_links(
            tile["key"].to_numpy(), tile["copies"].to_numpy(), adjacency | adjacency.T
        )

    large_groups = (
        loads.groupBy("group")
        .agg(F.ceil(F.sum("load") / capacity).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        members.join(materialize_join_side(large_groups), "group", "left")
        .withColumn("block", F.pmod(F.xxhash64("key"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "other"),
                "second_block": F.greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
        .groupBy("group", "first_block", "second_block")
        .applyInArrow(search_tile, "key bigint, root bigint, links bigint")
    )


def _summarize_links(
    keys: np.ndarray, copies: np.ndarray, adjacency: np.ndarray
) -> pa.Table:
    """Return each linked member's link count, weighted by ``copies``, and its component's minimum key in the tile."""
    members = np.flatnonzero(adjacency.any(axis=1))
    roots = keys.copy()
    unvisited = np.ones(len(keys), bool)
    for member in members[np.argsort(keys[members])]:
        frontier = [member] if unvisited[member] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = keys[member], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    link_counts = np.array(
        [copies[adjacency[member]].sum() for member in members], np.int64
    )
    return pa.table(
        {"key": keys[members], "root": roots[members], "links": link_counts}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the minimum node connected to it by ``high``-``low`` edges.

    Each iteration picks a node's minimum neighbour as its parent, points the node at its grandparent, and rewires
    its other edges to the parents of their endpoints. Paths shrink by a constant factor until only stars remain.
    """
    while True:
        neighbours = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, lower)"
        ).groupBy("node")
        nodes = measure(
            neighbours.agg(F.min("lower").alias("parent"), F.count("*").alias("degree"))
        )
        high_nodes = nodes.select("node AS high", "parent", "degree AS high_degree")
        low_nodes = nodes.select(
            "node AS low", "parent AS parent_of_low", "degree AS low_degree"
        )
        joined = join_group_aggregates(
            edges, high_nodes, ["high"], "high_degree", salt_by="low"
        )
        joined = join_group_aggregates(
            joined, low_nodes, ["low"], "low_degree", salt_by="high"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        endpoints = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("parent")
        ), F.coalesce("parent_of_low", "low")
        rewired = joined.select(
            F.greatest(*endpoints).alias("high"),
            F.least(*endpoints).alias("low"),
            (~is_parent_edge | F.col("parent_of_low").isNotNull()).alias("moved"),
        )
        observation = Observation()
        deduped = rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        edges = materialize(
            deduped.observe(observation, F.count_if("moved").alias("moved"))
        ).filter("high != low")
        if not observation.get["moved"]:
            return edges.selectExpr("high AS node", "low AS component")


def assign_components(
    keyed: KeyedTable,
    fingerprints: DataFrame,
    representatives: DataFrame,
    tile_results: DataFrame,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and the ``kept`` flag to every row of ``fingerprints``."""
    tile_results = materialize(tile_results)
    link_counts = tile_results.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(
        tile_results.filter("key != root").selectExpr("key AS high", "root AS low")
    )
    assignments = (
        representatives.join(link_counts, "key", "left")
        .filter((F.col("copies") > 1) | F.col("links").isNotNull())
        .join(components.withColumnRenamed("node", "key"), "key", "left")
        .select(
            "fingerprint",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "key").alias("component_id"),
        )
    )
    linked = join_group_aggregates(
        fingerprints.select("key", "fingerprint"),
        assignments,
        ["fingerprint"],
        "copies",
        "key",
    )
    labelled = (
        fingerprints.join(
            linked.select("key", "n_links", "component_id"), "key", "left"
        )
        .withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": F.coalesce("component_id", "key"),
            }
        )
        .withColumn("kept", F.col("component_id") == F.col("key"))
    )
    return keyed.as_ids(labelled.drop("fingerprint"), "component_id")

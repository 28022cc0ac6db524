"""Graph algorithms implemented as iterative joins. Nodes are ``node`` ids; edges go from ``src`` to ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import broadcast_if_small, materialize_join_side
from meterhouse.session import checkpoint, materialize

_WALK_STEPS_PER_CHECKPOINT = 8
_DOUBLINGS_PER_CHECKPOINT = 2

# Path length and hop count are packed into one long, so ``min`` compares by length and breaks ties by hops.
_HOP_ENCODING_BASE = 2**20


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` to within a relative ``tolerance``.

    With probability ``damping``, the random walk follows an edge chosen by ``weight``. Otherwise, and always from a
    dangling node, it teleports to a random node. Teleports go through a virtual hub with a null id, which takes two
    transitions per node instead of one per node pair and preserves the relative scores of the real nodes.
    """
    num_nodes = nodes.count()
    scores = nodes.select("node", F.lit(1.0).alias("score"))
    if not num_nodes:
        return scores

    transitions = materialize_join_side(
        _build_transitions(nodes, edges, num_nodes, damping)
    )
    is_hub = F.col("node").isNull()
    while True:
        for _ in range(_WALK_STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(transitions, F.col("node").eqNullSafe(F.col("src")))
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.sum(F.col("score") * F.col("chance")).alias("score"),
                    F.max(F.when(F.col("src") == F.col("dst"), F.col("score"))).alias(
                        "score_before"
                    ),
                )
            )
        scores = checkpoint(scores)
        max_delta, hub_score, node_score_sum = scores.agg(
            F.max(F.abs(F.col("score") - F.col("score_before"))),
            F.sum(F.when(is_hub, F.col("score"))),
            F.sum(F.when(~is_hub, F.col("score"))),
        ).first()
        # If no score changes by more than a fraction of the per-node teleport mass, each is within that fraction
        # of its converged value. Normalization can double the error; the other factor of 2 is a safety margin.
        if max_delta <= tolerance / 4 * damping * hub_score / num_nodes:
            return scores.filter(~is_hub).select(
                "node", (F.col("score") / node_score_sum).alias("score")
            )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``). Zero-probability self-loops expose each previous score."""
    out_weights = nodes.join(
        edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out")),
        "node",
        "left",
    )
    node = F.col("node")
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    virtual_edges = [
        (node, hub, F.when(F.col("out").isNull(), 1.0).otherwise(1 - damping)),
        (hub, node, F.lit(damping / num_nodes)),
        # The hub's self-loop prevents scores from oscillating between the hub and dangling nodes.
        (hub, hub, F.lit((1 - damping) / num_nodes)),
        (node, node, F.lit(0.0)),
    ]
    virtual_transitions = F.inline(
        F.array(
            *[
                F.struct(a.alias("src"), b.alias("dst"), p.alias("chance"))
                for a, b, p in virtual_edges
            ]
        )
    )
    edge_transitions = edges.join(out_weights, F.col("src") == node).select(
        "src", "dst", (damping * F.col("weight") / F.col("out")).alias("chance")
    )
    return edge_transitions.union(out_weights.select(virtual_transitions))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for each connected pair of distinct nodes, breaking ties by fewest ``hops``.

    Edge lengths must be positive integers. Each iteration extends only the paths improved by the previous
    iteration, by one edge.
    """
    edge_costs = materialize(
        edges.select(
            "src",
            "dst",
            (F.col("length").cast("bigint") * _HOP_ENCODING_BASE + 1).alias("cost"),
        )
    )
    next_edges = broadcast_if_small(edge_costs.toDF("dst", "next_stop", "next_cost"))
    best_paths, hops = edge_costs, 1
    while True:
        frontier = best_paths.filter(F.col("cost") % _HOP_ENCODING_BASE == hops)
        if frontier.isEmpty():
            break
        extended = frontier.join(next_edges, "dst").filter(
            F.col("src") != F.col("next_stop")
        )
        paths = best_paths.union(
            extended.select("src", "next_stop", F.col("cost") + F.col("next_cost"))
        )
        best_paths = checkpoint(
            paths.groupBy("src", "dst").agg(F.min("cost").alias("cost"))
        )
        hops = hops + 1
    return best_paths.selectExpr(
        "src",
        "dst",
        f"cost div {_HOP_ENCODING_BASE} AS length",
        f"int(cost % {_HOP_ENCODING_BASE}) AS hops",
    )


def find_connected_components(pointers: DataFrame) -> DataFrame:
    """Label the connected components of a graph in which each ``node`` points to exactly one ``target``.

    Each component contains exactly one cycle, whose minimum node id becomes the ``component``. Pointer jumping
    doubles the distance covered at each step, so the number of steps is logarithmic in the longest chain.
    """
    state = pointers.selectExpr("node", "target", "target AS ahead", "node AS lowest")
    while True:
        for _ in range(_DOUBLINGS_PER_CHECKPOINT):
            successors = state.selectExpr(
                "node AS ahead", "ahead AS further", "lowest AS lowest_beyond"
            )
            state = state.join(successors, "ahead").selectExpr(
                "node",
                "target",
                "further AS ahead",
                "least(lowest, lowest_beyond) AS lowest",
                "lowest_beyond AS component",
            )
        state = checkpoint(state)
        target_labels = state.selectExpr(
            "node AS target", "component AS target_component"
        )
        if (
            state.join(target_labels, "target")
            .filter(F.col("component") != F.col("target_component"))
            .isEmpty()
        ):
            return state.select("node", "component")

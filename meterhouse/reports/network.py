"""Graph analysis of zones. Facts are aggregated once to one edge per route, so iterations process only edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.graph import (
    page_rank,
    find_connected_components,
    shortest_paths,
)
from meterhouse.operators.ordered import exact_percentiles
from meterhouse.operators.star import (
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    Star,
    duration_minutes,
)
from meterhouse.schemas import ZONES
from meterhouse.session import materialize


def zone_flow_rank(star: Star) -> DataFrame:
    """Compute each zone's PageRank score, weighting edges by trip count, along with its pickups and dropoffs."""
    nodes = _zone_nodes(star)
    edges = materialize(_flow_edges(star))
    pickups = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("pickups")
    )
    dropoffs = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("dropoffs")
    )
    return (
        page_rank(nodes, edges)
        .join(pickups, "node", "left")
        .join(dropoffs, "node", "left")
        .fillna(0, ["pickups", "dropoffs"])
        .selectExpr("node AS location_id", "pickups", "dropoffs", "score")
    )


def zone_fastest_paths(star: Star) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting each observed route by its median duration."""
    trips = (
        _interzone_trips(star, star.trips(PICKUP_MINUTE, DROPOFF_MINUTE))
        .withColumn("minutes", duration_minutes())
        .filter((F.col("src") != F.col("dst")) & (F.col("minutes") >= 1))
    )
    edges = materialize(
        exact_percentiles(trips, ["src", "dst"], "minutes", {"length": 50})
    )
    return (
        shortest_paths(edges)
        .join(
            edges.selectExpr("src", "dst", "length AS direct_minutes"),
            ["src", "dst"],
            "left",
        )
        .toDF(
            "from_location_id",
            "to_location_id",
            "best_minutes",
            "legs",
            "direct_minutes",
        )
    )


def zone_catchment_groups(star: Star) -> DataFrame:
    """Find service areas: the connected components after linking each zone to its top destination other than itself."""
    top_destinations = (
        _flow_edges(star)
        .filter(F.col("src") != F.col("dst"))
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.min_by("dst", F.struct(-F.col("weight"), "dst")).alias("destination"),
            F.sum("weight").alias("pickups"),
        )
    )
    zones = materialize(_zone_nodes(star).join(top_destinations, "node", "left"))
    members = zones.join(
        find_connected_components(
            zones.selectExpr("node", "coalesce(destination, node) AS target")
        ),
        "node",
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_zones"),
        F.coalesce(F.sum("pickups"), F.lit(0)).alias("group_pickups"),
    )
    return members.join(component_stats, "component").selectExpr(
        "node AS location_id",
        "destination AS main_destination_id",
        "group_id",
        "group_zones",
        "group_pickups",
    )


def _zone_nodes(star: Star) -> DataFrame:
    return star.read(ZONES).selectExpr("location_id AS node")


def _interzone_trips(star: Star, trips: DataFrame) -> DataFrame:
    matched_trips = star.known(trips, PICKUP_ZONE, DROPOFF_ZONE)
    return matched_trips.withColumnsRenamed(
        {PICKUP_ZONE.column: "src", DROPOFF_ZONE.column: "dst"}
    )


def _flow_edges(star: Star) -> DataFrame:
    return (
        _interzone_trips(star, star.facts)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )

"""Approximate statistics and samples for large tables, computed by shuffling sketches or counts instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meterhouse.functions.keys import trip_key
from meterhouse.operators.cleaning import typed
from meterhouse.operators.sampling import stratified_sample
from meterhouse.operators.star import PICKUP_ZONE, ROUTE_COLUMNS, Star
from meterhouse.schemas import BIGINT, MONEY, TEXT, TableSpec
from meterhouse.session import checkpoint
from meterhouse.sources.warehouse import Warehouse

FILE_SKETCHES = TableSpec(
    "control",
    "file_sketches",
    {
        "source_file": TEXT,
        "staged_rows": BIGINT,
        "trip_sketch": BinaryType(),
        "route_sketch": BinaryType(),
    },
)

# 2 ** 15 registers take 32 KB per sketch and give a standard error of 0.6 percent.
SKETCH_BITS = 15

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("fare_amount", "tip_amount", "total_amount", "trip_distance")


def sketch_files(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert HyperLogLog sketches of each staged file's trips and routes, and return all stored sketches."""
    route_hash = F.xxhash64(
        *[
            F.coalesce(zone_col, F.lit(""))
            for zone_col in ("pulocationid", "dolocationid")
        ]
    )
    sketches = staged.groupBy("source_file").agg(
        F.count("*").alias("staged_rows"),
        F.hll_sketch_agg(F.xxhash64(trip_key()), SKETCH_BITS).alias("trip_sketch"),
        F.hll_sketch_agg(route_hash, SKETCH_BITS).alias("route_sketch"),
    )
    return warehouse.table(FILE_SKETCHES).upsert(sketches, "source_file")


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per file, plus an overall row whose ``source_file`` is null."""
    merged_sketches = sketches.agg(
        F.lit(None).alias("source_file"),
        F.coalesce(F.sum("staged_rows"), F.lit(0)),
        F.hll_union_agg("trip_sketch"),
        F.hll_union_agg("route_sketch"),
    )
    return sketches.union(merged_sketches).select(
        "source_file",
        "staged_rows",
        F.hll_sketch_estimate("trip_sketch").alias("distinct_trips"),
        F.hll_sketch_estimate("route_sketch").alias("distinct_routes"),
    )


def amount_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper quantiles of fare, tip, total and distance per pickup borough, in one pass."""
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast(MONEY), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("values"),
        )
        for name in QUANTILE_MEASURES
    ]
    quantiles = [
        F.col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        star.trips(PICKUP_ZONE)
        .groupBy("pickup_borough")
        .agg(F.array(*measures).alias("measures"))
        .select("pickup_borough", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .select("pickup_borough", "measure", "value_count", *quantiles)
    )


def heavy_routes(staged: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: routes with at least 1 / ``one_in`` of the staged rows that have two parseable zone IDs.

    Each task shuffles one row per route, so counting all routes costs no more than sketching them. The
    estimates are therefore exact counts.
    """
    routes = (
        staged.select(typed("pulocationid"), typed("dolocationid"))
        .toDF(*ROUTE_COLUMNS)
        .dropna()
    )
    counts = checkpoint(
        routes.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("estimated_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(F.col("estimated_rows") * one_in >= F.col("total_rows"))


def trip_sample(facts: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a weighted, deterministic stratified sample of the facts with at least one trip per pickup zone."""
    trips = facts.select(
        "trip_id", *ROUTE_COLUMNS, "pickup_datetime_id", "total_amount"
    )
    sample = stratified_sample(trips, "pickup_location_id", "trip_id", one_in, seed)
    return sample.withColumnRenamed("stratum_size", "stratum_trips")

"""Score each trip's deviation from its peer group to flag possible meter fraud and faults for review."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.measures import row_sum, explode_records, sum_of_charges
from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.ordered import exact_percentiles
from meterhouse.operators.star import (
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    ROUTE_COLUMNS,
    Star,
    duration_minutes,
)
from meterhouse.session import materialize

MIN_PEERS = 10
REVIEW_THRESHOLD = 6.0

# Signal values are binned at this width, so each peer group's distribution fits in a small histogram.
_BIN_WIDTH = 0.02

_TOP_BAND_MILES = 15

# Interdecile range (p10 to p90) of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


@dataclass(frozen=True)
class _Signal:
    """A metric compared across trips. ``peers`` lists the grouping keys for each peer level, most specific first."""

    name: str
    value: Column
    peers: Sequence[Sequence[str]]
    least_spread: float

    def peer_group(self, level: int) -> Column:
        # Hash each key separately to preserve null positions; a single xxhash64 over all keys would skip nulls.
        key_hashes = [F.xxhash64(name) for name in self.peers[level]]
        return F.xxhash64(F.lit(self.name), F.lit(level), *key_hashes)


def _build_signals() -> list[_Signal]:
    # asinh acts like a log transform but also handles the zero and negative values that faulty meters report.
    fare = F.col("fare_amount").cast("double")
    tip = F.col("tip_amount").cast("double")
    log_miles = F.log1p(F.abs("trip_distance"))
    return [
        _Signal(
            "distance",
            F.asinh("trip_distance"),
            [ROUTE_COLUMNS, ["pickup_borough", "dropoff_borough"], []],
            0.15,
        ),
        _Signal(
            "duration",
            F.asinh(duration_minutes()) - log_miles,
            [["distance_band", "is_weekend", "cal_hour"], []],
            0.2,
        ),
        _Signal(
            "fare",
            F.asinh(fare) - log_miles,
            [["rate_code_id", "distance_band"], []],
            0.1,
        ),
        _Signal("tip", tip / (F.abs(fare) + 1), [["payment_type_id"]], 0.1),
        _Signal(
            "bill",
            F.asinh("total_amount") - F.asinh(sum_of_charges()),
            [["vendor_id"]],
            0.1,
        ),
    ]


def score_trips(star: Star) -> DataFrame:
    """Compute each trip's per-signal deviations, combined ``suspicion_score`` and ``main_reason``.

    A deviation is a robust z-score relative to the median of the most specific peer group with enough trips.
    It is null if the trip's value is missing. The signals are distance relative to route, duration and fare
    relative to distance, tip relative to fare, and total relative to the sum of charges.
    """
    signals = _build_signals()
    # Trips without a positive distance form their own band. Extreme distances are capped into the top band with
    # valid long trips; otherwise outliers would only be compared with each other and look normal.
    miles = F.col("trip_distance")
    distance_band = F.when(
        miles > 0, F.floor(F.log1p(F.least(miles, F.lit(_TOP_BAND_MILES))) * 2)
    )
    trips = (
        star.trips(optional=(PICKUP_MINUTE, DROPOFF_MINUTE, PICKUP_ZONE, DROPOFF_ZONE))
        .withColumn("distance_band", distance_band)
        .withColumns({signal.name: signal.value for signal in signals})
    )
    peer_stats = materialize(_compute_peer_stats(trips, signals))
    for signal in signals:
        trips = _with_deviation(trips, signal, peer_stats)

    deviation_cols = [f"{signal.name}_deviation" for signal in signals]
    abs_deviations = [F.coalesce(F.abs(name), F.lit(0.0)) for name in deviation_cols]
    score = F.col("suspicion_score")
    max_deviation = F.col("largest")
    reasons = [
        F.when(F.abs(name) == max_deviation, signal.name)
        for signal, name in zip(signals, deviation_cols)
    ]
    return trips.withColumns(
        {
            "suspicion_score": F.sqrt(
                row_sum(deviation**2 for deviation in abs_deviations)
            ),
            "largest": F.greatest(*abs_deviations),
        }
    ).select(
        "trip_id",
        score,
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
        F.when(max_deviation > 0, F.coalesce(*reasons)).alias("main_reason"),
        *deviation_cols,
    )


def _with_deviation(
    trips: DataFrame, signal: _Signal, peer_stats: DataFrame
) -> DataFrame:
    stats_cols = []
    for level, peer_keys in enumerate(signal.peers):
        stats_col = f"{signal.name}_norm_{level}"
        group_key = signal.peer_group(level)
        if peer_keys:
            stats_lookup = broadcast_if_small(
                peer_stats.toDF(f"{stats_col}_group", stats_col)
            )
            trips = trips.join(
                stats_lookup, group_key == F.col(f"{stats_col}_group"), "left"
            )
        else:
            trips = trips.withColumn(
                stats_col,
                peer_stats.filter(group_key == F.col("peer_group"))
                .select("norm")
                .scalar(),
            )
        stats_cols.append(stats_col)
    baseline = F.coalesce(*stats_cols)
    spread = F.greatest(baseline["spread"], F.lit(signal.least_spread))
    return trips.withColumn(
        f"{signal.name}_deviation", (F.col(signal.name) - baseline["median"]) / spread
    )


def _compute_peer_stats(trips: DataFrame, signals: Sequence[_Signal]) -> DataFrame:
    """Compute each signal's median and spread for peer groups with at least ``MIN_PEERS`` values, in a single pass."""
    observations = [
        {
            "peer_group": signal.peer_group(level),
            "steps": F.floor(F.col(signal.name) / _BIN_WIDTH + 0.5),
        }
        for signal in signals
        for level in range(len(signal.peers))
    ]
    percentiles = exact_percentiles(
        trips.select(explode_records(*observations)).dropna(),
        ["peer_group"],
        "steps",
        {"low": 10, "median": 50, "high": 90},
    )
    spread = (F.col("high") - F.col("low")) * _BIN_WIDTH / _INTERDECILE_RANGE_SIGMAS
    stats = F.struct(
        (F.col("median") * _BIN_WIDTH).alias("median"), spread.alias("spread")
    )
    return percentiles.filter(F.col("size") >= MIN_PEERS).select(
        "peer_group", stats.alias("norm")
    )

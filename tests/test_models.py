"""Tests that evaluate the models on held-out trips against simple baselines."""

from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse import Snapshot, Star
from meterhouse.expected_sql import load_expected_sql
from meterhouse.models import DEFAULT_CUTOFF, anomalies, queries, trips, zones
from meterhouse.schemas import FACTS
from tests.comparing import connect_to_snapshot

PLAUSIBLE_DISTANCE_FILTER = "trip_distance > 0 AND trip_distance <= 100"
ZONED_TRIPS_SQL = f"({load_expected_sql('dated_trips')}) JOIN dim_location ON location_id = pickup_location_id"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def query_snapshot(folder, sql):
    with connect_to_snapshot(folder) as conn:
        return conn.sql(sql).fetchall()


def load_star_with_overrides(spark, folder, **overrides):
    """Load the star schema from `folder`, overriding the given fact columns with SQL expressions."""
    snapshot = Snapshot(spark, folder)
    facts_df = snapshot.read(FACTS).withColumns(
        {name: F.expr(sql) for name, sql in overrides.items()}
    )
    return Star(
        SimpleNamespace(
            read=lambda spec: facts_df if spec is FACTS else snapshot.read(spec)
        )
    )


@pytest.mark.parametrize(
    "query, source, target, eligible, allowed",
    [
        (
            queries.fare_estimate_model,
            "dated_trips",
            "fare_amount",
            "fare_amount > 0",
            0.4,
        ),
        (
            queries.trip_duration_model,
            "timed_trips",
            "duration",
            "duration BETWEEN 1 AND 180",
            0.65,
        ),
    ],
)
def test_regression_models_beat_median_baseline(
    spark, folder, query, source, target, eligible, allowed
):
    eligible_trips_sql = f"FROM ({load_expected_sql(source)}) WHERE {eligible} AND {PLAUSIBLE_DISTANCE_FILTER}"
    [(median,)] = query_snapshot(
        folder,
        f"SELECT median({target})::DOUBLE {eligible_trips_sql} AND cal_date < '2025-03-01'",
    )
    holdout_rows = query_snapshot(
        folder,
        f"SELECT trip_id, {target} {eligible_trips_sql} AND cal_date >= '2025-03-01'",
    )

    rows = query(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(holdout_rows)
    _, actual, predicted = np.array(rows, dtype=float).T
    assert predicted.min() > 0
    assert np.abs(actual - predicted).mean() <= allowed * np.abs(actual - median).mean()


def test_tip_model_meets_auc_threshold(spark, folder):
    rows = queries.card_tip_model(spark, folder).collect()
    tipped_scores, untipped_scores = (
        np.array([row.tip_probability for row in rows if row.tipped is label])
        for label in (True, False)
    )
    assert all(0 <= row.tip_probability <= 1 for row in rows)
    auc = (np.sign(tipped_scores[:, None] - untipped_scores).mean() + 1) / 2
    assert auc >= 0.7


def test_holdout_fares_do_not_leak_into_predictions(spark, folder):
    inflated_star = load_star_with_overrides(
        spark,
        folder,
        fare_amount="fare_amount * if(pickup_datetime_id >= 202503010000, 9, 1)",
    )
    expected, actual = (
        dict(trips.estimate_fares(star, DEFAULT_CUTOFF).drop("fare_amount").collect())
        for star in (load_star_with_overrides(spark, folder), inflated_star)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("model", [trips.estimate_fares, trips.estimate_tipping])
@pytest.mark.parametrize("shift", [100, 2**33])
def test_predictions_are_invariant_to_vendor_and_rate_code_magnitude(
    spark, folder, model, shift
):
    shifted_star = load_star_with_overrides(
        spark,
        folder,
        vendor_id=f"vendor_id + {shift}",
        rate_code_id=f"rate_code_id + {shift}",
    )
    expected, actual = (
        {row.trip_id: row[-1] for row in model(star, DEFAULT_CUTOFF).collect()}
        for star in (load_star_with_overrides(spark, folder), shifted_star)
    )
    assert actual == pytest.approx(expected, rel=1e-3)


def test_tip_probability_defaults_to_half_without_training_data(spark, folder):
    scored_df = trips.estimate_tipping(
        load_star_with_overrides(spark, folder), date(2000, 1, 1)
    )
    assert [
        tuple(row) for row in scored_df.select("tip_probability").distinct().collect()
    ] == [(0.5,)]


def test_within_cluster_variance_is_below_total_variance(spark, folder):
    counts = {}
    for zone, hour, pickups in query_snapshot(
        folder,
        f"SELECT location_id, cal_hour, count(*) FROM {ZONED_TRIPS_SQL} GROUP BY ALL",
    ):
        counts.setdefault(zone, np.zeros(24))[hour] = pickups
    profiles = {
        zone: hourly / hourly.sum()
        for zone, hourly in counts.items()
        if hourly.sum() >= 20
    }

    rows = queries.zone_demand_clusters(spark, folder).collect()
    assert sorted(row.location_id for row in rows) == sorted(profiles)
    assert len({row.cluster_id for row in rows}) <= 4
    for zone, pickups, peak_hour, cluster_id, distance in rows:
        members = [row.location_id for row in rows if row.cluster_id == cluster_id]
        centroid = np.mean([profiles[member] for member in members], axis=0)
        assert (pickups, peak_hour, cluster_id) == (
            counts[zone].sum(),
            counts[zone].argmax(),
            min(members),
        )
        assert distance == pytest.approx(np.linalg.norm(profiles[zone] - centroid))
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row.centre_distance**2 for row in rows) <= 0.75 * total_sum_of_squares


@pytest.mark.parametrize("scale, allowed", [("sf0.001", 1.05), ("sf0.1", 0.9)])
def test_forecast_error_is_within_allowed_ratio_of_zone_mean_baseline(
    spark, data_dir, scale, allowed
):
    folder = f"{data_dir}/{scale}"
    daily_means_sql = f"""
        SELECT location_id, count(*) / (DATE '2025-03-01' - min(min(cal_date)) OVER ())
        FROM {ZONED_TRIPS_SQL} WHERE cal_date < '2025-03-01' GROUP BY location_id
    """
    baseline = dict(query_snapshot(folder, daily_means_sql))
    actual = dict(
        query_snapshot(
            folder,
            f"SELECT (location_id, cal_date), count(*) FROM {ZONED_TRIPS_SQL} GROUP BY ALL",
        )
    )

    rows = queries.zone_demand_forecast(spark, folder).collect()
    march_keys = [
        (zone, date(2025, 3, day)) for zone in sorted(baseline) for day in range(1, 32)
    ]
    assert sorted(row[:3] for row in rows) == [
        (*key, actual.get(key, 0)) for key in march_keys
    ]
    error = sum(abs(row.actual_trips - row.forecast_trips) for row in rows)
    assert error <= allowed * sum(
        abs(row.actual_trips - baseline[row.location_id]) for row in rows
    )


def test_holdout_month_does_not_leak_into_forecast(spark, folder):
    masked_star = load_star_with_overrides(
        spark,
        folder,
        pickup_location_id="if(pickup_datetime_id < 202503010000, pickup_location_id, 1)",
    )
    expected, actual = (
        {
            row[:2]: row.forecast_trips
            for row in zones.forecast_demand(star, DEFAULT_CUTOFF, 7).collect()
        }
        for star in (load_star_with_overrides(spark, folder), masked_star)
    )
    assert actual == pytest.approx(expected)


def test_injected_anomalies_are_flagged_for_review(spark, folder):
    # Inject synthetic anomalies: inflated fares, a fixed dropoff time and extreme tips.
    reason_by_remainder = {1: "fare", 2: "duration", 3: "tip"}
    extra_amount_sql = (
        "CASE trip_id % 200 WHEN 1 THEN fare_amount * 4 WHEN 3 THEN 200 ELSE 0 END"
    )
    star = load_star_with_overrides(
        spark,
        folder,
        fare_amount="if(trip_id % 200 = 1, fare_amount * 5, fare_amount)",
        dropoff_datetime_id="if(trip_id % 200 = 2, 202504010000, dropoff_datetime_id)",
        tip_amount="if(trip_id % 200 = 3, tip_amount + 200, tip_amount)",
        total_amount=f"total_amount + {extra_amount_sql}",
    )
    rows = anomalies.score_trips(star).collect()
    assert len({row.trip_id for row in rows}) == len(rows) == star.facts.count()
    for remainder, reason in reason_by_remainder.items():
        anomalous_rows = [row for row in rows if row.trip_id % 200 == remainder]
        assert (
            np.mean(
                [
                    row.needs_review and row.main_reason == reason
                    for row in anomalous_rows
                ]
            )
            >= 0.9
        )
    assert (
        np.mean(
            [
                row.needs_review
                for row in rows
                if row.trip_id % 200 not in reason_by_remainder
            ]
        )
        <= 0.05
    )

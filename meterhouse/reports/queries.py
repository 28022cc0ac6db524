"""Report entry points. Each takes a snapshot folder; read-only reports also accept a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.star import Star
from meterhouse.operators.summary import summarize_trips
from meterhouse.reports import dashboard, demand, estimates, network, revenue, routes
from meterhouse.schemas import STAGE, STAR_TABLES, SUMMARY
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.warehouse import Warehouse, open_tables


def summary_drilldown_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute dashboard drill-down subtotals, from the grand total down to months."""
    return dashboard.drilldown_totals(summarize_trips(_star(spark, folder)))


def monthly_borough_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, growth and year-to-date revenue for each pickup borough."""
    return dashboard.monthly_borough_trend(summarize_trips(_star(spark, folder)))


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip flow and directional imbalance for each pair of boroughs."""
    return dashboard.borough_flow_matrix(summarize_trips(_star(spark, folder)))


def top_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top five pickup zones by revenue in each borough."""
    return revenue.top_zones_per_borough(_star(spark, folder))


def tip_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of card tips, as a percentage of the fare, for each pickup borough."""
    return revenue.tip_rate_distribution(_star(spark, folder))


def revenue_components_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Break each month's revenue down into fares, tips, tolls, taxes and surcharges."""
    return revenue.revenue_components(_star(spark, folder))


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare meter vendors by month on market share, revenue and data completeness."""
    return revenue.vendor_scorecard(_star(spark, folder))


def rate_code_weekend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rate code's usage, occupancy and fare per mile between weekdays and weekends."""
    return revenue.rate_code_weekend_profile(_star(spark, folder))


def airport_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Report the daily trips, passengers, revenue and fees to and from each airport."""
    return revenue.airport_daily_traffic(_star(spark, folder))


def hour_of_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Build each borough's heat map of pickups by weekday and hour."""
    return demand.hour_of_week_demand(_star(spark, folder))


def zone_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily series of trips and revenue per zone, with rolling seven-day totals."""
    return demand.zone_rolling_revenue(_star(spark, folder))


def zone_demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a zone's pickups spiked above its trailing four-week baseline."""
    return demand.zone_demand_spikes(_star(spark, folder))


def zone_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net taxi flow per zone by time of day, to show surpluses and shortages."""
    return demand.zone_net_flow(_star(spark, folder))


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find the peak number of concurrent trips per day, a proxy for the required fleet size."""
    return demand.peak_concurrent_trips(_star(spark, folder))


def top_routes_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's top twenty routes by trip count, with their previous month's rank."""
    return routes.top_routes_per_month(_star(spark, folder))


def route_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact trip duration percentiles for each route."""
    return routes.route_duration_percentiles(_star(spark, folder))


def hourly_traffic_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Measure congestion as the average speed per borough and hour, on weekdays and weekends."""
    return routes.hourly_traffic_speed(_star(spark, folder))


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the trips whose fare is an outlier for their route and rate code."""
    return routes.route_fare_outliers(_star(spark, folder).facts)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by how often a random walk over passenger flows would visit them."""
    return network.zone_flow_rank(_star(spark, folder))


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest-path travel times between zones over the graph of observed routes."""
    return network.zone_fastest_paths(_star(spark, folder))


def zone_catchment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into service areas by their most frequent destinations."""
    return network.zone_catchment_groups(_star(spark, folder))


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct trips and routes per staged file and overall, from stored per-file sketches."""
    snapshot = Snapshot(spark, folder)
    return estimates.distinct_estimates(
        estimates.sketch_files(Warehouse.copy_of(snapshot), snapshot.read(STAGE))
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of fare, tip, total and distance per pickup borough."""
    return estimates.amount_quantiles(_star(spark, folder))


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter routes in the staged rows, to assess demand and skew before loading."""
    return estimates.heavy_routes(open_tables(spark, folder).read(STAGE))


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted one-percent stratified sample of the fact table that covers every pickup zone."""
    return estimates.trip_sample(_star(spark, folder).facts)


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(open_tables(spark, folder))

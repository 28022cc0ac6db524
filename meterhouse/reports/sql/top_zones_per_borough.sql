SELECT
    borough, (row_number() OVER (PARTITION BY borough ORDER BY revenue DESC, location_id))::INTEGER AS zone_rank,
    location_id, zone_name, trips, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY borough), 0) AS revenue_share
FROM (
    SELECT borough, location_id, zone_name, count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM fact_trip JOIN dim_location ON location_id = pickup_location_id
    GROUP BY ALL
)
QUALIFY zone_rank <= 5

SELECT
    pickup_location_id, date_trunc('hour', pickup_datetime) AS window_start,
    date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ${distinct_pickups}
GROUP BY ALL

WITH ranked AS (
    SELECT
        cal_year AS year, cal_month AS month,
        (row_number() OVER (
            PARTITION BY cal_year, cal_month ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
        ))::INTEGER AS route_rank,
        pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM ${dated_trips}
    WHERE pickup_location_id IN (SELECT location_id FROM dim_location)
        AND dropoff_location_id IN (SELECT location_id FROM dim_location)
    GROUP BY cal_year, cal_month, pickup_location_id, dropoff_location_id
)
SELECT r.*, b.route_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked b
    ON b.pickup_location_id = r.pickup_location_id AND b.dropoff_location_id = r.dropoff_location_id
    AND b.year * 12 + b.month + 1 = r.year * 12 + r.month
WHERE r.route_rank <= 20

WITH gaps AS (
    SELECT *, lag(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS pickup_before
    FROM ${distinct_pickups}
), numbered AS (
    SELECT *, count(*) FILTER (pickup_datetime > pickup_before + INTERVAL 30 MINUTES)
        OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM gaps
)
SELECT
    pickup_location_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY pickup_location_id, spell

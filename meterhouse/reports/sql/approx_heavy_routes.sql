SELECT
    pickup_location_id, dropoff_location_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ${typed_rows}
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY estimated_rows * 500 >= total_rows

SELECT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, abs(total_amount) AS amount,
    count(*) FILTER (total_amount < 0) AS reversal_rows, count(*) FILTER (total_amount > 0) AS charge_rows,
    min(source_file) FILTER (total_amount < 0) AS reversal_file,
    min(source_file) FILTER (total_amount > 0) AS charge_file
FROM ${typed_rows}
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY ALL
HAVING reversal_rows > 0

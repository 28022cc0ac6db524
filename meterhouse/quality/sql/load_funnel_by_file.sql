WITH fates AS (
    SELECT source_file, reject_reason AS fate FROM ${typed_rows} WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT source_file, CASE
        WHEN place_in_file > 1 THEN 'duplicate'
        WHEN (pickup_location_id IN (SELECT location_id FROM dim_location)
            AND dropoff_location_id IN (SELECT location_id FROM dim_location)) IS NOT TRUE THEN 'unknown_zone'
        WHEN (payment_type IN (SELECT payment_type_id FROM dim_payment_type)) IS NOT TRUE THEN 'unknown_payment'
        WHEN (rate_code_id IN (SELECT rate_code_id FROM dim_rate_code)) IS NOT TRUE THEN 'unknown_rate'
        WHEN trip_key IN (SELECT trip_key FROM fact_trip) THEN 'already_stored'
        ELSE 'new_facts'
    END
    FROM ${ranked_copies}
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY source_file) AS staged FROM fates)
PIVOT (count(*) FOR fate IN (
    'bad_time', 'bad_distance', 'bad_total', 'bad_order', 'wrong_year', 'duplicate',
    'unknown_zone', 'unknown_payment', 'unknown_rate', 'already_stored', 'new_facts'
))

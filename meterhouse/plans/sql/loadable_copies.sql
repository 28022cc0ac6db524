-- The ranked copies whose zones and codes are known, shaped as facts without an id.
SELECT
    source_file, place, place_in_file, trip_key,
    strftime(pickup_datetime, '%Y%m%d%H%M')::BIGINT AS pickup_datetime_id,
    strftime(dropoff_datetime, '%Y%m%d%H%M')::BIGINT AS dropoff_datetime_id,
    pickup_location_id::BIGINT AS pickup_location_id,
    dropoff_location_id::BIGINT AS dropoff_location_id,
    payment_type::BIGINT AS payment_type_id,
    rate_code_id::BIGINT AS rate_code_id,
    vendor_id::BIGINT AS vendor_id,
    passenger_count, trip_distance, fare_amount, tip_amount, extra, mta_tax, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount
FROM ${ranked_copies} c
WHERE c.pickup_location_id IN (SELECT location_id FROM dim_location)
    AND c.dropoff_location_id IN (SELECT location_id FROM dim_location)
    AND c.payment_type IN (SELECT payment_type_id FROM dim_payment_type)
    AND c.rate_code_id IN (SELECT rate_code_id FROM dim_rate_code)

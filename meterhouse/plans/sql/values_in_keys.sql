-- Each fact as the struct stored, beside the values that its trip key holds.
WITH trip_stage AS (
    SELECT
        f AS source_file, array_to_string(p[5:-3], '|') AS vendorid, p[1] AS tpep_pickup_datetime,
        p[2] AS tpep_dropoff_datetime, p[-2] AS trip_distance, p[3] AS pulocationid, p[4] AS dolocationid,
        p[-1] AS total_amount, '' AS passenger_count, '' AS ratecodeid, '' AS store_and_fwd_flag, '' AS payment_type
    FROM (
        SELECT f, string_split(regexp_replace(trip_key, '\|$', ''), '|') AS parts, if(len(parts) >= 7, parts, []) AS p
        FROM fact_trip f
    )
)
SELECT
    source_file AS stored, strftime(pickup_datetime, '%Y%m%d%H%M')::BIGINT AS pickup_datetime_id,
    strftime(dropoff_datetime, '%Y%m%d%H%M')::BIGINT AS dropoff_datetime_id,
    pickup_location_id, dropoff_location_id, vendor_id, trip_distance, total_amount
FROM ${typed_rows}

-- Every staged row as the struct raw, with its typed values, its trip key and the first rule it breaks.
WITH shaped AS (
    SELECT
        s AS raw,
        regexp_extract(COLUMNS('^(vendorid|pulocationid|dolocationid|payment_type)$'), '^ *([+-]?\d+) *$', 1) AS '\1',
        regexp_extract(
            COLUMNS('^(tpep_.*)$'), '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?) *$', 1) AS '\1',
        regexp_extract(
            COLUMNS('^(passenger_count|ratecodeid|trip_distance|extra|mta_tax|.*_amount|.*_surcharge|.*_fee)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS '\1'
    FROM trip_stage s
), typed AS (
    SELECT
        raw,
        raw.source_file AS source_file,
        TRY_CAST(vendorid AS INTEGER) AS vendor_id,
        TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
        TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
        TRY_CAST(trunc(TRY_CAST(passenger_count AS DOUBLE)) AS INTEGER) AS passenger_count,
        TRY_CAST(TRY_CAST(trip_distance AS DECIMAL(18, 2)) AS DECIMAL(8, 2)) AS trip_distance,
        TRY_CAST(trunc(TRY_CAST(ratecodeid AS DOUBLE)) AS INTEGER) AS rate_code_id,
        raw.store_and_fwd_flag AS store_and_fwd_flag,
        TRY_CAST(pulocationid AS INTEGER) AS pickup_location_id,
        TRY_CAST(dolocationid AS INTEGER) AS dropoff_location_id,
        TRY_CAST(payment_type AS INTEGER) AS payment_type,
        TRY_CAST(TRY_CAST(COLUMNS('^(extra|mta_tax|.*_amount|.*_surcharge|.*_fee)$') AS DECIMAL(18, 2))
            AS DECIMAL(10, 2)) AS '\1',
        concat(raw.tpep_pickup_datetime, '|', raw.tpep_dropoff_datetime, '|', raw.pulocationid, '|', raw.dolocationid,
            '|', raw.vendorid, '|', raw.trip_distance, '|', raw.total_amount) AS trip_key
    FROM shaped
)
SELECT
    *,
    CASE
        WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'bad_time'
        WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance'
        WHEN total_amount IS NULL OR total_amount < 0 THEN 'bad_total'
        WHEN pickup_datetime >= dropoff_datetime THEN 'bad_order'
        WHEN year(pickup_datetime) <> 2025 THEN 'wrong_year'
    END AS reject_reason
FROM typed

-- Clean rows with their place among the copies of their key, over all files and within their own file.
SELECT *, row_number() OVER (PARTITION BY trip_key, source_file ORDER BY place) AS place_in_file
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY trip_key) AS copies,
        row_number() OVER (
            PARTITION BY trip_key
            ORDER BY passenger_count, rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax,
                tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee
        ) AS place
    FROM ${clean_rows_by_file}
)

WITH matched AS (
    SELECT
        coalesce(strftime(s.pickup_datetime, '%Y%m')::BIGINT, f.pickup_datetime_id // 1000000) AS pickup_month,
        CASE
            WHEN f.trip_key IS NULL THEN 'feed_only'
            WHEN s.trip_key IS NULL THEN 'stored_only'
            WHEN [s.passenger_count, s.payment_type, s.rate_code_id, s.trip_distance, s.total_amount, s.fare_amount,
                    s.tip_amount, s.extra, s.mta_tax, s.tolls_amount, s.improvement_surcharge, s.congestion_surcharge,
                    s.airport_fee, s.cbd_congestion_fee]
                IS DISTINCT FROM
                [f.passenger_count, f.payment_type_id, f.rate_code_id, f.trip_distance, f.total_amount, f.fare_amount,
                    f.tip_amount, f.extra, f.mta_tax, f.tolls_amount, f.improvement_surcharge, f.congestion_surcharge,
                    f.airport_fee, f.cbd_congestion_fee] THEN 'changed'
            ELSE 'unchanged'
        END AS outcome
    FROM ${dedup_trips} s
    FULL JOIN fact_trip f ON f.trip_key = s.trip_key
)
SELECT * FROM matched PIVOT (count(*) FOR outcome IN ('feed_only', 'stored_only', 'changed', 'unchanged'))

WITH cells AS (
    SELECT
        source_file,
        unnest(['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
            'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge',
            'airport_fee', 'cbd_congestion_fee']) AS field_name,
        unnest([raw.vendorid, raw.tpep_pickup_datetime, raw.tpep_dropoff_datetime, raw.passenger_count,
            raw.trip_distance, raw.ratecodeid, raw.pulocationid, raw.dolocationid, raw.payment_type, raw.fare_amount,
            raw.extra, raw.mta_tax, raw.tip_amount, raw.tolls_amount, raw.improvement_surcharge, raw.total_amount,
            raw.congestion_surcharge, raw.airport_fee, raw.cbd_congestion_fee]) AS content,
        unnest([vendor_id, epoch(pickup_datetime), epoch(dropoff_datetime), passenger_count, trip_distance,
            rate_code_id, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
            cbd_congestion_fee]) AS parsed
    FROM ${typed_rows}
), counted AS (
    SELECT
        source_file, field_name, content, count(*) AS n,
        CASE WHEN parsed IS NOT NULL THEN 'parsed' WHEN trim(content, ' ') <> '' THEN 'junk' ELSE 'missing' END AS kind
    FROM cells
    GROUP BY ALL
)
SELECT
    source_file, field_name, sum(if(kind = 'missing', n, 0))::BIGINT AS missing_rows,
    sum(if(kind = 'junk', n, 0))::BIGINT AS unreadable_rows, sum(if(kind = 'parsed', n, 0))::BIGINT AS parsed_rows,
    first(content ORDER BY n DESC, content) FILTER (kind = 'junk') AS top_unreadable
FROM counted
GROUP BY source_file, field_name

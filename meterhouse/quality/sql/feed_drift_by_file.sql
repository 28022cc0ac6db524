WITH bucketed AS (
    SELECT
        source_file, vendor_id, passenger_count, payment_type, rate_code_id,
        hour(pickup_datetime)::INTEGER AS pickup_hour,
        (sign(trip_distance) * ceil(log2(floor(abs(trip_distance)) + 1)))::INTEGER AS trip_distance,
        (sign(fare_amount) * ceil(log2(floor(abs(fare_amount)) + 1)))::INTEGER AS fare_amount,
        (sign(tip_amount) * ceil(log2(floor(abs(tip_amount)) + 1)))::INTEGER AS tip_amount
    FROM ${clean_rows_by_file}
), files AS (
    SELECT source_file, count(*) AS clean_rows, lag(source_file) OVER (ORDER BY source_file) AS previous_file
    FROM bucketed
    GROUP BY source_file
), shares AS (
    SELECT source_file AS of_file, feature, bucket, count(*) / max(clean_rows) AS part
    FROM bucketed UNPIVOT INCLUDE NULLS (bucket FOR feature IN (COLUMNS(* EXCLUDE (source_file))))
    JOIN files USING (source_file)
    GROUP BY ALL
), shifts AS (
    SELECT source_file, previous_file, feature, clean_rows, bucket, sum(if(of_file = source_file, part, -part)) AS shift
    FROM files JOIN shares ON of_file IN (source_file, previous_file)
    WHERE previous_file IS NOT NULL
    GROUP BY ALL
)
SELECT source_file, previous_file, feature, clean_rows, sum(abs(shift)) / 2 AS drift FROM shifts GROUP BY ALL

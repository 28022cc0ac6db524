SELECT * FROM (VALUES
    ('stage', 'yellow_tripdata', 20, 0::BIGINT),
    ('silver', 'yellow_tripdata_clean', 21, 0),
    ('gold', 'dim_datetime', 11, 0),
    ('gold', 'dim_location', 4, 0),
    ('gold', 'dim_payment_type', 2, (SELECT count(*) FROM dim_payment_type)),
    ('gold', 'dim_rate_code', 2, (SELECT count(*) FROM dim_rate_code)),
    ('gold', 'fact_trip', 21, 0),
    ('gold', 'fact_trip_summary', 10, 0),
    ('control', 'etl_loads', 8, 0)
) t(layer, table_name, column_count, row_count)

WITH minutes AS (
    SELECT DISTINCT date_trunc('minute', unnest([pickup_datetime, dropoff_datetime])) AS moment FROM ${clean_trips}
)
SELECT * FROM ${calendar_of_minutes} ANTI JOIN dim_datetime USING (datetime_id)

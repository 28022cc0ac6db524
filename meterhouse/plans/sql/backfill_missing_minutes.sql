WITH used AS (
    SELECT datetime_id, count(*) AS reference_count
    FROM (SELECT unnest([pickup_datetime_id, dropoff_datetime_id]) AS datetime_id FROM fact_trip)
    ANTI JOIN dim_datetime USING (datetime_id)
    WHERE length(datetime_id::VARCHAR) = 12
    GROUP BY datetime_id
), minutes AS (
    SELECT DISTINCT try_strptime(datetime_id::VARCHAR, '%Y%m%d%H%M') AS moment FROM used
)
SELECT * FROM ${calendar_of_minutes} JOIN used USING (datetime_id)

-- The summary of a table named loaded, whose pickup minutes a load has added to the dimension.
WITH fact_trip AS (
    SELECT * FROM loaded
), minutes AS (
    SELECT DISTINCT strptime(pickup_datetime_id::VARCHAR, '%Y%m%d%H%M') AS moment FROM loaded
), dim_datetime AS ${calendar_of_minutes}
SELECT * FROM ${refresh_trip_summary}

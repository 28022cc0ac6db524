-- The facts with both minutes known, with their dropoff time and duration.
SELECT t.*, m.full_datetime AS dropoff_datetime, date_diff('minute', t.full_datetime, m.full_datetime) AS duration
FROM ${dated_trips} t
JOIN dim_datetime m ON m.datetime_id = t.dropoff_datetime_id

SELECT
    moment::DATE AS cal_date, max(n) AS peak_trips, first(moment ORDER BY n DESC, moment) AS peak_minute,
    sum(n)::BIGINT AS trip_minutes
FROM (
    SELECT moment, count(*) AS n
    FROM (SELECT unnest(range(full_datetime, dropoff_datetime, INTERVAL 1 MINUTE)) AS moment FROM ${timed_trips})
    GROUP BY moment
)
GROUP BY ALL

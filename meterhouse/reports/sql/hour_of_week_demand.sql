WITH used AS (
    SELECT * FROM ${dated_trips} JOIN dim_location ON location_id = pickup_location_id
), weekdays AS (
    SELECT day_of_week, count(DISTINCT cal_date) AS dates FROM used GROUP BY day_of_week
)
SELECT
    borough AS pickup_borough, day_of_week, cal_hour, count(*) AS trips, count(*) / max(dates) AS trips_per_day,
    count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_share
FROM used JOIN weekdays USING (day_of_week)
GROUP BY borough, day_of_week, cal_hour

WITH calendar AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS cal_date FROM ${dated_trips}
), daily AS (
    SELECT cal_date, count(trip_id) AS trips FROM calendar LEFT JOIN ${dated_trips} USING (cal_date) GROUP BY cal_date
), nearest AS (
    SELECT d.cal_date, d.trips, n.trips AS other_trips
    FROM daily d
    JOIN daily n ON dayofweek(n.cal_date) = dayofweek(d.cal_date) AND n.cal_date <> d.cal_date AND n.trips > 0
    QUALIFY row_number() OVER (PARTITION BY d.cal_date ORDER BY abs(n.cal_date - d.cal_date), n.cal_date) <= 26
)
SELECT cal_date, trips, median(other_trips) AS usual_trips, trips / median(other_trips) AS share_of_usual
FROM nearest
GROUP BY cal_date, trips
HAVING trips * 2 < median(other_trips)

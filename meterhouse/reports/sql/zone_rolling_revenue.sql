WITH used AS (
    SELECT location_id, cal_date, trip_id, total_amount
    FROM ${dated_trips} JOIN dim_location ON location_id = pickup_location_id
), grid AS (
    SELECT
        location_id,
        unnest((SELECT generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY) FROM used))::DATE AS cal_date
    FROM dim_location
), daily AS (
    SELECT location_id, cal_date, count(trip_id) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM grid LEFT JOIN used USING (location_id, cal_date)
    GROUP BY ALL
)
SELECT *, (sum(trips) OVER last_week)::BIGINT AS trips_7d, (sum(revenue) OVER last_week)::DECIMAL(20, 2) AS revenue_7d
FROM daily
WINDOW last_week AS (PARTITION BY location_id ORDER BY cal_date RANGE INTERVAL 6 DAYS PRECEDING)

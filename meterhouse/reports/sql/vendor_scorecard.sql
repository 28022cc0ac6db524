SELECT
    cal_year AS year, cal_month AS month, vendor_id, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY cal_year, cal_month) AS market_share,
    sum(total_amount)::DECIMAL(20, 2) AS revenue,
    count(*) - count(*) FILTER (trip_distance > 0) AS no_distance_trips,
    count(*) - count(*) FILTER (passenger_count > 0) AS no_passenger_trips,
    count(*) - count(*) FILTER (fare_amount > 0) AS no_fare_trips
FROM ${dated_trips}
GROUP BY cal_year, cal_month, vendor_id

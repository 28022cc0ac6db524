SELECT
    ['month', 'quarter', 'year', 'all'][1 + grouping(year) + grouping(quarter) + grouping(month)] AS time_level,
    grouping(pickup_borough) = 0 AS by_borough, grouping(payment_type) = 0 AS by_payment,
    year, quarter, month, pickup_borough, payment_type, count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue, sum(tip_amount)::DECIMAL(20, 2) AS total_tip,
    sum(trip_distance)::DECIMAL(20, 2) AS total_distance
FROM ${counted_trips}
GROUP BY ROLLUP (year, quarter, month), CUBE (pickup_borough, payment_type)
HAVING count(*) > 0

SELECT
    payment_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM ${counted_trips}
GROUP BY payment_type

SELECT
    strftime(coalesce(t.pickup_datetime, r.pickup_datetime), '%Y%m')::INTEGER AS pickup_month,
    count(t.trip_key) AS trips,
    coalesce(sum(t.total_amount), 0)::DECIMAL(20, 2) AS gross_revenue,
    count(r.amount) FILTER (t.trip_key IS NOT NULL) AS refunded_trips,
    coalesce(sum(r.amount) FILTER (t.trip_key IS NOT NULL), 0)::DECIMAL(20, 2) AS refunded_revenue,
    sum(if(r.amount IS NULL, t.total_amount, 0))::DECIMAL(20, 2) AS net_revenue,
    count(*) FILTER (t.trip_key IS NULL) AS unmatched_refunds,
    coalesce(sum(r.amount) FILTER (t.trip_key IS NULL), 0)::DECIMAL(20, 2) AS unmatched_refund_amount
FROM ${dedup_trips} t
FULL JOIN (SELECT * FROM ${match_fare_reversals} WHERE year(pickup_datetime) = 2025) r
    ON r.vendor_id IS NOT DISTINCT FROM t.vendor_id AND r.amount = t.total_amount
    AND r.pickup_datetime = t.pickup_datetime AND r.dropoff_datetime = t.dropoff_datetime
    AND r.pickup_location_id = t.pickup_location_id AND r.dropoff_location_id = t.dropoff_location_id
GROUP BY ALL

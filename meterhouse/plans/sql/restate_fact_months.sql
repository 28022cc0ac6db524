WITH rebuilt AS (
    SELECT pickup_datetime_id // 1000000 AS month, trip_key, total_amount FROM ${batch_facts}
), stored AS (
    SELECT pickup_datetime_id // 1000000 AS month, trip_key, total_amount FROM fact_trip
), both_states AS (
    SELECT *, false AS afterwards FROM stored
    UNION ALL SELECT *, true FROM rebuilt
    UNION ALL SELECT *, true FROM stored ANTI JOIN rebuilt m USING (month) ANTI JOIN rebuilt k USING (trip_key)
)
SELECT
    month AS pickup_month, coalesce(month IN (SELECT month FROM rebuilt), false) AS replaced,
    count(*) FILTER (NOT afterwards) AS rows_before, count(*) FILTER (afterwards) AS rows_after,
    (sum(total_amount) FILTER (NOT afterwards))::DECIMAL(20, 2) AS revenue_before,
    (sum(total_amount) FILTER (afterwards))::DECIMAL(20, 2) AS revenue_after
FROM both_states
GROUP BY month

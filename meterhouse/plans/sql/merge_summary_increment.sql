WITH loaded AS ${extend_fact_table}
SELECT
    year, quarter, month, pickup_borough, dropoff_borough, payment_type, sum(total_trips)::BIGINT AS total_trips,
    sum(total_revenue)::DECIMAL(15, 2) AS total_revenue, sum(total_tip)::DECIMAL(15, 2) AS total_tip,
    sum(total_distance)::DECIMAL(15, 2) AS total_distance, if(count(*) = 2, 'updated', min(side)) AS merge_action
FROM (
    SELECT *, 'unchanged' AS side FROM ${refresh_trip_summary}
    UNION ALL SELECT *, 'inserted' FROM ${summary_of_loaded_facts}
)
GROUP BY ALL

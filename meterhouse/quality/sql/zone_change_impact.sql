WITH changes AS (
    SELECT
        coalesce(o.location_id, n.location_id) AS location_id,
        CASE
            WHEN o.location_id IS NULL THEN 'added'
            WHEN n.location_id IS NULL THEN 'removed'
            WHEN o.borough IS DISTINCT FROM n.borough THEN 'moved'
            WHEN o.zone_name IS DISTINCT FROM n.zone_name OR o.service_zone IS DISTINCT FROM n.service_zone
                THEN 'relabelled'
        END AS change_kind,
        o.borough AS old_borough, n.borough AS new_borough
    FROM dim_location o
    FULL JOIN ${load_zone_file} n ON n.location_id = o.location_id
)
SELECT c.*, count(f.trip_id) AS affected_trips, sum(f.total_amount)::DECIMAL(20, 2) AS affected_revenue
FROM (SELECT * FROM changes WHERE change_kind IS NOT NULL) c
LEFT JOIN fact_trip f ON c.location_id IN (f.pickup_location_id, f.dropoff_location_id)
GROUP BY ALL

WITH flows AS (SELECT pickup_borough, dropoff_borough, count(*) AS trips FROM ${counted_trips} GROUP BY ALL)
SELECT
    f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.pickup_borough) AS origin_share,
    coalesce(r.trips, 0) AS return_trips, f.trips - coalesce(r.trips, 0) AS net_trips
FROM flows f
LEFT JOIN flows r
    ON r.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
    AND r.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough

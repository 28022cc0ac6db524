SELECT trip_role, borough, count(*) AS trips, count(*) / (SELECT count(*) FROM ${counted_trips}) AS trip_share
FROM (
    SELECT unnest(['pickup', 'dropoff']) AS trip_role, unnest([pickup_borough, dropoff_borough]) AS borough
    FROM ${counted_trips}
)
GROUP BY trip_role, borough

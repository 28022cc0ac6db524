SELECT *, (sum(net_inflow) OVER (PARTITION BY location_id ORDER BY cal_hour))::BIGINT AS running_inflow
FROM (
    SELECT
        location_id, cal_hour, count(*) FILTER (flow < 0) AS pickups, count(*) FILTER (flow > 0) AS dropoffs,
        sum(flow)::BIGINT AS net_inflow
    FROM (
        SELECT
            unnest([pickup_location_id, dropoff_location_id]) AS location_id,
            unnest([t.cal_hour, hour(dropoff_datetime)::INTEGER]) AS cal_hour, unnest([-1, 1]) AS flow
        FROM ${timed_trips} t
        WHERE pickup_location_id IN (SELECT z.location_id FROM dim_location z)
            AND dropoff_location_id IN (SELECT z.location_id FROM dim_location z)
    )
    GROUP BY ALL
)

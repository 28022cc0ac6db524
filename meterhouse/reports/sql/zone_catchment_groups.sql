WITH RECURSIVE flows AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination, count(*) AS trips
    FROM fact_trip
    WHERE origin <> destination
        AND origin IN (SELECT location_id FROM dim_location) AND destination IN (SELECT location_id FROM dim_location)
    GROUP BY ALL
), zones AS (
    SELECT
        location_id, first(destination ORDER BY trips DESC, destination) AS main_destination_id,
        coalesce(sum(trips), 0) AS pickups
    FROM dim_location LEFT JOIN flows ON origin = location_id
    GROUP BY location_id
), links AS (
    SELECT unnest([location_id, main_destination_id]) AS here, unnest([main_destination_id, location_id]) AS there
    FROM zones
    WHERE main_destination_id IS NOT NULL
), reached AS (
    SELECT location_id, location_id AS other FROM zones
    UNION SELECT location_id, there FROM reached JOIN links ON here = other
)
SELECT
    location_id, main_destination_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_zones,
    (sum(pickups) OVER (PARTITION BY group_id))::BIGINT AS group_pickups
FROM zones JOIN (SELECT location_id, min(other) AS group_id FROM reached GROUP BY location_id) USING (location_id)

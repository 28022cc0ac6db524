-- Without trip_id, whose values are not fixed.
WITH merged AS (SELECT location_id FROM dim_location UNION SELECT location_id FROM ${load_zone_file})
SELECT * FROM (WITH dim_location AS (FROM merged) SELECT * FROM ${extend_fact_table})
WHERE pickup_location_id NOT IN (SELECT location_id FROM dim_location)
    OR dropoff_location_id NOT IN (SELECT location_id FROM dim_location)

WITH listed AS ${accepted_zone_editions}, editions AS (
    SELECT edition_date, lag(edition_date) OVER (ORDER BY edition_date) AS day_before FROM listed GROUP BY edition_date
), changes AS (
    -- Every edition in which a zone appears, vanishes or gets other labels.
    SELECT
        z.location_id, e.edition_date, now.location_id IS NOT NULL AS is_listed,
        now.borough, now.zone_name, now.service_zone
    FROM editions e
    CROSS JOIN (SELECT DISTINCT location_id FROM listed) z
    LEFT JOIN listed now ON now.location_id = z.location_id AND now.edition_date = e.edition_date
    LEFT JOIN listed was ON was.location_id = z.location_id AND was.edition_date = e.day_before
    WHERE (now.location_id, now.borough, now.zone_name, now.service_zone)
        IS DISTINCT FROM (was.location_id, was.borough, was.zone_name, was.service_zone)
), versions AS (
    SELECT
        location_id, edition_date AS valid_from,
        lead(edition_date) OVER (PARTITION BY location_id ORDER BY edition_date) AS valid_to,
        borough, zone_name, service_zone
    FROM changes
    QUALIFY is_listed
), trip_ends AS (
    SELECT true AS is_pickup, pickup_location_id AS zone_id, cal_date
    FROM fact_trip JOIN dim_datetime ON datetime_id = pickup_datetime_id
    UNION ALL SELECT false, dropoff_location_id, cal_date
    FROM fact_trip JOIN dim_datetime ON datetime_id = dropoff_datetime_id
)
SELECT versions.*, count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
FROM versions
LEFT JOIN trip_ends ON zone_id = location_id AND cal_date >= valid_from AND cal_date < coalesce(valid_to, 'infinity')
GROUP BY ALL

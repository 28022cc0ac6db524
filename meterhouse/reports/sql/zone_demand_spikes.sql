WITH daily AS (
    SELECT pickup_location_id, cal_date, count(*) AS trips
    FROM ${dated_trips}
    WHERE pickup_location_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.trips), 0)::BIGINT AS prior_trips
    FROM daily d
    LEFT JOIN daily b
        ON b.pickup_location_id = d.pickup_location_id AND b.cal_date BETWEEN d.cal_date - 28 AND d.cal_date - 1
    GROUP BY ALL
)
SELECT *, 28 * trips / nullif(prior_trips, 0) AS lift
FROM compared
WHERE cal_date >= (SELECT min(cal_date) + 28 FROM daily) AND trips >= 3 AND 28 * trips > 3 * prior_trips

SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS borough_share
FROM (
    SELECT
        borough AS pickup_borough,
        least(50, (tip_amount * 100)::BIGINT * 20 // (fare_amount * 100)::BIGINT * 5)::INTEGER AS tip_band,
        count(*) AS trips, count(*) FILTER (tip_amount = 0) AS untipped_trips
    FROM fact_trip
    JOIN dim_location ON location_id = pickup_location_id
    JOIN dim_payment_type USING (payment_type_id)
    WHERE payment_type_name = 'Credit card' AND fare_amount > 0 AND tip_amount >= 0
    GROUP BY ALL
)

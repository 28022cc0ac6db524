SELECT
    trip_id, vendor_id, total_amount, coalesce(list_sum(charges), 0)::DECIMAL(20, 2) AS component_sum,
    (total_amount - component_sum)::DECIMAL(20, 2) AS difference, (9 - list_count(charges))::INTEGER AS null_charges
FROM (
    SELECT *, [fare_amount, tip_amount, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, cbd_congestion_fee] AS charges
    FROM fact_trip
)
WHERE difference <> 0

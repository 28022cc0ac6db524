-- The facts whose pickup minute is known, with its calendar.
SELECT * FROM fact_trip JOIN dim_datetime ON datetime_id = pickup_datetime_id

-- Without trip_id, whose values are not fixed.
SELECT * FROM ${resume_interrupted_load} ANTI JOIN fact_trip USING (trip_key)

-- Without trip_id, whose values are not fixed.
SELECT * EXCLUDE (source_file, place, place_in_file)
FROM ${loadable_copies}
WHERE place_in_file = 1
QUALIFY source_file = min(source_file) OVER (PARTITION BY trip_key)

-- The facts of all staged rows taken as one batch, stored already or not.
SELECT * EXCLUDE (source_file, place, place_in_file) FROM ${loadable_copies} WHERE place = 1

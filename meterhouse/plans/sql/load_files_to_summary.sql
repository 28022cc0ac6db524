WITH trip_stage AS ${stage_trip_files}, dim_location AS ${load_zone_file}, loaded AS ${batch_facts}
SELECT * FROM ${summary_of_loaded_facts}

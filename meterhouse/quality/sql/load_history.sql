SELECT * FROM load_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY load_id
    ORDER BY if(load_status IN ('SUCCESS', 'FAILED'), 0, 1), load_date DESC,
        load_status, load_year, load_month, rows_loaded, source_file_name, error_message
)

SELECT * EXCLUDE (raw, reject_reason) FROM ${typed_rows} WHERE reject_reason IS NULL

SELECT
    source_file, vendor_id, count(*) AS staged_rows, count(reject_reason) AS rejected_rows,
    count(reject_reason) / count(*) AS reject_share
FROM ${typed_rows}
GROUP BY source_file, vendor_id

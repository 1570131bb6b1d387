SELECT DISTINCT * EXCLUDE (batch_no) FROM landed_records

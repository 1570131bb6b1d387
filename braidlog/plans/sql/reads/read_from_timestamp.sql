SELECT * EXCLUDE (aggregated, hash_hex, hash_key)
FROM user_records
WHERE approximate_arrival_timestamp >= TIMESTAMPTZ '2025-03-08 00:00:00+00'

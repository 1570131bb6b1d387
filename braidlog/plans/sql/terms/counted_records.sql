-- Every stored record with the number of its user records.
SELECT stream_records.*, coalesce(held, 0) AS held
FROM stream_records
LEFT JOIN (
    SELECT stream_name, shard_id, sequence_number, count(*) AS held FROM user_records GROUP BY ALL
) USING (stream_name, shard_id, sequence_number)

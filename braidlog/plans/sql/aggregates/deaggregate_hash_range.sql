SELECT stream_name, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data
FROM user_records
LEFT JOIN shard_listing USING (stream_name, shard_id)
QUALIFY NOT aggregated OR starting_hash_key IS NULL
    OR bool_and(hash_key BETWEEN starting_hash_key::UHUGEINT AND ending_hash_key::UHUGEINT)
        OVER (PARTITION BY stream_name, shard_id, sequence_number)

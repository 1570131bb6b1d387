SELECT consumer_id, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data
FROM started_consumers JOIN user_records USING (stream_name)
WHERE start_kind = 'latest'
    AND epoch_us(approximate_arrival_timestamp) >= epoch_us(started_at) // 1000 * 1000

SELECT consumer_id, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data
FROM initial_positions
JOIN admitted_records USING (stream_name, shard_id, iterator_type, iterator_position)
JOIN user_records USING (stream_name, shard_id, sequence_number)
WHERE start_kind = 'map'

SELECT consumer_id, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data
FROM backlog_records
ANTI JOIN stopped_by_loss USING (consumer_id)
JOIN user_records USING (stream_name, shard_id, sequence_number)

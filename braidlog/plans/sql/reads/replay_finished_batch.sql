SELECT consumer_id, batch_no, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data
FROM covered_records
JOIN last_finished USING (consumer_id, batch_no)
JOIN user_records USING (stream_name, shard_id, sequence_number)

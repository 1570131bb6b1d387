SELECT consumer_id, shard_id, count(*) AS skipped_records,
    min(sequence_number::BIGNUM)::TEXT AS first_sequence_number,
    max(sequence_number::BIGNUM)::TEXT AS last_sequence_number
FROM new_shards
JOIN initial_positions USING (consumer_id, stream_name, shard_id)
JOIN stream_records USING (stream_name, shard_id)
LEFT JOIN admitted_records
    USING (stream_name, shard_id, iterator_type, iterator_position, sequence_number)
WHERE consumer_id IN (SELECT consumer_id FROM checkpoint_positions)
    AND if(from_map OR start_kind = 'oldest', number IS NULL,
        approximate_arrival_timestamp < TIMESTAMPTZ '2025-03-10 00:00:00+00')
GROUP BY ALL

SELECT consumer_id, shard_id, sequence_number AS next_sequence_number, arrival AS next_arrival
FROM consumer_entries
JOIN admitted_records USING (stream_name, shard_id, iterator_type, iterator_position)
QUALIFY row_number() OVER (PARTITION BY consumer_id, shard_id ORDER BY number) = 1

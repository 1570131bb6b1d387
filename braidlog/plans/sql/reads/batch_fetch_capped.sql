SELECT consumer_id, shard_id, sequence_number, sub_sequence, partition_key,
    approximate_arrival_timestamp, data, fetch_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY consumer_id, shard_id ORDER BY number) AS fetch_rank
    FROM consumer_entries
    JOIN admitted_records USING (stream_name, shard_id, iterator_type, iterator_position)
)
JOIN started_consumers USING (consumer_id, stream_name)
JOIN user_records USING (stream_name, shard_id, sequence_number)
WHERE fetch_rank <= cap

SELECT *
FROM (
    SELECT consumer_id, shard_id, 'kept' AS origin, iterator_type, iterator_position
    FROM consumer_entries
    WHERE is_listed OR stream_name NOT IN (SELECT stream_name FROM shard_listing)
    UNION ALL
    SELECT consumer_id, shard_id, if(ending_sequence_number IS NULL, 'new_open', 'new_ancestor'),
        iterator_type, iterator_position
    FROM new_shards
    JOIN shard_listing USING (stream_name, shard_id)
    JOIN initial_positions USING (consumer_id, shard_id)
)
WHERE consumer_id IN (SELECT consumer_id FROM started_consumers WHERE start_kind IS NOT NULL)
    AND consumer_id NOT IN (SELECT consumer_id FROM broken_consumers)

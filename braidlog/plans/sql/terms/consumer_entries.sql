-- The checkpoint entries of the known consumers, with whether their shard is listed.
SELECT consumer_id, stream_name, shard_id, batch_no, iterator_type, iterator_position,
    starting_hash_key IS NOT NULL AS is_listed
FROM checkpoint_positions
JOIN consumers USING (consumer_id)
LEFT JOIN shard_listing USING (stream_name, shard_id)

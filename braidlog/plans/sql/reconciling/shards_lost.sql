SELECT consumer_id, shard_id, stream_name, iterator_type, iterator_position,
    iterator_type = 'SHARD_END' AS was_drained
FROM consumer_entries
WHERE NOT is_listed

SELECT consumer_id, shard_id, iterator_type, iterator_position, from_map
FROM initial_positions SEMI JOIN shard_listing USING (stream_name, shard_id)

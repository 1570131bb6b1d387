SELECT consumer_id, shard_id, stream_name, (
    SELECT count(*)::INT
    FROM parent_links link JOIN checkpoint_positions known ON known.shard_id = parent
    WHERE link.stream_name = fresh.stream_name AND child = fresh.shard_id
        AND known.consumer_id = fresh.consumer_id
) AS known_parents
FROM new_shards fresh
SEMI JOIN open_shards USING (stream_name, shard_id)
SEMI JOIN checkpoint_positions USING (consumer_id)

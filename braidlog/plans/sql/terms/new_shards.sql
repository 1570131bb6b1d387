-- The open shards outside each checkpoint and, repeatedly, their parents outside it.
WITH RECURSIVE found AS (
    SELECT consumer_id, stream_name, shard_id
    FROM consumers
    JOIN open_shards USING (stream_name)
    ANTI JOIN checkpoint_positions USING (consumer_id, shard_id)
    UNION
    SELECT found.consumer_id, found.stream_name, parent
    FROM found
    JOIN parent_links link ON link.stream_name = found.stream_name AND child = found.shard_id
    ANTI JOIN checkpoint_positions known
        ON known.consumer_id = found.consumer_id AND known.shard_id = parent
)
SELECT * FROM found

SELECT link.stream_name, parent AS parent_shard_id, child AS child_shard_id
FROM parent_links link
JOIN open_shards ON open_shards.stream_name = link.stream_name AND shard_id = parent

SELECT stream_name, shard_id, ancestor AS ancestor_shard_id, min(steps) AS distance
FROM lineage_paths SEMI JOIN open_shards USING (stream_name, shard_id)
GROUP BY ALL

SELECT row_id, stream_name, md5(partition_key) AS hash_key, shard_id
FROM outgoing_rows
WHERE partition_key IS NOT NULL

-- Every row handed to the sink, with its target shard and the reason if it is refused.
SELECT *,
    CASE WHEN partition_key IS NULL THEN 'null_key'
        WHEN partition_key = '' THEN 'empty_key'
        WHEN length(partition_key) > 256 THEN 'long_key'
        WHEN data IS NULL THEN 'null_data'
        WHEN octet_length(data) > 1048576 THEN 'large_data'
        WHEN shard_id IS NULL THEN 'no_shard' END AS reason
FROM sink_rows
LEFT JOIN (
    SELECT row_id, max(shard_id) AS shard_id
    FROM sink_rows JOIN open_shards USING (stream_name)
    WHERE md5(partition_key) BETWEEN lowest_hex AND highest_hex
    GROUP BY row_id
) USING (row_id)

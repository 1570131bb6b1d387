SELECT CASE WHEN kind IS NULL THEN 'dead-letters' WHEN kind = 'reading' THEN 'readings'
        ELSE 'control' END AS stream_name,
    printf('shardId-%012d', ('0x' || md5(partition_key)[1])::INT // 4) AS shard_id,
    partition_key, data
FROM user_records
JOIN stream_catalog USING (stream_name)
LEFT JOIN event_payloads USING (data)
WHERE payload_format = 'json' AND length(partition_key) BETWEEN 1 AND 256

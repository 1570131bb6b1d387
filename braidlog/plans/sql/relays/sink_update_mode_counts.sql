SELECT stream_name, partition_key,
    printf('shardId-%012d', ('0x' || md5(partition_key)[1])::INT // 4) AS shard_id,
    count(*) AS user_records
FROM user_records
WHERE length(partition_key) BETWEEN 1 AND 256
GROUP BY ALL

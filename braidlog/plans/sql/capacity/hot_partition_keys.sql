SELECT stream_name,
    row_number() OVER (PARTITION BY stream_name ORDER BY count(*) DESC, partition_key)::INT
        AS key_rank,
    partition_key, count(*) AS user_records, sum(octet_length(data))::BIGINT AS payload_bytes,
    count(DISTINCT shard_id) AS shards,
    count(*) / sum(count(*)) OVER (PARTITION BY stream_name) AS share
FROM user_records
GROUP BY stream_name, partition_key
QUALIFY key_rank <= 5

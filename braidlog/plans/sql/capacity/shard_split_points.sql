WITH traffic AS (
    SELECT stream_name, shard.shard_id, hash_key, count(*) AS records
    FROM open_shards shard JOIN user_records USING (stream_name)
    WHERE hash_key BETWEEN lowest AND highest
    GROUP BY ALL
), candidates AS (
    SELECT *, (sum(records) OVER (shard ORDER BY hash_key) - records)::BIGINT AS lower_records,
        sum(records) OVER (shard ORDER BY hash_key DESC)::BIGINT AS upper_records
    FROM traffic
    WINDOW shard AS (PARTITION BY stream_name, shard_id)
)
SELECT stream_name, shard_id, hash_key::TEXT AS split_hash_key, lower_records, upper_records
FROM candidates
WHERE lower_records > 0
QUALIFY row_number() OVER (
    PARTITION BY stream_name, shard_id ORDER BY abs(lower_records - upper_records), hash_key) = 1

WITH minutes AS (
    SELECT stream_name, shard_id,
        date_trunc('minute', make_timestamp(epoch_us(approximate_arrival_timestamp))) AS minute,
        count(*) AS arrivals, sum(octet_length(data))::BIGINT AS bytes
    FROM stream_records
    GROUP BY ALL
)
SELECT stream_name, shard_id, sum(arrivals) OVER shard::BIGINT AS records,
    sum(bytes) OVER shard::BIGINT AS data_bytes,
    sum(arrivals) OVER shard / sum(arrivals) OVER (PARTITION BY stream_name) AS record_share,
    minute AS peak_minute, bytes AS peak_bytes, arrivals AS peak_records,
    count(*) OVER shard AS active_minutes
FROM minutes
WINDOW shard AS (PARTITION BY stream_name, shard_id)
QUALIFY row_number() OVER (shard ORDER BY bytes DESC, minute) = 1

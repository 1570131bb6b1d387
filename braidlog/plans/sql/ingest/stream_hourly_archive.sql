SELECT stream_name,
    date_trunc('hour', make_timestamp(epoch_us(approximate_arrival_timestamp))) AS hour_start,
    count(*) AS user_records, sum(octet_length(data))::BIGINT AS payload_bytes,
    count(DISTINCT partition_key) AS partition_keys
FROM user_records
GROUP BY ALL

WITH marked AS (
    SELECT *, sequence_number::BIGNUM AS number,
        epoch_us(approximate_arrival_timestamp) + coalesce(retention_hours, 24) * 3600000000
            >= epoch_us(TIMESTAMP '2025-03-10') AS alive,
        min(CASE WHEN alive THEN number END) OVER (PARTITION BY stream_name, shard_id) AS horizon,
        coalesce(number >= horizon, false) AS stays
    FROM stream_records LEFT JOIN stream_catalog USING (stream_name)
)
SELECT stream_name, shard_id, count(*) FILTER (NOT stays) AS removed_records,
    count(*) FILTER (stays) AS kept_records,
    sum(if(stays, 0, octet_length(data)))::BIGINT AS removed_bytes,
    horizon::TEXT AS horizon_sequence_number
FROM marked
GROUP BY ALL

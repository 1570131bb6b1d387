SELECT consumer_id, shard_id, count(number) AS unread_records,
    coalesce(sum(bytes), 0)::BIGINT AS unread_bytes,
    coalesce((epoch_us(max(latest)) - epoch_us(first(arrival ORDER BY number))) // 1000, 0)
        AS millis_behind_latest
FROM consumer_entries
LEFT JOIN admitted_records USING (stream_name, shard_id, iterator_type, iterator_position)
LEFT JOIN (
    SELECT stream_name, shard_id, max(approximate_arrival_timestamp) AS latest
    FROM stream_records
    GROUP BY ALL
) USING (stream_name, shard_id)
GROUP BY ALL

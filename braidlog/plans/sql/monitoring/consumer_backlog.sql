SELECT consumer_id, count(number) AS backlog_records,
    coalesce(sum(bytes), 0)::BIGINT AS backlog_bytes, min(arrival) AS oldest_arrival,
    count(*) FILTER (epoch_us(arrival) + coalesce(retention_hours, 24) * 3600000000
        < epoch_us(TIMESTAMP '2025-03-11')) AS expiring_records
FROM started_consumers
ANTI JOIN broken_consumers USING (consumer_id)
LEFT JOIN stream_catalog USING (stream_name)
LEFT JOIN backlog_records USING (consumer_id)
WHERE start_kind IS NOT NULL
GROUP BY ALL

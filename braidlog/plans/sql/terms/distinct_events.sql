-- Each landed event once per stream and key, with the earliest arrival of its copies.
SELECT stream_name, partition_key, data, event_id, kind, millis, event_time, value, ref,
    min(approximate_arrival_timestamp) AS first_arrival
FROM landed_events
GROUP BY ALL

WITH copies AS (
    SELECT stream_name, partition_key, data, true AS in_archive FROM landed_records
    UNION ALL SELECT stream_name, partition_key, data, false FROM user_records
), once AS (
    SELECT stream_name, partition_key, data, bool_or(in_archive) AS archived FROM copies GROUP BY ALL
)
SELECT stream_name, partition_key,
    count(*) FILTER (archived) AS archived_events, count(*) FILTER (NOT archived) AS live_events,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time, sum(value) AS value_sum
FROM once JOIN event_payloads USING (data)
GROUP BY ALL

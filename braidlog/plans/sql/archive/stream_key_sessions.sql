WITH gaps AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY stream_name, partition_key ORDER BY millis)
        AS gap
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000)
        OVER (PARTITION BY stream_name, partition_key ORDER BY millis) AS session_no
    FROM gaps
)
SELECT stream_name, partition_key, min(event_time) AS session_start,
    max(event_time) AS session_end, count(*) AS events
FROM numbered
GROUP BY stream_name, partition_key, session_no

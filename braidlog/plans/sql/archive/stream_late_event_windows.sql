SELECT stream_name, window_start, count(*) FILTER (NOT is_late) AS on_time_events,
    count(*) FILTER (is_late) AS late_events
FROM (
    SELECT stream_name, date_trunc('hour', event_time) AS window_start,
        epoch_us(first_arrival) > epoch_us(window_start + INTERVAL 70 MINUTES) AS is_late
    FROM distinct_events
)
GROUP BY ALL

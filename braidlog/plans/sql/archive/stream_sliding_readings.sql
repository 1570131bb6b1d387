SELECT stream_name, epoch_ms((millis // 900000 - back) * 900000) AS window_start,
    count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(range(4)) AS back FROM distinct_events)
WHERE kind = 'reading' AND value IS NOT NULL
GROUP BY ALL

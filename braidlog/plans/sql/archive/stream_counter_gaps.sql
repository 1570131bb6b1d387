SELECT stream_name, partition_key, below + 1 AS missing_from, counter - 1 AS missing_to,
    try_cast(counter::HUGEINT - below - 1 AS BIGINT) AS missing_count
FROM (
    SELECT *, lag(counter) OVER (PARTITION BY stream_name, partition_key ORDER BY counter) AS below
    FROM landed_events
    WHERE counter IS NOT NULL
)
WHERE counter::HUGEINT - below > 1

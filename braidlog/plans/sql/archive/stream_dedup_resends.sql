SELECT stream_name, event_id, partition_key, sequence_number, approximate_arrival_timestamp, data,
    count(DISTINCT sequence_number) OVER copies AS sends
FROM landed_events
WINDOW copies AS (PARTITION BY stream_name, event_id)
QUALIFY row_number() OVER (
    copies ORDER BY approximate_arrival_timestamp, sequence_number::BIGNUM, partition_key, data) = 1

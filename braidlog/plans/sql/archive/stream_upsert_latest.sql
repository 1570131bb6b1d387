SELECT stream_name, partition_key, event_id, kind, event_time, value
FROM landed_events
QUALIFY kind <> 'remove' AND row_number() OVER (
    PARTITION BY stream_name, partition_key ORDER BY millis DESC, event_id DESC, data DESC) = 1

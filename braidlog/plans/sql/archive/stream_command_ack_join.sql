SELECT command.stream_name, command.partition_key, command.event_id AS command_id,
    command.event_time AS command_time, ack.event_id AS ack_id,
    ack.millis - command.millis AS delay_millis
FROM distinct_events command
LEFT JOIN distinct_events ack ON ack.kind = 'ack' AND ack.stream_name = command.stream_name
    AND ack.partition_key = command.partition_key AND ack.ref = command.event_id
    AND ack.millis BETWEEN command.millis AND command.millis + 600000
WHERE command.kind = 'command'

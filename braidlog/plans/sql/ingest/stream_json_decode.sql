SELECT stream_name, shard_id, sequence_number, sub_sequence, partition_key,
    event_id, kind, event_time, value, counter, ref
FROM user_records
JOIN stream_catalog USING (stream_name)
JOIN event_payloads USING (data)
WHERE payload_format = 'json'

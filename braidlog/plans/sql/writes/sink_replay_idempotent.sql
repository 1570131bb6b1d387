SELECT stream_name, shard_id, partition_key, data
FROM outgoing_rows own
WHERE reason IS NULL AND NOT EXISTS (
    SELECT 1 FROM sink_rows earlier
    WHERE earlier.writer_id = own.writer_id AND earlier.call_no < own.call_no
        AND earlier.batch_no >= own.batch_no
)

SELECT stream_name, shard_id, sequence_number,
    CASE WHEN NOT has_envelope THEN 'too_short' WHEN NOT is_frame THEN 'bad_checksum'
        ELSE fault END AS reason,
    partition_key, data
FROM checked_records
WHERE has_magic AND NOT is_sound

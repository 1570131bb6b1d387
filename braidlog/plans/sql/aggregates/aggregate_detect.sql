SELECT stream_name, shard_id, sequence_number,
    CASE WHEN is_frame THEN 'frame' WHEN has_envelope THEN 'bad_checksum' ELSE 'plain' END AS kind,
    octet_length(data)::INT AS data_bytes
FROM enveloped_records

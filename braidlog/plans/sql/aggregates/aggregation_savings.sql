SELECT stream_name, records, sound_frames, coalesce(unpacked, 0) AS user_records, stored_bytes,
    coalesce(bytes, 0) AS payload_bytes, coalesce(unpacked, 0) / records AS user_records_per_record
FROM (
    SELECT stream_name, count(*) AS records, count(*) FILTER (is_sound) AS sound_frames,
        sum(octet_length(data))::BIGINT AS stored_bytes
    FROM checked_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT stream_name, count(*) AS unpacked, sum(octet_length(data))::BIGINT AS bytes
    FROM user_records
    GROUP BY ALL
) USING (stream_name)

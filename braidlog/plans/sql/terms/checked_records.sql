-- Every stored record, with whether it is a sound frame and the fault of one that is not.
SELECT enveloped_records.* EXCLUDE (body),
    ['bad_body', 'bad_index', 'bad_hash_key'][fault_rank] AS fault,
    is_frame AND fault IS NULL AS is_sound
FROM enveloped_records
LEFT JOIN (
    SELECT stream_name, shard_id, sequence_number, min(fault_rank) AS fault_rank
    FROM (
        SELECT stream_name, shard_id, sequence_number, fault_rank FROM sub_records
        UNION ALL
        SELECT stream_name, shard_id, sequence_number, 1 FROM frame_fields WHERE NOT parses
    )
    GROUP BY ALL
) USING (stream_name, shard_id, sequence_number)

SELECT stream_name, shard_id,
    if(sequence_number IS NULL, 'TRIM_HORIZON', 'AFTER_SEQUENCE_NUMBER') AS iterator_type,
    coalesce(sequence_number, '') AS iterator_position,
    approximate_arrival_timestamp AS head_arrival
FROM shard_listing LEFT JOIN stream_records USING (stream_name, shard_id)
QUALIFY row_number() OVER (
    PARTITION BY stream_name, shard_id ORDER BY sequence_number::BIGNUM DESC) = 1

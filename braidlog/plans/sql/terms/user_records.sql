-- The sub-records of sound frames and all other records, with the effective hash key.
SELECT * EXCLUDE (explicit_hash_key),
    coalesce(lower(lpad(hex(explicit_hash_key), 32, '0')), md5(partition_key)) AS hash_hex,
    (('0x' || hash_hex[:16])::UBIGINT::UHUGEINT << 64::UHUGEINT)
        + ('0x' || hash_hex[17:])::UBIGINT::UHUGEINT AS hash_key
FROM (
    SELECT stream_name, shard_id, sequence_number, sub_sequence, sub.partition_key,
        approximate_arrival_timestamp, sub.data, true AS aggregated, explicit_hash_key
    FROM checked_records JOIN sub_records sub USING (stream_name, shard_id, sequence_number)
    WHERE is_sound
    UNION ALL
    SELECT stream_name, shard_id, sequence_number, 0, partition_key,
        approximate_arrival_timestamp, data, false, NULL
    FROM checked_records
    WHERE NOT is_sound
)

SELECT stream_name, shard_id, sequence_number, sub_sequence, partition_key,
    coalesce(generation, 0) AS generation,
    row_number() OVER (
        PARTITION BY stream_name, partition_key
        ORDER BY coalesce(generation, 0), shard_id, sequence_number::BIGNUM, sub_sequence
    ) AS key_ordinal
FROM user_records LEFT JOIN shard_generations USING (stream_name, shard_id)

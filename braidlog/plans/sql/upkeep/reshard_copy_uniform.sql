SELECT stream_name, shard_id AS source_shard_id, sequence_number AS source_sequence_number,
    sub_sequence, printf('shardId-%012d', eighth) AS shard_id,
    row_number() OVER (
        PARTITION BY stream_name, eighth
        ORDER BY approximate_arrival_timestamp, sequence_number::BIGNUM, shard_id, sub_sequence
    ) AS ordinal,
    partition_key, data
FROM (SELECT *, (hash_key >> 125::UHUGEINT)::INT AS eighth FROM user_records)

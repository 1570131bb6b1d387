SELECT stream_name, shard_id, sequence_number, row_number() OVER in_shard AS ordinal,
    approximate_arrival_timestamp,
    max(approximate_arrival_timestamp) OVER in_shard > approximate_arrival_timestamp
        AS arrived_early
FROM stream_records
WINDOW in_shard AS (PARTITION BY stream_name, shard_id ORDER BY sequence_number::BIGNUM)

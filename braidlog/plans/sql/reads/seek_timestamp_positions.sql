WITH marked AS (
    SELECT *, sequence_number::BIGNUM AS number,
        approximate_arrival_timestamp >= TIMESTAMPTZ '2025-03-07 00:00:00+00' AS in_time,
        min(CASE WHEN in_time THEN number END) OVER (PARTITION BY stream_name, shard_id) AS sought
    FROM stream_records
), shards AS (
    SELECT stream_name, shard_id, sought, max(number) AS head,
        count(*) FILTER (NOT in_time AND number >= sought) AS earlier
    FROM marked
    GROUP BY stream_name, shard_id, sought
)
SELECT stream_name, shard_id,
    CASE WHEN sought IS NOT NULL THEN 'AT_SEQUENCE_NUMBER'
        WHEN ending_sequence_number IS NOT NULL THEN 'SHARD_END'
        WHEN head IS NOT NULL THEN 'AFTER_SEQUENCE_NUMBER'
        ELSE 'TRIM_HORIZON' END AS iterator_type,
    if(iterator_type LIKE 'A%', coalesce(sought, head)::TEXT, '') AS iterator_position,
    coalesce(earlier, 0) AS earlier_records
FROM shard_listing LEFT JOIN shards USING (stream_name, shard_id)

WITH points AS (
    SELECT stream_name, 0::UHUGEINT AS point FROM shard_listing
    UNION
    SELECT stream_name, lowest FROM open_shards
    UNION
    SELECT stream_name, highest + 1::UHUGEINT FROM open_shards WHERE highest < ~0::UHUGEINT
), held AS (
    SELECT points.stream_name, point, count(shard_id)::INT AS holders
    FROM points
    LEFT JOIN open_shards shard
        ON shard.stream_name = points.stream_name AND point BETWEEN lowest AND highest
    GROUP BY ALL
), changes AS (
    SELECT * FROM held
    QUALIFY holders IS DISTINCT FROM lag(holders) OVER (PARTITION BY stream_name ORDER BY point)
)
SELECT stream_name, point::TEXT AS from_hash_key,
    coalesce(lead(point) OVER (PARTITION BY stream_name ORDER BY point) - 1::UHUGEINT,
        ~0::UHUGEINT)::TEXT AS to_hash_key,
    holders AS open_shards
FROM changes

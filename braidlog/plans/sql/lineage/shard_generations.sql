WITH RECURSIVE related AS (
    SELECT stream_name, shard_id, shard_id AS kin FROM shard_listing
    UNION
    SELECT stream_name, shard_id, other
    FROM related
    JOIN (
        SELECT stream_name, unnest([child, parent]) AS kin, unnest([parent, child]) AS other
        FROM parent_links
    ) USING (stream_name, kin)
)
SELECT stream_name, shard_id, coalesce(longest, 0) AS generation, family_shard_id
FROM (SELECT stream_name, shard_id, min(kin) AS family_shard_id FROM related GROUP BY ALL)
LEFT JOIN (SELECT stream_name, shard_id, max(steps) AS longest FROM lineage_paths GROUP BY ALL)
    USING (stream_name, shard_id)

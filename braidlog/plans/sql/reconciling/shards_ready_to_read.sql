WITH active AS (
    SELECT * FROM consumer_entries WHERE is_listed AND iterator_type <> 'SHARD_END'
), waiting AS (
    SELECT own.consumer_id, own.shard_id, list(DISTINCT ancestor ORDER BY ancestor) AS ancestors
    FROM active own
    JOIN lineage_paths USING (stream_name, shard_id)
    JOIN active other ON other.consumer_id = own.consumer_id AND other.shard_id = ancestor
    GROUP BY ALL
)
SELECT consumer_id, shard_id, ancestors IS NULL AS is_ready, coalesce(ancestors, []) AS waiting_for
FROM active LEFT JOIN waiting USING (consumer_id, shard_id)

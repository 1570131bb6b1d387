SELECT stream_name,
    coalesce(list(shard_id ORDER BY shard_id) FILTER (is_open), []) AS open_shards,
    coalesce(list(shard_id ORDER BY shard_id) FILTER (NOT is_open), []) AS closed_shards,
    count(*) FILTER (is_open)::INT AS open_count,
    count(*) FILTER (NOT is_open)::INT AS closed_count
FROM (SELECT *, ending_sequence_number IS NULL AS is_open FROM shard_listing)
GROUP BY stream_name

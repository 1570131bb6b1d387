SELECT stream_name, shard_id, ['initial', 'split', 'merge'][length(named) + 1] AS origin,
    [id FOR id IN named IF list_contains(listed, id)] AS parents,
    [id FOR id IN named IF NOT list_contains(listed, id)] AS expired_parents
FROM (
    SELECT *, list_sort(list_distinct([parent_shard_id, adjacent_parent_shard_id])) AS named,
        list(shard_id) OVER (PARTITION BY stream_name) AS listed
    FROM shard_listing
)

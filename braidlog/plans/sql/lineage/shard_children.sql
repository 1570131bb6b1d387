SELECT stream_name, parent AS shard_id, list(child ORDER BY child) AS children,
    count(*)::INT AS child_count
FROM parent_links
GROUP BY ALL
